"""Exact top-k inner-product search by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from wickworks.llm.chunks import expand_run_lengths

NO_SCORE = np.iinfo(np.int64).min
SCORE_BATCH_SIZE = 512
HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", quantized.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. Self-matches (same id) are excluded, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped, duplicate ids keep
    their highest score, shorter vectors are zero-padded, and scores saturate at the 64-bit limit.
    Other columns are ignored. The result is empty if either input is empty.

    Each task searches one shard of about ``shard_rows`` candidates for one block of about ``block_rows``
    queries. Both are hash-partitioned by id, so identical vectors cannot cause skew.
    """
    queries = _filter_complete_vectors(queries)
    candidates = _filter_complete_vectors(candidates)
    n_blocks = max(1, ceil(queries.count() / block_rows))
    n_shards = max(1, ceil(candidates.count() / shard_rows))

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        return df.select(
            "*",
            pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int").alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        ).groupBy("shard", "block")

    hits = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def threshold_scan(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top-k scores, their row indices in ``vectors``, and the number of rows scanned.

    ``vectors`` must be sorted by id. Each dimension has a sorted list, scanned in descending order for a
    positive weight and ascending order for a negative one. A row seen in any list is scored in full. The
    values at the current scan depth give an upper bound on the score of any unseen row, so a query stops
    once that bound cannot beat its k-th result.
    """
    product = partial(_exact_product, kind=_select_exact_dtype(queries, vectors))
    ascending = np.argsort(vectors, axis=0, kind="stable")
    descending = ascending[::-1]
    dimensions = np.arange(vectors.shape[1])
    scores = np.full((len(queries), k), NO_SCORE)
    rows = np.zeros((len(queries), k), np.int64)
    unseen, active, depth = np.ones(len(vectors), bool), np.arange(len(queries)), 0
    while len(active) and unseen.any():
        weights = queries[active]
        step = slice(depth, depth + 1 + depth // 2)
        new_rows = np.union1d(
            descending[step][:, (weights >= 0).any(axis=0)],
            ascending[step][:, (weights < 0).any(axis=0)],
        )
        new_rows = new_rows[unseen[new_rows]]
        unseen[new_rows] = False
        for start in range(0, len(new_rows), SCORE_BATCH_SIZE):
            batch_rows = new_rows[start : start + SCORE_BATCH_SIZE]
            batch_scores = product(weights, vectors[batch_rows].T)
            batch_scores[query_ids[active, None] == ids[batch_rows]] = NO_SCORE
            scores[active], rows[active] = _merge_top_k(
                scores[active], rows[active], batch_scores, batch_rows
            )
        depth = min(step.stop, len(vectors))
        frontier = np.concatenate(
            [vectors[order[depth - 1], dimensions] for order in (descending, ascending)]
        )
        upper_bound = product(
            np.hstack([weights.clip(min=0), weights.clip(max=0)]), frontier
        )
        kth_score = scores[active, -1]
        kth_row = rows[active, -1]
        active = active[
            (upper_bound > kth_score)
            | (upper_bound == kth_score) & (unseen.argmax() < kth_row)
        ]
    return scores, rows, int((~unseen).sum())


def _filter_complete_vectors(df: DataFrame) -> DataFrame:
    is_complete = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return df.filter(is_complete).selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return HITS_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        )
    )
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    # Over-fetch so that duplicates of the top k - 1 ids cannot displace the k-th distinct id.
    fetch_k = int(np.sort(np.unique_counts(ids).counts)[::-1][: k - 1].sum()) + 1
    scores, rows, _ = threshold_scan(
        _to_matrix(block, width), query_ids, _to_matrix(shard, width), ids, fetch_k
    )
    query_idx, rank_idx = np.nonzero(scores != NO_SCORE)
    return pa.table(
        [
            query_ids[query_idx],
            ids[rows[query_idx, rank_idx]],
            scores[query_idx, rank_idx],
        ],
        schema=HITS_SCHEMA,
    )


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    matrix = np.zeros((len(table), width), np.int64)
    matrix[expand_run_lengths(pc.list_value_length(table["vector"]).to_numpy())] = (
        pc.list_flatten(table["vector"]).to_numpy()
    )
    return matrix


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every inner product exactly."""
    max_magnitude = (
        np.abs(queries, dtype=float).sum(axis=1).max()
        * np.abs(vectors, dtype=float).max()
    )
    return (
        np.float64
        if max_magnitude < 2**52
        else np.int64 if max_magnitude < 2**62 else object
    )


def _exact_product(left: np.ndarray, right: np.ndarray, kind: type) -> np.ndarray:
    product = left.astype(kind) @ right.astype(kind)
    return (
        product.clip(NO_SCORE + 1, -NO_SCORE - 1) if kind is object else product
    ).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's top k, sorting only those at or above its k-th score."""
    k = scores.shape[1]
    scores = np.hstack([scores, new_scores])
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    query_idx, col_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    scores = scores[query_idx, col_idx]
    rows = rows[query_idx, col_idx]
    query_offsets = np.searchsorted(query_idx, np.arange(len(new_scores)))
    top_idx = np.lexsort((rows, ~scores, query_idx))[
        query_offsets[:, None] + np.arange(k)
    ]
    return scores[top_idx], rows[top_idx]
