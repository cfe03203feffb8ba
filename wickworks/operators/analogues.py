"""Approximate nearest-neighbour search for the historical price charts most similar to each stock's latest chart.

Charts are mean-centred and L2-normalized, so the inner product of two charts is their correlation. Historical
charts are assigned to cells around sampled centroids, and each query is scored exactly against the candidates in
its nearest cells only. This is an inverted file (IVF) index (Sivic and Zisserman, 2003).
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from wickworks.functions.prices import TOLERANCE, simple_return
from wickworks.functions.windows import date_window, preceding_window, trailing_window
from wickworks.session import materialize, materialize_with_metric

# The cell count is this multiple of the square root of the query count, which balances indexing and search cost.
CELL_COUNT_FACTOR = 4
ROWS_PER_BATCH = 256
MATCH_SCHEMA = "symbol string, match_symbol string, match_date date, similarity double, forward_return double"


def find_chart_analogues(
    closes: DataFrame,
    length: int = 20,
    horizon: int = 5,
    count: int = 5,
    probes: int = 16,
    block_rows: int = 20_000,
) -> DataFrame:
    """Find the top ``count`` matches for each symbol's last ``length`` closes, with ``horizon``-row forward returns.

    Any symbol's non-flat chart is a candidate, provided its forward return was known before the query chart
    starts. Each query searches at least ``probes`` cells, and proportionally more when less history is eligible.
    Queries with too few matches fall back to searching all cells.
    """
    closes = materialize(closes)
    charts = _build_chart_windows(closes, length, horizon)
    queries, query_count = materialize_with_metric(
        charts.filter("is_last").select("symbol", "begins", "chart"), F.count("*")
    )
    candidates = charts.filter(col("known_on").isNotNull()).select(
        "symbol", "date", "known_on", "forward_return", "chart"
    )
    sample = (
        candidates.orderBy(xxhash64("symbol", "date"))
        .limit(CELL_COUNT_FACTOR * isqrt(query_count) + 1)
        .toArrow()
    )
    centroids = _normalize_charts(sample["chart"], length)

    @arrow_udf("array<bigint>")
    def find_nearest_cells(batch: pa.Array, cell_counts: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(
                _normalize_charts(batch, length), centroids, cell_counts.to_numpy()
            ),
            pa.list_(pa.int64()),
        )

    def assign_cells(df: DataFrame, cell_count: Column) -> DataFrame:
        return materialize(
            df.withColumn("cell", explode(find_nearest_cells("chart", cell_count)))
        )

    candidates = assign_cells(candidates, lit(1))
    eligible_queries = queries.join(
        broadcast(_count_available_history(queries, candidates)), "begins"
    ).filter("available > 0")
    scaled_probes = ceil(probes * col("total") / col("available"))
    matches = materialize(
        _find_top_matches(
            assign_cells(eligible_queries, scaled_probes),
            candidates,
            length,
            count,
            block_rows,
        )
    )
    fallback = eligible_queries.join(
        matches.groupBy("symbol").count(), "symbol", "left"
    )
    fallback = assign_cells(
        fallback.filter(zeroifnull("count") < least("available", lit(count))),
        lit(len(centroids)),
    )
    if fallback.isEmpty():
        return matches
    return matches.join(fallback, "symbol", "left_anti").union(
        _find_top_matches(fallback, candidates, length, count, block_rows)
    )


def _build_chart_windows(closes: DataFrame, length: int, horizon: int) -> DataFrame:
    charts = closes.select(
        "symbol",
        "date",
        collect_list("close")
        .over(trailing_window(date_window(), length))
        .alias("chart"),
        lag("date", length - 1).over(date_window()).alias("begins"),
        lead("date").over(date_window()).isNull().alias("is_last"),
        lead("date", horizon).over(date_window()).alias("known_on"),
        simple_return(lead("close", horizon).over(date_window()), "close").alias(
            "forward_return"
        ),
    )
    return charts.filter(
        col("begins").isNotNull()
        & (array_max("chart") - array_min("chart") > TOLERANCE)
    )


def _count_available_history(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count how many of the ``total`` candidates are ``available`` before each query start date."""
    events = candidates.selectExpr("known_on as begins", "1 as known").union(
        queries.selectExpr("begins", "0")
    )
    # Unpartitioned windows are safe here because there is only one row per date.
    daily_counts = events.groupBy("begins").agg(F.sum("known").alias("known"))
    window = Window.orderBy("begins")
    available = F.sum("known").over(preceding_window(window))
    total = F.sum("known").over(Window.partitionBy())
    return daily_counts.select(
        "begins", available.alias("available"), total.alias("total")
    )


def _find_top_matches(
    queries: DataFrame, candidates: DataFrame, length: int, count: int, block_rows: int
) -> DataFrame:
    """Find each query's top matches in its cells, salting large cells on both sides into one group per block pair."""

    def score_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by(
            [("symbol", "ascending"), ("date", "ascending")]
        )
        query_vectors = _normalize_charts(query_block["chart"], length)
        candidate_vectors = _normalize_charts(candidate_block["chart"], length)
        start_dates = query_block["begins"].to_numpy()
        known_on = candidate_block["known_on"].to_numpy()
        k = min(count, len(candidate_block))
        top_indices = np.zeros((len(query_block), k), int)
        top_scores = np.zeros((len(query_block), k))
        for start in range(0, len(query_block), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            similarity = np.where(
                known_on < start_dates[batch, None],
                query_vectors[batch] @ candidate_vectors.T,
                -np.inf,
            )
            top_indices[batch] = (
                np.argpartition(-similarity, range(k), axis=1)[:, :k] if k else 0
            )
            top_scores[batch] = np.take_along_axis(
                similarity, top_indices[batch], axis=1
            )
        row, rank = np.nonzero(top_scores > -np.inf)
        match = candidate_block.take(top_indices[row, rank])
        columns = [
            query_block["symbol"].take(row),
            match["symbol"],
            match["date"],
            top_scores[row, rank].clip(-1, 1),
        ]
        return pa.table(
            [*columns, match["forward_return"]],
            [column.split()[0] for column in MATCH_SCHEMA.split(", ")],
        )

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(F.count("*") / block_rows).alias(name))

    def group_by_block_pair(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> GroupedData:
        salted = df.join(block_counts, "cell").withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return replicated.toDF(*replicated.columns).groupBy("cell", "row", "column")

    # Small enough to broadcast: at most one row per centroid.
    block_counts = broadcast(
        materialize(
            count_blocks(queries, "row").join(
                count_blocks(candidates, "column"), "cell"
            )
        )
    )
    query_groups = group_by_block_pair(
        queries.select("cell", "symbol", "begins", "chart"), "row", "column"
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        desc("similarity"), "match_symbol", "match_date"
    )
    matches = query_groups.cogroup(
        group_by_block_pair(candidates, "column", "row")
    ).applyInArrow(score_block_pair, MATCH_SCHEMA)
    ranked = matches.select(
        "symbol",
        row_number().over(rank_window).alias("match_rank"),
        *matches.columns[1:],
    )
    return ranked.filter(col("match_rank") <= count)


def _normalize_charts(charts: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    prices = pc.list_flatten(charts).to_numpy().reshape(-1, length)
    centred = prices - prices.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    cells = []
    for start in range(0, len(vectors), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        similarity = vectors[batch] @ centroids.T
        order = (
            similarity.argmax(axis=1, keepdims=True)
            if counts[batch].max() == 1
            else np.argsort(-similarity, axis=1)
        )
        cells += [row[:count] for row, count in zip(order, counts[batch])]
    return cells
