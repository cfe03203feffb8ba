"""Near-duplicate detection using SimHash (Charikar, 2002) and a deletion-variant index.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs by at
most one bit. Fingerprints with the same value in a given segment form a *cell*. Each cell is indexed under
every variant of its value with one wildcard bit, and an equi-join on these variants finds cells that differ by
one bit. A variant belongs to at most two cells, so the join has no hot keys. Candidate pairs within a cell or
across two such cells are then verified in bounded-size tiles, which emit a spanning forest instead of all
matching pairs. Within a tile, the bits are split into d + 1 interleaved *bands*, and only fingerprints that
match on an entire band are compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from wickworks.llm.chunks import (
    Batches,
    slice_by_size,
    map_chunks,
    map_partitions,
    expand_run_lengths,
)
from wickworks.llm.components import label_connected_components
from wickworks.llm.corpus import drop_null_doc_ids, select_text_bytes
from wickworks.llm.scratch import get_shuffle_partitions, stored
from wickworks.llm.skew import salted_lookup_join

HASH_SEED = 42
COUNT_BATCH_SIZE = 2**15
SORT_BATCH_SIZE = 2**14
COMPARE_BATCH_SIZE = 2**16
# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` of the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. Text with fewer
    than ``shingle_words`` words forms a single shingle. Null text or text with no words has fingerprint zero.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words) for text in chunk["text"].to_pylist()
        )
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": np.frombuffer(fingerprints, "<i8"),
        }

    return map_chunks(
        select_text_bytes(docs), fingerprint_chunk, "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively, so all texts with no words
    share a group. Duplicate rows get the same result, rows with a null ``doc_id`` are dropped, and other
    columns are ignored.
    """
    return link_fingerprints(
        stored(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id`` and preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = stored(groups.filter("doc_id = component_id").select("doc_id"))
    packed_docs = drop_null_doc_ids(docs).select("doc_id", struct("*").alias("doc"))
    return (
        packed_docs.join(canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_side: int = 2048
) -> DataFrame:
    """Add ``component_id`` to ``doc_id, fingerprint`` rows. Fingerprints are deduplicated before the search."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    unique_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = label_connected_components(
        stored(_find_spanning_edges(unique_fingerprints, max_distance, tile_side))
    ).toDF("fingerprint", "label")
    labeled = unique_fingerprints.join(labels, "fingerprint", "left")
    labeled = stored(labeled.withColumn("label", coalesce("label", "fingerprint")))
    component_ids = labeled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components = salted_lookup_join(
        labeled, component_ids, ["label"], "fingerprint"
    ).select("fingerprint", "component_id")
    return salted_lookup_join(
        fingerprints, components, ["fingerprint"], "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), COUNT_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + COUNT_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _find_spanning_edges(
    unique_fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Return fingerprint edges ``a, b`` with the same connected components as all pairs within ``max_distance``."""
    num_partitions = get_shuffle_partitions(unique_fingerprints.sparkSession)
    num_segments = max_distance // 2 + 1
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high).alias("high"),
            col("fingerprint")
            .bitwiseAND(int(np.uint64(2**high - 2**low).view(np.int64)))
            .alias("value"),
        )
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    members = unique_fingerprints.select("fingerprint", inline(array(*segments)))
    cells = stored(
        members.groupBy("low", "high", "value").agg(
            ceil(count("*") / tile_side).alias("parts"),
            when(count("*") == 1, F.min("fingerprint")).alias("sole"),
        )
    )
    blocks = (
        salted_lookup_join(members, cells, ["low", "high", "value"], "fingerprint")
        .groupBy("low", "value", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
        .hint("merge")
    )
    tiles = (
        _find_candidate_cell_pairs(
            cells.repartition(num_partitions, "low", "value"), max_distance
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .join(blocks, ["low", "value", "part"])
        .withColumn("other_part", explode(sequence(lit(0), col("other_parts") - 1)))
        .filter("value != other_value OR part <= other_part")
        .join(
            blocks.toDF("low", "other_value", "other_part", "others"),
            ["low", "other_value", "other_part"],
        )
    )
    verify = partial(_verify_tiles, max_distance=max_distance)
    return map_partitions(
        tiles.select("members", "others"), verify, "a long, b long"
    ).distinct()


def _find_candidate_cell_pairs(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return cell pairs that differ by one bit and may contain a match, plus a self-pair for each multi-member cell."""
    bit_mask = expr("shiftleft(1L, wildcard)")
    variants = cells.withColumn("wildcard", explode(sequence("low", col("high") - 1)))
    zero_variants = variants.filter(col("value").bitwiseAND(bit_mask) == 0)
    one_variants = variants.filter(col("value").bitwiseAND(bit_mask) != 0).select(
        "wildcard",
        col("value").bitwiseXOR(bit_mask).alias("value"),
        col("parts").alias("other_parts"),
        col("sole").alias("other_sole"),
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    neighbor_pairs = (
        zero_variants.join(one_variants.hint("merge"), ["value", "wildcard"])
        .filter(
            zeroifnull(bit_count(col("sole").bitwiseXOR(col("other_sole"))))
            <= max_distance
        )
        .select(
            "low",
            "value",
            "parts",
            col("value").bitwiseOR(bit_mask).alias("other_value"),
            "other_parts",
        )
    )
    return neighbor_pairs.union(
        cells.filter("sole IS NULL").select("low", "value", "parts", "value", "parts")
    )


def _verify_tiles(tiles: Batches, max_distance: int) -> Iterator[dict]:
    """Yield spanning edges for verified pairs, batching small tiles and chunking large ones to bound memory use."""
    for batch in tiles:
        sizes = sum(pc.list_value_length(side).to_numpy() for side in batch.columns)
        for batch_slice in slice_by_size(sizes, SORT_BATCH_SIZE):
            left, right = batch[batch_slice].columns
            nodes, node_ids = np.unique_inverse(
                np.concatenate([left.flatten(), right.flatten()])
            )
            left_nodes, right_nodes = np.split(node_ids, [len(left.flatten())])
            roots = np.arange(len(nodes))
            for left_idx, right_idx in _find_pairs_within_distance(
                left, right, max_distance
            ):
                roots = _union_components(
                    roots, left_nodes[left_idx], right_nodes[right_idx]
                )
            is_non_root = nodes[roots] != nodes
            yield {"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]}


def _find_pairs_within_distance(
    left: pa.Array, right: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into the flattened tile sides for pairs within ``max_distance``. Pairs may be repeated."""
    left_values, right_values = (
        side.flatten().to_numpy().view(np.uint64) for side in (left, right)
    )
    left_tiles, right_tiles = (
        side.value_parent_indices().to_numpy().astype(np.uint64)
        for side in (left, right)
    )
    for first_bit in range(max_distance + 1):
        band_mask = np.uint64(
            sum(1 << bit for bit in range(first_bit, 64, max_distance + 1))
        )
        left_keys, right_keys = (
            left_values & band_mask
        ) + left_tiles * HASH_MULTIPLIER, (
            right_values & band_mask
        ) + right_tiles * HASH_MULTIPLIER
        left_order, right_order = np.argsort(left_keys), np.argsort(right_keys)
        starts, stops = (
            np.searchsorted(right_keys[right_order], left_keys[left_order], side)
            for side in ("left", "right")
        )
        for batch_slice in slice_by_size(stops - starts, COMPARE_BATCH_SIZE):
            probe_idx, offsets = expand_run_lengths(
                stops[batch_slice] - starts[batch_slice]
            )
            left_idx = left_order[batch_slice][probe_idx]
            right_idx = right_order[starts[batch_slice][probe_idx] + offsets]
            is_match = (
                np.bitwise_count(left_values[left_idx] ^ right_values[right_idx])
                <= max_distance
            )
            yield left_idx[is_match], right_idx[is_match]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
