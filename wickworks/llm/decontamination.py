"""Benchmark contamination detection by size-partitioned MinHash containment search, using only SQL functions.

A benchmark item is much shorter than a document that quotes it, so Jaccard similarity is uninformative. Matching
uses containment instead: the fraction of the item's shingles found in the document. As in LSH Ensemble
(Zhu et al., 2016), items are partitioned by size and the sketches are tuned for each partition.

An item's sketch is a bottom-k MinHash, where k exceeds the number of missing shingles allowed for the partition's
largest item. A document's sketch contains all its hashes up to the maximum sketch hash of the partitions it is
long enough to match, so it grows with the document. A document that contains an item must therefore overlap its
sketch, wherever the shingles occur, so there are no false negatives. Candidates are verified on the shingle text.

Items shorter than a shingle form additional partitions, for which documents are shingled at the items' own widths.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    size,
    split,
    struct,
    xxhash64,
)

from wickworks.llm.corpus import drop_null_doc_ids, texts
from wickworks.llm.scratch import stored
from wickworks.operators.joins import broadcast_if_small

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Minimum number of shared sketch hashes, so that a single common phrase does not produce a candidate.
MIN_HITS = 2
# Shingles in more items than this, such as prompt boilerplate, are added to a sketch only when no others remain.
COMMON_SHINGLE_THRESHOLD = 8


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``items`` has ``item_id`` and ``text`` columns. Returns ``doc_id, item_id, n_shingles, n_shared, containment``.
    Tokens are lowercased runs of letters and digits, so matching ignores punctuation and formatting. An item with
    fewer than ``shingle_words`` tokens becomes one shorter shingle and matches any document containing that token
    sequence. Text that is null or has no tokens matches nothing. In both inputs, rows with the same ID are treated
    as one text, rows with a null ID are dropped, and other columns are ignored. If either is empty, so is the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    docs = texts(docs)
    item_shingles = _build_item_shingles(items, threshold, shingle_words)
    widths = sorted(
        {
            shingle_words,
            *(row.width for row in item_shingles.select("width").distinct().collect()),
        }
    )
    candidates = stored(
        _find_candidate_pairs(
            docs, _build_item_sketches(item_shingles, threshold), widths
        )
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    lookup = broadcast_if_small(item_shingles.select("shingle").distinct())
    matches = (
        _build_document_shingles(candidate_docs, widths)
        .join(lookup, "shingle", "left_semi")
        .select("doc_id", "shingle")
    )
    # Join each candidate to only its own item's shingles, so a prompt shared by many items causes no fan-out.
    return (
        candidates.join(
            broadcast_if_small(item_shingles.drop("hash", "width")), "item_id"
        )
        .join(matches.distinct().hint("merge"), ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_id", "n_shingles", "needed")
        .agg(count("*").alias("n_shared"))
        .filter("n_shared >= needed")
        .selectExpr(
            "doc_id",
            "item_id",
            "n_shingles",
            "n_shared",
            "n_shared / n_shingles AS containment",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_contamination(docs, items, threshold, shingle_words)
        .select("doc_id")
        .distinct()
    )
    keyed_docs = drop_null_doc_ids(docs).select("doc_id", struct("*").alias("doc"))
    return keyed_docs.join(contaminated_ids, "doc_id", "left_anti").select("doc.*")


def _explode_shingles(df: DataFrame, id_col: str, width: int) -> DataFrame:
    """Explode each text into one row per ``shingle``, with its ``hash`` and the text's number of ``positions``."""
    tokenized = df.select(
        id_col, regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0).alias("words")
    )
    with_positions = tokenized.withColumn(
        "positions", greatest(size("words") - width + 1, lit(1))
    )
    word_cols = [f"word_{i}" for i in range(width)]
    shifted = [
        F.slice("words", i + 1, col("positions")).alias(name)
        for i, name in enumerate(word_cols)
    ]
    return with_positions.select(
        id_col, "positions", inline(arrays_zip(*shifted))
    ).select(
        id_col,
        "positions",
        concat_ws(" ", *word_cols).alias("shingle"),
        xxhash64(*word_cols).alias("hash"),
    )


def _build_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Shingle the documents at each width and union the results."""
    by_width = [
        _explode_shingles(docs, "doc_id", width).withColumn("width", lit(width))
        for width in widths
    ]
    return reduce(DataFrame.union, by_width)


def _min_required_matches(n_shingles: Column, threshold: float) -> Column:
    """Return how many of ``n_shingles`` must match to reach the threshold, allowing for floating-point error."""
    return ceil(n_shingles * threshold - 1e-9)


def _build_item_shingles(items: DataFrame, threshold: float, width: int) -> DataFrame:
    shingles = (
        _explode_shingles(items.filter("item_id IS NOT NULL"), "item_id", width)
        .drop("positions")
        .distinct()
    )
    with_counts = shingles.withColumn(
        "n_shingles", count("*").over(Window.partitionBy("item_id"))
    )
    min_matches = _min_required_matches(col("n_shingles"), threshold)
    item_width = size(split("shingle", " "))
    return stored(with_counts.withColumns({"needed": min_matches, "width": item_width}))


def _build_item_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per sketch hash, with the item's size ``partition`` and the ``hits`` a candidate needs."""
    partition = F.pow(2, ceil(log2("n_shingles"))).cast("long")
    k = least(
        partition - _min_required_matches(partition, threshold) + MIN_HITS,
        col("n_shingles"),
    )
    max_missing = col("n_shingles") - col("needed")
    common_flags = shingles.groupBy("hash").agg(
        (count("*") > COMMON_SHINGLE_THRESHOLD).alias("common")
    )
    return stored(
        shingles.join(common_flags, "hash")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("item_id").orderBy("common", "hash")),
        )
        .filter(col("place") <= k)
        .select(
            "hash",
            "item_id",
            "needed",
            "width",
            partition.alias("partition"),
            (k - max_missing).alias("hits"),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    # Size partitions are powers of two, so this collects a few dozen rows at most.
    partitions = (
        sketches.groupBy("width", "partition")
        .agg(F.min("needed"), F.max("hash"))
        .collect()
    )
    in_sketch = lit(False)
    for width, _, min_positions, max_hash in partitions:
        in_sketch |= (
            (col("width") == width)
            & (col("positions") >= min_positions)
            & (col("hash") <= max_hash)
        )
    return (
        _build_document_shingles(docs, widths)
        .filter(in_sketch)
        .join(broadcast_if_small(sketches.select("hash", "item_id", "hits")), "hash")
        .groupBy("doc_id", "item_id", "hits")
        .agg(count_distinct("hash").alias("shared"))
        .filter("shared >= hits")
        .select("doc_id", "item_id")
    )
