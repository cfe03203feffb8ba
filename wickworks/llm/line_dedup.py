"""Cross-document line deduplication, for removing boilerplate such as menus, notices and licences.

Only line hashes are sorted. They are range-partitioned by hash, document and position, so a very common line spreads
over many partitions instead of causing skew. The first document of each hash at a partition boundary is broadcast.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from wickworks.llm.chunks import (
    Batches,
    map_chunks,
    map_partitions,
    expand_run_lengths,
    mark_run_starts,
)
from wickworks.llm.corpus import drop_null_doc_ids, texts
from wickworks.llm.scratch import stored
from wickworks.session import materialize

SORT_COLUMNS = ("high", "low", "doc_id", "line")


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Build a bitmap of lines to keep for each document with lines to drop: ``doc_id``, ``n_dropped`` and ``flips``.

    Text is split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace and
    ASCII-lowercased. A key of at least ``min_length`` code points is kept only in the smallest ``doc_id``
    that contains it, including any repeats within that document. Keys are compared by a 128-bit hash.

    The bitmap is run-length encoded: it starts as "keep" and toggles at each zero-based line number in
    ``flips``. Null or empty text is one empty line, so nothing is dropped. Rows that share a ``doc_id`` are
    treated as one document, rows with a null ``doc_id`` are skipped, and other columns are ignored.
    """
    hash_chunk = partial(_hash_lines, min_length=min_length)
    hashes = stored(
        map_chunks(
            texts(docs), hash_chunk, "high long, low long, doc_id long, line int"
        )
    )
    sorted_hashes = materialize(
        hashes.repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(*SORT_COLUMNS)
    )
    owners_bc = docs.sparkSession.sparkContext.broadcast(
        _collect_boundary_owners(sorted_hashes)
    )
    duplicates = map_partitions(
        sorted_hashes,
        lambda batches: _find_duplicate_lines(batches, owners_bc.value),
        "doc_id long, line int",
    )
    next_lines = transform("lines", lambda line: line + 1)
    flips = sort_array(
        concat(array_except("lines", next_lines), array_except(next_lines, "lines"))
    )
    lines_by_doc = duplicates.groupBy("doc_id").agg(collect_set("line").alias("lines"))
    return lines_by_doc.select(
        "doc_id", size("lines").cast("long").alias("n_dropped"), flips.alias("flips")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct, with ``n_lines``, ``n_dropped`` and the filtered text in ``kept``."""
    rows = drop_null_doc_ids(docs).select(struct("*").alias("doc"))
    lines = split(coalesce("doc.text", lit("")), "\n").alias("lines")
    # Bitmaps grow with the corpus but are small relative to a partition's text, so a shuffle hash join avoids a sort.
    return (
        rows.join(
            bitmaps.hint("shuffle_hash"), col("doc.doc_id") == col("doc_id"), "left"
        )
        .select("doc", lines, "n_dropped", "flips")
        .select(
            "doc",
            size("lines").cast("long").alias("n_lines"),
            zeroifnull("n_dropped").alias("n_dropped"),
            array_join(_select_kept_lines(col("lines"), col("flips")), "\n").alias(
                "kept"
            ),
        )
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove the duplicate lines found by ``build_keep_bitmaps``, preserving all columns.

    Text with no dropped lines is unchanged, even if null. Text with every line dropped becomes an empty string.
    """
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs, min_length))
    text = when(col("n_dropped") > 0, col("kept")).otherwise(col("doc.text"))
    return cleaned.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _hash_lines(docs: pa.RecordBatch, min_length: int) -> dict:
    lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
    doc_idx, line_numbers = expand_run_lengths(pc.list_value_length(lines).to_numpy())
    keys = pc.ascii_trim(lines.flatten(), " \t\n\v\f\r")
    long_enough = pc.utf8_length(keys).to_numpy() >= min_length
    digests = b"".join(
        map(
            xxh3_128_digest,
            keys.filter(long_enough).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    doc_ids = docs["doc_id"].to_numpy()[doc_idx[long_enough]]
    return {
        "high": high,
        "low": low,
        "doc_id": doc_ids,
        "line": line_numbers[long_enough],
    }


def _collect_boundary_owners(sorted_hashes: DataFrame) -> dict[tuple[int, int], int]:
    """Map each partition's last hash to its owner (smallest ``doc_id``), giving at most one entry per partition."""
    last_hash_first_doc = F.max(
        struct("high", "low", bitwise_not("doc_id").alias("inverted"))
    ).alias("last")
    boundaries = (
        sorted_hashes.groupBy(spark_partition_id())
        .agg(last_hash_first_doc)
        .select("last.*")
        .collect()
    )
    return {(high, low): ~inverted for high, low, inverted in sorted(boundaries)}


def _find_duplicate_lines(
    batches: Batches, boundary_owners: Mapping[tuple[int, int], int]
) -> Iterator[dict]:
    """Stream one sorted partition, yielding the lines whose hash first occurs in an earlier document."""
    known_owners = boundary_owners
    for batch in batches:
        high, low, doc_ids, lines = (batch[name].to_numpy() for name in SORT_COLUMNS)
        is_run_start = mark_run_starts(high, low)
        owners = doc_ids[is_run_start]
        owners[0] = known_owners.get((high[0], low[0]), owners[0])
        known_owners = {(high[-1], low[-1]): owners[-1]}
        is_duplicate = doc_ids != owners[np.cumsum(is_run_start) - 1]
        yield {"doc_id": doc_ids[is_duplicate], "line": lines[is_duplicate]}


def _select_kept_lines(lines: Column, flips: Column) -> Column:
    def slice_kept_run(run_idx: Column) -> Column:
        start = zeroifnull(get(flips, 2 * run_idx - 1))
        stop = coalesce(get(flips, 2 * run_idx), greatest(size(lines), start))
        return F.slice(lines, start + 1, stop - start)

    run_indices = sequence(lit(0), shiftright(array_size(flips), 1))
    return coalesce(flatten(transform(run_indices, slice_kept_run)), lines)
