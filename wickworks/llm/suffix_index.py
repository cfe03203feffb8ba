"""Exact substring deduplication using suffix arrays and the logarithmic method (Bentley and Saxe, 1980).

A sparse suffix array is built for each batch of documents (see ``wickworks.llm.suffixes`` for terminology). It
is merge-joined with the existing levels, and suffixes that share a seed are written to a match log. The array
then becomes a new level. Levels with equal batch counts are merged, so n batches occupy about log2(n) levels.
Identical windows always have identical seeds, so the log captures every repeat.

All levels are tables with the same bucketing, so scans and merges need no shuffle. Bucketing on both the seed
and its ``copy`` number distributes hot seeds across all buckets.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from wickworks.llm.chunks import map_chunks, map_partitions, rebatch_by_key
from wickworks.llm.corpus import select_text_bytes
from wickworks.llm.scratch import (
    Folder,
    PersistentFolder,
    releasing_shuffles,
    get_shuffle_partitions,
    stored,
)
from wickworks.llm.skew import salted_lookup_join
from wickworks.llm.suffixes import (
    SPANS_SCHEMA,
    SUFFIXES_SCHEMA,
    MATCH_RESULTS_SCHEMA,
    compare_windows,
    repeated_spans,
    sparse_suffix_array,
)
from wickworks.session import ScratchDirectory, resolve_hadoop_path, create_literal_df

KEY = ["seed", "copy"]
PLACE = ["context", "doc_id", "start", "length"]
MATCHES_SCHEMA = "seed long, context long, doc_id long, start int, length int"
CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary"
)
STATE_SCHEMA = "window int, seed_bytes int, buckets int, levels array<struct<path: string, batches: int>>, logs array<string>"
SORT_BATCH_SIZE = 16 * 2**20


@dataclass(frozen=True)
class Level:
    table: str
    folder: Folder
    batches: int


class SuffixIndex:
    """An incremental index for finding substrings of ``window`` bytes that occur more than once.

    Longer seeds produce more suffixes and fewer false positives. A seed with more than ``crowd`` distinct
    contexts is split across multiple tasks. Neither setting affects the result, nor does adding a batch twice.

    Without ``home``, the index is stored in the shared directory until it is closed. With ``home``, it is persisted
    at that path, and a later application resumes from the last committed batch. Files under ``home`` are never
    deleted, including levels that have been merged, and only one application may write to it at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        window: int = 200,
        seed_bytes: int = 48,
        crowd: int = 1024,
        home: str | None = None,
    ):
        if not 8 <= seed_bytes <= window:
            raise ValueError(
                "A seed must be at least 8 bytes long, and no longer than the window."
            )
        self.spark = spark
        self.window = window
        self.seed_bytes = seed_bytes
        self.crowd = crowd
        self.home = home
        self.buckets = min(
            get_shuffle_partitions(spark),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        self.levels: list[Level] = []
        self._logs: list[str] = []
        if home:
            self._reopen()

    def __enter__(self) -> "SuffixIndex":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def add(self, docs: DataFrame) -> None:
        """Index a batch and log matches within it and against all earlier batches."""
        self._merge_equal_levels()
        build_suffixes = partial(
            sparse_suffix_array, window=self.window, seed_bytes=self.seed_bytes
        )
        new_level = self._write_level(
            map_chunks(
                select_text_bytes(docs),
                build_suffixes,
                SUFFIXES_SCHEMA,
                SORT_BATCH_SIZE,
            ),
            1,
            shuffle=True,
        )
        log_dir = self._new_folder("matches")
        stored(self._merge_scan(new_level), log_dir)
        self._logs.append(log_dir.path)
        self.levels.append(new_level)
        if self.home:
            self._record_state()

    def without_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove repeated substrings from ``docs``, which must contain every indexed document.

        Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the remaining bytes in ``kept``.
        """
        docs = select_text_bytes(docs)
        docs_with_spans = docs
        for name, spans in zip(("whole", "partial"), self._repeated_spans(docs)):
            spans_by_doc = spans.groupBy("doc_id").agg(
                collect_list(array("start", "stop")).alias(name)
            )
            docs_with_spans = docs_with_spans.join(spans_by_doc, "doc_id", "left")
        spans_to_remove = flatten(array_compact(array("whole", "partial")))
        return map_chunks(
            docs_with_spans.select("doc_id", "text", spans_to_remove.alias("cuts")),
            _remove_spans,
            CLEANED_SCHEMA,
        )

    def close(self) -> None:
        """Drop the level tables. Results remain readable because they only need the match logs."""
        while self.levels:
            self._drop(self.levels.pop())

    def _new_folder(self, kind: str) -> Folder:
        return (
            PersistentFolder(f"{self.home}/{kind}/{uuid.uuid4().hex}")
            if self.home
            else ScratchDirectory(self.spark)
        )

    def _record_state(self) -> None:
        """Append the index state as a single row. This write commits the batch."""
        levels = [(level.folder.path, level.batches) for level in self.levels]
        state = (self.window, self.seed_bytes, self.buckets, levels, self._logs)
        create_literal_df(self.spark, [state], STATE_SCHEMA).write.parquet(
            f"{self.home}/states", "append"
        )

    def _reopen(self) -> None:
        state_dir = f"{self.home}/states"
        hadoop_path, fs = resolve_hadoop_path(self.spark, state_dir)
        if not fs.exists(hadoop_path):
            return
        for state in (
            self.spark.read.schema(STATE_SCHEMA)
            .parquet(state_dir)
            .orderBy(size("logs").desc())
            .take(1)
        ):
            if (state.window, state.seed_bytes) != (self.window, self.seed_bytes):
                raise ValueError(
                    f"{self.home} has windows of {state.window} and seeds of {state.seed_bytes} bytes."
                )
            self.buckets, self._logs = state.buckets, state.logs
            self.levels = [
                self._attach_level(path, batches) for path, batches in state.levels
            ]

    def _attach_level(self, path: str, batches: int) -> Level:
        level = Level(_new_table_name(), PersistentFolder(path), batches)
        key_columns = ", ".join(KEY)
        bucket_spec = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {level.table} ({SUFFIXES_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}",
            path=path,
        )
        return level

    def _matches(self) -> DataFrame:
        if not self._logs:
            return create_literal_df(self.spark, [], MATCHES_SCHEMA)
        return self.spark.read.schema(MATCHES_SCHEMA).parquet(
            *self._logs, recursiveFileLookup=True
        )

    def _merge_scan(self, new_level: Level) -> DataFrame:
        """Return new suffixes that share a seed with another suffix, plus their matches in existing levels."""
        suffixes = self.spark.table(new_level.table)
        has_duplicate_key = count("*").over(Window.partitionBy(*KEY)) > 1
        matches = [
            suffixes.withColumn("twins", has_duplicate_key)
            .filter("shared OR twins")
            .select("seed", *PLACE)
        ]
        new_suffixes = (
            suffixes.filter("copy = 0")
            .select(*KEY, struct(*PLACE).alias("new"))
            .hint("merge")
        )
        for level in self.levels:
            matches.append(
                new_suffixes.join(self._leads(level, "old"), KEY).select(
                    "seed", inline(array("new", "old"))
                )
            )
        return reduce(DataFrame.unionByName, matches).withColumn(
            "seed", xxhash64("seed")
        )

    def _merge_equal_levels(self) -> None:
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            older, newer = self.levels[-2:]
            joined = (
                self._leads(older, "old")
                .hint("merge")
                .join(self._leads(newer, "new"), KEY, "full")
            )
            merged = joined.withColumn("place", coalesce("old", "new")).select(
                *KEY, "place.*"
            )
            self.levels[-2:] = [
                self._write_level(merged, 2 * older.batches, shuffle=False)
            ]
            self._drop(older)
            self._drop(newer)

    def _repeated_spans(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the spans of fully duplicated contexts and of partial matches between contexts that share a seed."""
        matches = self._matches()
        location = struct("doc_id", "start", "length")
        contexts = stored(
            matches.groupBy("seed", "context")
            .agg(F.min(location).alias("first"), F.max(location).alias("last"))
            .select(
                "seed",
                "context",
                "first.*",
                (col("first") != col("last")).alias("repeated"),
            )
        )
        # Anti-joining on non-repeated contexts allows doc_id in the join key, which avoids skew from common contexts.
        full_repeats = matches.join(
            contexts.filter("NOT repeated"), ["seed", "context", "doc_id"], "left_anti"
        )
        full_repeats = full_repeats.select(
            "doc_id", "start", (col("start") + col("length")).alias("stop")
        )
        return full_repeats, self._partial_repeats(contexts, docs)

    def _partial_repeats(self, contexts: DataFrame, docs: DataFrame) -> DataFrame:
        shared_seeds = contexts.groupBy("seed").count().filter("count > 1")
        num_parts = ceil(col("count") / self.crowd)
        context_ref = struct(
            "seed",
            num_parts.alias("parts"),
            pmod("context", num_parts).alias("part"),
            "start",
            "length",
        )
        candidates = salted_lookup_join(contexts, shared_seeds, ["seed"], "context")
        candidates_by_doc = candidates.groupBy("doc_id").agg(
            collect_list(context_ref).alias("wanted")
        )
        schema = "seed long, parts long, part long, doc_id long, start int, text binary"
        context_texts = map_chunks(
            docs.join(candidates_by_doc, "doc_id"), _extract_contexts, schema
        )
        match_results = self._by_group(
            context_texts.repartition("seed", "part").distinct(),
            "seed",
            compare_windows,
            MATCH_RESULTS_SCHEMA,
        )
        return self._by_group(
            match_results.repartition("route"), "route", repeated_spans, SPANS_SCHEMA
        )

    def _by_group(
        self, df: DataFrame, key: str, func: Callable, schema: str
    ) -> DataFrame:
        func = partial(func, window=self.window)
        return map_partitions(
            df.sortWithinPartitions(key),
            lambda batches: map(func, rebatch_by_key(batches, key)),
            schema,
        )

    def _leads(self, level: Level, alias: str) -> DataFrame:
        """Return one suffix per seed. Merged levels keep only these, since the rest are already in the match log."""
        first_suffixes = self.spark.table(level.table).filter("copy = 0")
        return (
            first_suffixes.dropDuplicates(KEY) if level.batches == 1 else first_suffixes
        ).select(*KEY, struct(*PLACE).alias(alias))

    def _write_level(self, suffixes: DataFrame, batches: int, shuffle: bool) -> Level:
        level = Level(_new_table_name(), self._new_folder("levels"), batches)
        suffixes = suffixes.repartition(self.buckets, *KEY) if shuffle else suffixes
        # Parquet v2 delta-encodes sorted strings as a common prefix length plus the remaining bytes.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "compression": "zstd",
        }
        writer = (
            suffixes.write.bucketBy(self.buckets, *KEY)
            .sortBy(*KEY)
            .options(**write_options)
        )
        with releasing_shuffles(self.spark):
            writer.saveAsTable(level.table, format="parquet", path=level.folder.path)
        return level

    def _drop(self, level: Level) -> None:
        self.spark.sql(f"DROP TABLE {level.table}")
        level.folder.remove()


def remove_repeats(
    docs: DataFrame, window: int = 200, batches: int = 4, **index_options: int
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Text is compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are removed,
    including the first and any that overlap. Returns one row per input row, with the same schema as
    ``SuffixIndex.without_repeats``. ``kept`` is binary because a span boundary may split a multibyte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with the same ``doc_id``
    count as one document, rows with a null ``doc_id`` are dropped, and other columns are ignored. The corpus is
    indexed in ``batches`` batches, which bounds shuffle storage without affecting the result.
    """
    with SuffixIndex(docs.sparkSession, window, **index_options) as index:
        for batch in range(batches):
            index.add(docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch))
        return index.without_repeats(docs)


def _new_table_name() -> str:
    return f"suffix_level_{uuid.uuid4().hex}"


def _extract_contexts(docs: pa.RecordBatch) -> dict:
    texts = docs["text"].to_pylist()
    doc_idx = docs["wanted"].value_parent_indices()
    context_refs = docs["wanted"].flatten()
    locations = zip(
        doc_idx.to_pylist(),
        context_refs.field("start").to_pylist(),
        context_refs.field("length").to_pylist(),
    )
    return {
        **{
            name: context_refs.field(name)
            for name in ("seed", "parts", "part", "start")
        },
        "doc_id": docs["doc_id"].take(doc_idx),
        "text": [texts[i][start : start + length] for i, start, length in locations],
    }


def _remove_spans(docs: pa.RecordBatch) -> dict:
    texts = docs["text"].to_pylist()
    all_spans = []
    cleaned_texts = []
    for text, spans_to_remove in zip(texts, docs["cuts"].to_pylist()):
        merged_spans, fragments, cursor = [], [], 0
        for start, stop in sorted(spans_to_remove or ()):
            if not merged_spans or start > cursor:
                merged_spans.append({"start": start})
                fragments.append(text[cursor:start])
            merged_spans[-1]["stop"] = cursor = max(cursor, stop)
        all_spans.append(merged_spans)
        cleaned_texts.append(b"".join([*fragments, text[cursor:]]))
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": all_spans,
        "kept": cleaned_texts,
    }
