"""Weighted mixing of data sources into shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Each output shard samples its number of slots per
source from a multinomial distribution. A source's n-th slot overall gets the n-th block of a pseudorandom
permutation that changes every epoch, so blocks are sampled without replacement within an epoch. Slots and blocks
are then joined by index. No text is shuffled until ``Mixture.blocks`` is used.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, floor, isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wickworks.llm.chunks import Batches, map_partitions, expand_run_lengths
from wickworks.llm.corpus import WORD_PATTERN, texts
from wickworks.llm.scratch import get_shuffle_partitions, stored
from wickworks.session import create_literal_df

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

SOURCES_SCHEMA = (
    "number int, source string, source_size long, target double, lanes long"
)
SLOTS_SCHEMA = "shard long, slot int, number int, epoch long, block long, room long"
SHARD_BATCH_SIZE = 64
SHUFFLE_ROUNDS = 48
# The shifts and multipliers of the SplitMix64 hash.
SPLITMIX = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``documents`` has ``doc_id, source, size, source_size, target``. ``spans`` assigns document spans to slots:
    ``shard, slot, source, epoch, position, doc_id, first_word, n_words``. All indices are zero-based.
    """

    documents: DataFrame
    spans: DataFrame

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble the planned blocks as ``shard, slot, source, epoch, n_words, doc_ids, text``.

        Within a block, words are separated by spaces and documents by line feeds, in ``doc_ids`` order.
        """
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            collect_list(struct("*")).alias("spans")
        )
        deduped_docs = (
            texts(docs)
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"))
        )
        words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")

        def with_text(span: Column) -> Column:
            return span.withField(
                "text",
                concat_ws(" ", F.slice("words", span.first_word + 1, span.n_words)),
            )

        # Also referencing the words column outside the lambda keeps Spark from re-splitting the text for each span.
        spans_with_text = when(F.size("words") > 0, transform("spans", with_text))
        return (
            deduped_docs.join(spans_by_doc, "doc_id")
            .select(words, "spans")
            .select(inline(spans_with_text))
            .repartition("shard", "slot")
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                F.sum("n_words").alias("n_words"),
                sort_array(collect_list(struct("position", "doc_id", "text"))).alias(
                    "pieces"
                ),
            )
            .withColumns(
                {
                    "doc_ids": col("pieces.doc_id"),
                    "text": array_join("pieces.text", "\n"),
                }
            )
            .drop("pieces")
        )


@dataclass(frozen=True)
class Schedule:
    """Assigns a block to each slot, given per-source ``sizes`` and ``quotas`` in words.

    A source's final partial block comes last in every epoch, so a draw's word offset can be computed from its index.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, self.sizes.clip(min=1))
        return epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return ceil(self.draws.sum() / self.shard_blocks)

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the source ``number``, ``epoch``, ``block`` and remaining quota (``room``) per ``shard, slot``."""

        def sample_partition(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for start in batch["id"].to_pylist():
                    yield from self._draw_shards(
                        range(start, min(self.shards, start + SHARD_BATCH_SIZE))
                    )

        n_partitions = min(
            self.shards // SHARD_BATCH_SIZE + 1, get_shuffle_partitions(spark)
        )
        return map_partitions(
            spark.range(0, self.shards, SHARD_BATCH_SIZE, n_partitions),
            sample_partition,
            SLOTS_SCHEMA,
        )

    def _draw_shards(self, shards: range) -> Iterator[dict]:
        """Sample a shard range. Each gets a proportional share of every source's draws, so ranges run in parallel."""
        offsets = np.random.default_rng(self.seed).integers(
            self.shards, size=len(self.sizes)
        )
        bounds = [
            (self.draws.astype(object) * edge + offsets) // self.shards
            for edge in (shards.start, shards.stop)
        ]
        drawn, target = np.array(bounds, np.int64)
        for shard in shards:
            rng = np.random.default_rng([self.seed, shard])
            counts = _sample_capped_multinomial(
                rng, (target - drawn).sum() // (shards.stop - shard), target - drawn
            )
            source_idx, rank = expand_run_lengths(counts)
            slots = {
                "shard": np.full(len(rank), shard),
                "slot": rng.permutation(len(rank)),
                "number": source_idx,
            }
            yield slots | self._blocks_drawn(source_idx, drawn[source_idx] + rank)
            drawn = drawn + counts

    def _blocks_drawn(self, source_idx: np.ndarray, draw_idx: np.ndarray) -> dict:
        epoch, index = np.divmod(draw_idx, self.blocks[source_idx])
        full_blocks = self.sizes[source_idx] // self.block_words
        shuffled = permute_indices(
            index,
            full_blocks.clip(min=1),
            _splitmix_hash(_splitmix_hash(source_idx, self.seed), epoch),
        )
        remaining_quota = (
            self.quotas[source_idx]
            - epoch * self.sizes[source_idx]
            - index * self.block_words
        )
        return {
            "epoch": epoch,
            "block": np.where(index < full_blocks, shuffled, index),
            "room": remaining_quota,
        }


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``volume`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that takes the
    sources, sorted by code point with null last, and returns their weights. Each source is capped at ``max_epochs``
    times its word count, and the excess is redistributed to the others. A source's last block is truncated to
    meet its target exactly.

    Words are split on ASCII whitespace, and null text has no words. A null source is treated as its own source.
    Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    The plan is deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    spark = docs.sparkSession
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
    row_sizes = texts(docs, col("source").cast("string")).select(
        "doc_id", struct("source", size).alias("row")
    )
    doc_sizes = stored(
        row_sizes.groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "row.*")
    )
    # Safe to collect: one row per source, the same as the number of weights.
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("words"), count("*").alias("docs"))
        .collect()
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    word_counts = [row.words for row in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0.0) for name in names]
    )
    targets = allocate_capped_targets(
        volume * sum(word_counts), source_weights, [max_epochs * n for n in word_counts]
    )
    quotas = [
        min(round(target), floor(max_epochs * n))
        for target, n in zip(targets, word_counts)
    ]
    bucket_counts = [isqrt(row.docs) for row in totals]
    sources = create_literal_df(
        spark,
        zip(range(len(names)), names, word_counts, targets, bucket_counts),
        SOURCES_SCHEMA,
    )

    documents = doc_sizes.withColumnRenamed("source", "own").join(
        sources, col("own").eqNullSafe(col("source"))
    )
    schedule = Schedule(
        np.array(word_counts, np.int64),
        np.array(quotas, np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    # Force a sort-merge join: slots are generated from a few rows, so Spark would underestimate and broadcast them.
    spans = (
        _pack_documents(documents, block_words, seed)
        .join(schedule.slots(spark).hint("merge"), ["number", "block"])
        .withColumn("n_words", least("n_words", col("room") - col("position")))
        .filter("n_words > 0")
    )
    return Mixture(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        spans.select(
            "shard",
            "slot",
            "source",
            "epoch",
            "position",
            "doc_id",
            "first_word",
            "n_words",
        ),
    )


def allocate_capped_targets(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``total`` in proportion to the weights, redistributing any amount that exceeds a cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative.")
    targets = [0.0] * len(caps)
    remaining_weight = sum(weights)
    positive_indices = [i for i, weight in enumerate(weights) if weight > 0]
    for i in sorted(positive_indices, key=lambda i: caps[i] / weights[i]):
        targets[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def permute_indices(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``0 .. size - 1`` determined by its key.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """
    for round_idx in range(SHUFFLE_ROUNDS):
        round_key = _splitmix_hash(key, round_idx)
        partner = (round_key % size - index) % size
        index = np.where(
            _splitmix_hash(round_key, np.maximum(index, partner)) < 0, partner, index
        )
    return index


def _splitmix_hash(key: np.ndarray, value: np.ndarray | int) -> np.ndarray:
    for addend in (1, value):
        bits = (key + addend).view(np.uint64)
        for shift, multiplier in SPLITMIX:
            bits = (bits ^ bits >> shift) * multiplier
        key = bits.view(np.int64)
    return key


def _pack_documents(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one span for each block a document overlaps.

    A source's n documents are hashed into about sqrt(n) buckets (``lane``) for the cumulative sum, which limits
    each window partition to about sqrt(n) rows.
    """
    bucketed = documents.filter("size > 0").withColumn(
        "lane", pmod(xxhash64("doc_id", lit(seed)), "lanes")
    )

    def compute_word_offset(order_col: Column | str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    buckets = bucketed.groupBy("number", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        "number", "lane", compute_word_offset("lane", "number").alias("lane_start")
    )
    doc_blocks = (
        bucketed.withColumn(
            "start",
            compute_word_offset(xxhash64(lit(seed), "doc_id"), "number", "lane"),
        )
        .join(buckets, ["number", "lane"])
        .selectExpr(
            "number",
            "source",
            "doc_id",
            "lane_start + start AS start",
            "lane_start + start + size AS stop",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
        )
    )
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    return doc_blocks.select(
        "number",
        "source",
        "block",
        "doc_id",
        (span_start - block_start).alias("position"),
        (span_start - col("start")).alias("first_word"),
        (least("stop", block_start + block_words) - span_start).alias("n_words"),
    )


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, caps: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to each source's remaining capacity, resampling any draws that exceed a cap."""
    counts = np.zeros_like(caps)
    while n_unfilled := n_slots - counts.sum():
        capacity = caps - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, capacity / capacity.sum()), capacity
        )
    return counts
