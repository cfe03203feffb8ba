"""Document likelihood scoring with a subword lattice model and a word-count baseline.

The model is learned from the training rows. Piece probabilities are fitted by expectation maximisation (EM), and
each training word adds a whole-word edge to its own lattice, weighted by its discounted count.

No piece spans two words, so a document's lattice is the concatenation of its word lattices and its marginal is the
product of theirs. Each distinct word in the corpus is therefore scored once. The most frequent words are broadcast
for a map-side lookup, which removes the hot keys from the join that fetches the remaining scores.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    signum,
    zeroifnull,
)

from wickworks.llm.chunks import (
    Batches,
    dictionary_encode_words,
    map_chunks,
    map_partitions,
)
from wickworks.llm.corpus import texts
from wickworks.llm.lattice import Lattice
from wickworks.llm.scratch import get_shuffle_partitions, stored

TOKENIZE_CHUNK_BYTES = 8 * 2**20
LATTICE_CHUNK_BYTES = 2**17
COMMON_WORD_BYTES = 32
MAX_COMMON_WORD_LENGTH = 4096
STEMS, LONGEST_STEM = 2**15, 15
FITTING_PASSES = 2
# Total pseudocount given to the initial piece probabilities, so that none drops to zero.
PRIOR_COUNT = 1000
# Absolute discount subtracted from each training word's count and reassigned to the subword model.
DISCOUNT = 0.75
# Per-word values that are summed into document totals.
SCORE_COLUMNS = ("known", "log_count", "log_marginal")


def score_documents(
    docs: DataFrame,
    piece_scores: Mapping[bytes, float],
    training: Column,
    max_common_words: int = 2**18,
) -> DataFrame:
    """Score each row, returning ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Text is ASCII-lowercased, split on ASCII whitespace and followed by one end token. Counts come from the rows
    where ``training`` is true, which have N tokens (``train_tokens``), V of them distinct. ``n_known`` is the number
    of a document's tokens with a training count c above 0. ``base_score`` sums log10((c + 1) / (N + V + 1)).

    ``score`` is the log10 probability of the text: the probability of its words over all segmentations, times that
    of its length given the end-token rate in training. A word is generated either whole, if seen in training, or
    from pieces, whose probabilities are initialised from ``piece_scores``. The penalty for an out-of-vocabulary
    word therefore depends on its spelling, whereas ``base_score`` penalises all such words equally.

    Null or empty text consists of the end token only. Duplicate rows are each counted and scored, rows with a null
    ``doc_id`` are dropped, and other columns are ignored. At most ``max_common_words`` words are broadcast, with
    long words such as URLs counting as several. This limit does not affect the result.
    """
    docs = texts(docs, coalesce(training, lit(False)).alias("training"))
    counts = _count_corpus_words(docs)
    n_train_docs = docs.filter("training").count()
    n_train_words, n_distinct = counts.agg(
        zeroifnull(F.sum("count")), count_if(col("count") > 0)
    ).first()
    vocab = _score_vocabulary(
        counts,
        _fit_lattice(counts.filter("count > 0"), piece_scores),
        n_train_words,
        n_distinct,
    )
    log_total = log10(
        n_train_words + n_train_docs + n_distinct + (n_train_docs > 0) + 1
    )
    end_rate = (n_train_docs + 1) / (n_train_words + n_train_docs + 2)
    n_words = col("n_words")
    return _compute_document_totals(docs, vocab, max_common_words).select(
        "doc_id",
        (n_words + 1).alias("n_tokens"),
        (col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
        (col("log_count") + log10(n_train_docs + 1) - (n_words + 1) * log_total).alias(
            "base_score"
        ),
        (col("log_marginal") + n_words * log10(1 - end_rate) + log10(end_rate)).alias(
            "score"
        ),
    )


def _count_corpus_words(docs: DataFrame) -> DataFrame:
    """Return each distinct word (``text``) with its training frequency (``count``) and corpus frequency (``uses``)."""
    counts = map_chunks(
        docs,
        _count_chunk_words,
        "text string, count long, uses long",
        TOKENIZE_CHUNK_BYTES,
    )
    return stored(
        counts.groupBy("text").agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        )
    )


def _fit_lattice(words: DataFrame, piece_scores: Mapping[bytes, float]) -> Lattice:
    """Fit piece probabilities to the words with EM, after adding the most frequent short words as stems.

    Each word counts once regardless of frequency, since the pieces are there to model rare words.
    """
    candidates = words.filter(
        (col("count") > 1) & (octet_length("text") <= LONGEST_STEM)
    )
    stems = [
        f" {r.text}".encode()
        for r in _select_most_frequent(candidates, "count", STEMS)
        .select("text")
        .collect()
    ]
    initial_probs = {piece: exp(score) for piece, score in piece_scores.items()}
    initial_probs |= {
        stem: initial_probs.get(stem, 0.0) + 1 / len(stems) for stem in sorted(stems)
    }
    prior = (
        PRIOR_COUNT
        * np.array(list(initial_probs.values()))
        / sum(initial_probs.values())
    )

    def build_lattice(counts: np.ndarray) -> Lattice:
        return Lattice(dict(zip(initial_probs, np.log(counts / counts.sum()).tolist())))

    lattice = build_lattice(prior)
    for _ in range(FITTING_PASSES):
        lattice = build_lattice(prior + _compute_expected_counts(words, lattice))
    return lattice


def _compute_expected_counts(words: DataFrame, lattice: Lattice) -> np.ndarray:
    """Compute each piece's expected count over all words. Only one row per piece is collected to the driver."""
    lattice_bc = words.sparkSession.sparkContext.broadcast(lattice)

    def count_pieces(batches: Batches) -> Iterator[dict]:
        counts = np.zeros(len(lattice_bc.value.piece_nodes))
        for batch in batches:
            counts += lattice_bc.value.expected_uses(batch["text"])
        yield {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_partitions(
        _repartition_words(words.select("text")),
        count_pieces,
        "piece long, uses double",
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(lattice.piece_nodes)
    )


def _score_vocabulary(
    counts: DataFrame, lattice: Lattice, n_train_words: int, n_distinct: int
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to the word counts, given the total and distinct number of training words."""
    lattice_bc = counts.sparkSession.sparkContext.broadcast(lattice)

    def with_marginals(words: pa.RecordBatch) -> dict:
        count = words["count"].to_numpy()
        log_whole_word = np.log(
            count - DISCOUNT, where=count > 0, out=np.full(len(count), -np.inf)
        )
        log_subword = log(DISCOUNT * n_distinct + 1) + lattice_bc.value.log_marginals(
            words["text"]
        )
        marginals = np.logaddexp(log_whole_word, log_subword) / log(10) - log10(
            n_train_words + 1
        )
        return {
            "text": words["text"],
            "count": count,
            "uses": words["uses"],
            "log_marginal": marginals,
        }

    schema = "text string, count long, uses long, log_marginal double"
    scored = stored(
        map_chunks(
            _repartition_words(counts), with_marginals, schema, LATTICE_CHUNK_BYTES
        )
    )
    return scored.withColumns(
        {"known": signum("count"), "log_count": F.log10(col("count") + 1)}
    )


def _repartition_words(words: DataFrame) -> DataFrame:
    """Repartition for parallelism: words are small on disk but costly to score, so file splits give too few tasks."""
    return words.repartition(get_shuffle_partitions(words.sparkSession), "text")


def _select_most_frequent(words: DataFrame, freq_col: str, limit: int) -> DataFrame:
    """Select up to ``limit`` top words by ``freq_col``. Long words count as several, and ties are never split."""
    # The unpartitioned window is small: there are at most sqrt(2 * corpus word count) distinct frequencies.
    sizes = words.groupBy(freq_col).agg(
        F.sum(ceil(octet_length("text") / COMMON_WORD_BYTES)).alias("size")
    )
    cumulative_sizes = sizes.withColumn(
        "words", F.sum("size").over(Window.orderBy(desc(freq_col)))
    )
    min_freq = (
        cumulative_sizes.filter(col("words") <= limit).agg(F.min(freq_col)).first()[0]
    )
    return words.filter(col(freq_col) >= min_freq)


def _compute_document_totals(
    docs: DataFrame, vocab: DataFrame, max_common_words: int
) -> DataFrame:
    candidates = vocab.filter(octet_length("text") <= MAX_COMMON_WORD_LENGTH)
    common = (
        _select_most_frequent(candidates, "uses", max_common_words)
        .select("text", *SCORE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(common)

    schema = f"doc_id long, n_words long, {', '.join(f'{name} double' for name in SCORE_COLUMNS)}, rare array<string>"
    common_sums = map_chunks(
        docs.drop("training"),
        partial(_sum_common_word_scores, common=common_bc),
        schema,
        TOKENIZE_CHUNK_BYTES,
    )
    partial_totals = stored(
        common_sums.withColumn("row", monotonically_increasing_id())
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could wrongly trigger a broadcast.
    rare_words = partial_totals.select("row", explode("rare").alias("text")).join(
        vocab.hint("merge"), "text"
    )
    rare_sums = rare_words.groupBy("row").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in SCORE_COLUMNS]
    )
    totals = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in SCORE_COLUMNS
    ]
    return partial_totals.join(rare_sums, "row", "left").select(
        "doc_id", "n_words", *totals
    )


def _count_chunk_words(docs: pa.RecordBatch) -> dict:
    doc_idx, word_ids, words = dictionary_encode_words(pc.ascii_lower(docs["text"]))
    is_training = docs["training"].to_numpy(zero_copy_only=False)[doc_idx]
    train_counts, total_counts = (
        np.bincount(ids, minlength=len(words))
        for ids in (word_ids[is_training], word_ids)
    )
    return {"text": words, "count": train_counts, "uses": total_counts}


def _sum_common_word_scores(docs: pa.RecordBatch, common: Broadcast) -> dict:
    """Sum each document's scores over the broadcast common words, and list its remaining words in ``rare``."""
    doc_idx, word_ids, words = dictionary_encode_words(pc.ascii_lower(docs["text"]))
    lookup_idx = (
        pc.index_in(words, value_set=common.value["text"])
        .fill_null(-1)
        .to_numpy()[word_ids]
    )
    is_common = lookup_idx >= 0
    rare_counts = np.bincount(doc_idx[~is_common], minlength=len(docs))
    hit_docs = doc_idx[is_common]
    hit_rows = lookup_idx[is_common]
    return {
        "doc_id": docs["doc_id"],
        "n_words": np.bincount(doc_idx, minlength=len(docs)),
        **{
            name: np.bincount(
                hit_docs, common.value[name].to_numpy()[hit_rows], len(docs)
            )
            for name in SCORE_COLUMNS
        },
        "rare": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(rare_counts)), words.take(word_ids[~is_common])
        ),
    }
