"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

import sys
import unicodedata
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wickworks.llm.chunks import map_chunks, mark_run_starts
from wickworks.llm.corpus import texts
from wickworks.operators.joins import broadcast_if_small
from wickworks.session import create_literal_df

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
EMBEDDING_BATCH_SIZE = 2**14
EXCERPT_LENGTHS = (12, 200)
CALIBRATION_SHARE = 5
LEARNING_RATE = 0.5
MARK, LETTER = 1, 2
# Odd multiplier for Fibonacci hashing: 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MODEL_SCHEMA = "languages array<string>, bits int, embeddings array<float>, weights array<float>, calibration array<double>"

# (label, subword bucket indices, count per bucket) for one text.
Example = tuple[int, np.ndarray, np.ndarray]


class SubwordHasher:
    """Hashes the character n-grams of each word, including word boundaries, into ``2 ** bits`` buckets."""

    def __init__(self, bits: int):
        self.bits = bits
        categories = "".join(
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        )[::2]
        categories = np.frombuffer(categories.encode(), "S1")
        self.classes = (
            LETTER * (categories == b"L") + MARK * (categories == b"M")
        ).astype(np.uint8)

    def __call__(self, text: str) -> np.ndarray:
        """Return one bucket index per n-gram, or an empty array if the text has no letters."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        char_classes = self.classes.take(code_points)
        if char_classes.max() < LETTER:
            return code_points[:0]
        in_word = char_classes > 0
        code_points = code_points * in_word
        hashes = np.zeros(len(code_points), np.uint32)
        is_valid = in_word
        ngram_hashes = []
        for length in range(1, MAX_SUBWORD_LENGTH + 1):
            hashes = hashes[: len(code_points) - length + 1]
            hashes = (
                (hashes ^ hashes >> 15) + code_points[length - 1 :] + 1
            ) * HASH_MULTIPLIER
            ngram_hashes.append(hashes[is_valid])
            # An n-gram may start or end at a word boundary, but must not cross one.
            if length == 1:
                is_valid = in_word[:-1] | in_word[1:]
            else:
                is_valid = is_valid[:-1] & in_word[length - 1 : -1]
        return np.concatenate(ngram_hashes) >> (32 - self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model.

    ``sharpness`` and ``half_length`` calibrate the softmax. Predictions scoring below ``threshold`` are rejected.
    """

    languages: tuple[str, ...]
    hasher: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    threshold: float = 0.5

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        row = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
        embeddings = np.array(row.embeddings, np.float32).reshape(2**row.bits, -1)
        weights = np.array(row.weights, np.float32).reshape(
            embeddings.shape[1], len(row.languages)
        )
        return cls(
            tuple(row.languages),
            SubwordHasher(row.bits),
            embeddings,
            weights,
            *row.calibration,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for reuse on unlabelled corpora. ``path`` must not already exist."""
        calibration = (self.sharpness, self.half_length, self.threshold)
        row = (
            self.languages,
            self.hasher.bits,
            self.embeddings.ravel(),
            self.weights.ravel(),
            calibration,
        )
        create_literal_df(spark, [row], MODEL_SCHEMA).write.parquet(path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language, returning ``doc_id``, ``lang_pred``, its probability ``score`` and ``rejected``.

        The full text is the only feature. Text that is null or has no letters is labelled ``und`` with score 0 and
        rejected, as is every text if the model had no training data. Ties go to the first language by name.
        Duplicate rows each get a prediction, rows with a null ``doc_id`` are dropped, and other columns are ignored.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id long, lang_pred string, score double, rejected boolean"
        return map_chunks(
            texts(docs),
            lambda chunk: broadcast_model.value._predict_chunk(chunk),
            schema,
        )

    def probabilities(self, hidden: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute softmax probabilities from mean embeddings, using a higher temperature for fewer subwords."""
        inverse_temperature = self.sharpness * np.sqrt(
            lengths / (lengths + self.half_length)
        )
        return _softmax(hidden @ self.weights * inverse_temperature[:, None])

    def _predict_chunk(self, docs: pa.RecordBatch) -> dict:
        sums = np.zeros((len(docs), self.embeddings.shape[1]))
        lengths = np.zeros(len(docs))
        ones = np.ones(EMBEDDING_BATCH_SIZE, np.float32)
        for i, buckets in enumerate(map(self.hasher, docs["text"].to_pylist())):
            lengths[i] = len(buckets)
            for start in range(0, len(buckets), EMBEDDING_BATCH_SIZE):
                vectors = self.embeddings.take(
                    buckets[start : start + EMBEDDING_BATCH_SIZE], axis=0
                )
                sums[i] += ones[: len(vectors)] @ vectors
        preds = np.full(len(docs), UNDETERMINED, object)
        scores = np.zeros(len(docs))
        valid = lengths > 0
        if self.languages:
            probs = self.probabilities(
                sums[valid] / lengths[valid, None], lengths[valid]
            )
            preds[valid], scores[valid] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return {
            "doc_id": docs["doc_id"],
            "lang_pred": preds,
            "score": scores,
            "rejected": scores < self.threshold,
        }


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    target_precision: float = 0.995,
    bucket_bits: int = 17,
    embedding_dim: int = 16,
    max_steps: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for ``lang`` on at most ``max_examples`` full texts, sampled evenly across languages.

    Rows with a null language or no letters are skipped. Each text is augmented with a short excerpt, since
    short texts are the hardest to classify. A fifth of the texts is held out to calibrate the scores and to
    select the lowest threshold that achieves ``target_precision``.
    """
    hasher = SubwordHasher(bucket_bits)
    sample = _sample_features(docs, hasher, max_examples, seed)
    languages, first_indices, labels = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    examples = list(
        zip(labels, sample["buckets"].to_numpy(), sample["counts"].to_numpy())
    )
    text_ids = np.cumsum(mark_run_starts(labels, sample["turn"].to_numpy()))
    holdout_mask = (
        text_ids - text_ids[first_indices][labels] + 1
    ) % CALIBRATION_SHARE == 0
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        tuple(languages),
        hasher,
        np.zeros((2**bucket_bits, embedding_dim), np.float32),
        rng.normal(0, embedding_dim**-0.5, (embedding_dim, len(languages))).astype(
            np.float32
        ),
    )
    _run_sgd(
        model,
        [ex for ex, held_out in zip(examples, holdout_mask) if not held_out],
        max_steps,
        rng,
    )
    return _calibrate_model(
        model,
        [ex for ex, held_out in zip(examples, holdout_mask) if held_out],
        target_precision,
    )


def _sample_features(
    docs: DataFrame, hasher: SubwordHasher, max_examples: int, seed: int
) -> pa.Table:
    """Return subword counts for sampled texts and their excerpts, each with at most one entry per bucket.

    Each language is downsampled to its quota map-side, so the most frequent one is never shuffled to a single task.
    """
    labelled = texts(docs, col("lang").cast("string")).filter("lang IS NOT NULL")
    lang_counts = broadcast_if_small(labelled.groupBy("lang").count())
    uniform_hash = pmod(xxhash64("doc_id", lit(seed)), lit(2**53)) / 2**53
    sample = (
        labelled.join(lang_counts, "lang")
        .withColumn("turn", uniform_hash * col("count"))
        .filter(col("turn") < max_examples / max(1, lang_counts.count()))
        .orderBy("turn")
        .limit(max_examples)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    broadcast_hasher = docs.sparkSession.sparkContext.broadcast(hasher)

    def extract_features(chunk: pa.RecordBatch) -> dict:
        rows = []
        for doc in chunk.to_pylist():
            rng = np.random.default_rng([seed, abs(doc["doc_id"])])
            length = int(np.exp(rng.uniform(*np.log(EXCERPT_LENGTHS))))
            start = rng.integers(max(1, len(doc["text"]) - length))
            for is_full_text, text in (
                (True, doc["text"]),
                (False, doc["text"][start : start + length]),
            ):
                if len(buckets := broadcast_hasher.value(text)):
                    buckets, counts = np.unique_counts(buckets.astype(np.int32))
                    rows.append(
                        (
                            doc["lang"],
                            doc["turn"],
                            is_full_text,
                            buckets,
                            counts.astype(np.float32),
                        )
                    )
        columns = ("lang", "turn", "whole", "buckets", "counts")
        return {name: [row[i] for row in rows] for i, name in enumerate(columns)}

    schema = "lang string, turn double, whole boolean, buckets array<int>, counts array<float>"
    sort_keys = [(name, "ascending") for name in ("lang", "turn", "whole")]
    return map_chunks(sample, extract_features, schema).toArrow().sort_by(sort_keys)


def _run_sgd(
    model: LanguageModel,
    examples: list[Example],
    max_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with SGD on cross-entropy loss for ten epochs, capped at ``max_steps`` updates.

    The embedding update is normalised so that it shifts the mean embedding equally for long and short texts.
    """
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(10)])[
        :max_steps
    ]
    for step, index in enumerate(order):
        label, buckets, counts = examples[index]
        freqs = counts / counts.sum()
        vectors = model.embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        error = _softmax(hidden @ model.weights)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / len(order))
        model.embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), model.weights @ error
        )
        model.weights[:] -= np.outer(hidden / (1 + hidden @ hidden), error) / 10


def _calibrate_model(
    model: LanguageModel, examples: list[Example], target_precision: float
) -> LanguageModel:
    if not examples:
        return model
    labels = np.array([label for label, _, _ in examples])
    lengths = np.array([counts.sum() for _, _, counts in examples], float)
    hidden = (
        np.array(
            [counts @ model.embeddings[buckets] for _, buckets, counts in examples]
        )
        / lengths[:, None]
    )
    # Smooth the labels, as in Platt scaling, so that an error-free holdout set does not cause overconfidence.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )
    param_grid = product(np.geomspace(0.25, 16, 25), (0, 30, 100, 300, 1000, 3000))
    model = min(
        (
            replace(model, sharpness=float(sharpness), half_length=half_length)
            for sharpness, half_length in param_grid
        ),
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(hidden, lengths) + 1e-300)
        ).sum(),
    )
    probs = model.probabilities(hidden, lengths)
    score_order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probs.argmax(axis=1) == labels)[score_order]
    ) / np.arange(1, len(labels) + 1)
    accepted_scores = probs.max(axis=1)[score_order][precision_at_k >= target_precision]
    return replace(
        model, threshold=max(model.threshold, float(accepted_scores.min(initial=1.0)))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
