"""Toxicity scoring with gradient-boosted trees over dense tone features, with isotonic calibration."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    sha2,
    struct,
    xxhash64,
)

from wickworks.llm.chunks import chunk_slices, map_chunks
from wickworks.llm.corpus import clean_text, drop_null_doc_ids, texts
from wickworks.llm.lexicons import INSULTS, learn_lexicons
from wickworks.llm.scratch import stored
from wickworks.llm.tone import TokenizedTexts
from wickworks.session import create_literal_df

FOLDS = 8
CALIBRATION_FOLDS = 2
GBT_PARAMS = {"maxDepth": 3, "stepSize": 0.3, "minInstancesPerNode": 2}
MODEL_SCHEMA = "base_rate double, lexicons array<array<string>>, has_trees boolean"

Lexicons = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. If training lacked either class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicons: Lexicons = ()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        base_rate, lexicons, has_trees = (
            spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/lexicons").first()
        )
        if not has_trees:
            return cls(base_rate)
        trees = GBTClassificationModel.load(f"{path}/trees")
        return cls(
            base_rate,
            lexicons,
            trees,
            IsotonicRegressionModel.load(f"{path}/calibration"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for reuse on unlabelled corpora. ``path`` must not already contain a model."""
        has_trees = self.trees is not None
        create_literal_df(
            spark, [(self.base_rate, self.lexicons, has_trees)], MODEL_SCHEMA
        ).write.parquet(f"{path}/lexicons")
        if has_trees:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and its probability of being toxic as ``score``.

        The score is based on the full text only, and a null text is treated as empty. Duplicate rows are each
        scored, rows with a null ``doc_id`` are dropped, and other columns are ignored.
        """
        return self._scored(docs, col("doc_id")).toDF("doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns. Does not shuffle."""
        return (
            self._scored(docs, struct("*"))
            .filter(col("score") < threshold)
            .select("carried.*")
        )

    def _scored(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        if self.trees is None:
            return drop_null_doc_ids(docs).select(
                passthrough.alias("carried"), lit(self.base_rate).alias("score")
            )
        features = array_to_vector(
            _extract_features([self.lexicons], clean_text(), lit(0))
        )
        raw_scores = _predict_raw_scores(
            self.trees,
            drop_null_doc_ids(docs).select(
                passthrough.alias("carried"), features.alias("features")
            ),
        )
        return self.calibration.transform(raw_scores).select("carried", "score")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    max_examples: int = 12_000,
    n_trees: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` distinct texts whose ``toxic`` value in ``labels`` is 1 or 0.

    Other label values are ignored, and a document with conflicting labels counts as toxic. Duplicate texts form
    one example, which is toxic if at least half of them are. In addition to ``insults``, a strong and a weak
    lexicon are learned from the examples' words and stems. Features are computed with out-of-fold lexicons, so
    they behave the same in training as on unseen text. A quarter of the examples is held out from tree training
    for calibration.
    """
    spark = docs.sparkSession
    doc_ids, digests, is_toxic = _sample_labelled_texts(
        docs, labels, max_examples, seed
    )
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(float(is_toxic.any()))
    folds = (
        np.where(is_toxic, np.cumsum(is_toxic) - 1, np.cumsum(~is_toxic) - 1) % FOLDS
    )
    sample_rows = zip(
        doc_ids,
        digests,
        range(len(is_toxic)),
        is_toxic.astype(int).tolist(),
        folds.tolist(),
    )
    sample = broadcast(
        create_literal_df(
            spark,
            sample_rows,
            "doc_id long, digest string, example int, toxic int, fold int",
        )
    )
    examples = (
        texts(docs)
        .join(sample, "doc_id")
        .filter(col("digest") == _text_digest())
        .drop("digest")
    )
    examples = examples.repartition(spark.sparkContext.defaultParallelism, "example")
    examples = stored(examples.dropDuplicates(["example"]))

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "example": chunk["example"],
            "toxic": chunk["toxic"],
            "words": TokenizedTexts(chunk["text"]).distinct(),
        }

    words = stored(
        map_chunks(
            examples, tokenize_chunk, "example int, toxic int, words array<string>"
        )
    )
    has_insult = arrays_overlap("words", lit(list(insults)).cast("array<string>"))
    no_insult_mask = np.isin(
        np.arange(len(is_toxic)),
        words.filter(~has_insult).select("example").toArrow()["example"],
    )
    subsets = [
        *(no_insult_mask & (folds != fold) for fold in range(FOLDS)),
        no_insult_mask,
    ]
    base_lexicon = [f"{word} " for word in insults]
    *fold_lexicons, lexicons = (
        [base_lexicon, *learned]
        for learned in learn_lexicons(words.filter(~has_insult), is_toxic, subsets)
    )

    features = _extract_features(fold_lexicons, col("text"), col("fold")).alias(
        "features"
    )
    # A single sorted partition makes the fit deterministic. This is safe because the sample is bounded and narrow.
    dataset = stored(
        examples.select("example", "toxic", "fold", features)
        .repartition(1)
        .sortWithinPartitions("example")
    )
    dataset = dataset.withColumn("features", array_to_vector(col("features")))
    is_holdout = col("fold") >= FOLDS - CALIBRATION_FOLDS
    classifier = GBTClassifier(
        labelCol="toxic", maxIter=n_trees, seed=seed, **GBT_PARAMS
    )
    trees = classifier.fit(dataset.filter(~is_holdout))
    # Anchor both endpoints so the calibration curve stays meaningful when a small holdout has only one class.
    endpoints = create_literal_df(spark, [(0.0, 0), (1.0, 1)], "raw double, toxic int")
    calibration_data = (
        _predict_raw_scores(trees, dataset.filter(is_holdout))
        .select("raw", "toxic")
        .union(endpoints)
    )
    calibration = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="score"
    ).fit(calibration_data)
    return ToxicityModel(float(is_toxic.mean()), lexicons, trees, calibration)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, size: int, seed: int
) -> tuple[list[int], list[str], np.ndarray]:
    """Uniformly sample distinct labelled texts, returning a representative doc id, digest and label for each."""
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = (
        texts(docs)
        .select("doc_id", _text_digest().alias("digest"))
        .join(doc_labels, "doc_id")
        .distinct()
    )
    deduplicated = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), (avg("toxic") >= 0.5).alias("toxic")
    )
    sample = (
        deduplicated.orderBy(xxhash64("doc_id", lit(seed)), "digest")
        .limit(size)
        .collect()
    )
    is_toxic = np.array([row.toxic for row in sample], bool)
    return [row.doc_id for row in sample], [row.digest for row in sample], is_toxic


def _text_digest() -> Column:
    return sha2("text", 256)


def _extract_features(
    lexicon_sets: Sequence[Lexicons], text: Column, set_index: Column
) -> Column:
    """Compute each text's tone features using the entry of ``lexicon_sets`` selected by ``set_index``."""

    @arrow_udf("array<double>")
    def compute_tone_features(values: pa.Array, indices: pa.Array) -> pa.Array:
        indices, blocks = indices.to_numpy(), []
        for index in np.unique(indices):
            group = values.filter(indices == index)
            blocks += [
                TokenizedTexts(group[chunk]).features(lexicon_sets[index])
                for chunk in chunk_slices(group)
            ]
        matrix = np.vstack(blocks)[np.argsort(np.argsort(indices, kind="stable"))]
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    # Mark the UDF nondeterministic so that Spark does not inline it into a filter and compute the features twice.
    return compute_tone_features.asNondeterministic()(text, set_index)


def _predict_raw_scores(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn("raw", vector_to_array(col("probability"))[1])
