"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the Spark session, the output of the previous stage, and the directory of the corpus tables.
All but the last preserve their input columns. Every stage drops rows with a null ``doc_id``, treats null text as
an empty string, passes extra columns through regardless of their names, and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from wickworks.llm import decontamination, line_dedup, simhash
from wickworks.llm.corpus import read_corpus_table
from wickworks.llm.queries import (
    TOXICITY_THRESHOLD,
    build_standard_mixture,
    fit_standard_toxicity_model,
)
from wickworks.llm.scratch import stored, load_or_materialize
from wickworks.session import ScratchDirectory


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels table. Duplicate rows are kept or dropped together."""
    return fit_standard_toxicity_model(spark, sf_dir).drop_toxic(
        docs, TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each long line only in its first document and recompute ``n_chars``. Rows left empty are retained."""
    deduplicated_df = line_dedup.drop_repeated_lines(docs, min_length=10)
    return deduplicated_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Duplicate rows are kept or dropped together."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark_df, threshold=0.8, shingle_words=5
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and assign them to shards according to source weights. Duplicate rows count once."""
    return build_standard_mixture(docs).blocks(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, keeping each output in shared scratch space until the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        scratch_dir = ScratchDirectory(spark)
        docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        if previous_dir:
            previous_dir.remove()
        previous_dir = scratch_dir
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``work_dir`` so a rerun resumes at the first incomplete stage.

    Checkpoints are not validated against their input, so use a new ``work_dir`` when the documents change.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_materialize(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
