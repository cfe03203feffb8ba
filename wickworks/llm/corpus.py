"""Corpus table schemas and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def clean_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select non-null ``doc_id`` and cleaned ``text``, plus any extra columns."""
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"), clean_text(), *extra_cols
    )


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the same columns as ``texts``, but with ``text`` as raw bytes."""
    text_bytes = coalesce("text", lit("")).cast("binary").alias("text")
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"), text_bytes, *extra_cols
    )


def assign_fold(n_folds: int) -> Column:
    """Assign each document a zero-based fold that is stable across runs and corpus subsets."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
