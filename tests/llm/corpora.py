"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickworks import llm
from wickworks.llm.corpus import SCHEMAS
from wickworks.plans.sql import load_sql
from wickworks.session import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block carried component_id count doc features fingerprint flips hash kept label line lines n_dropped number "
    "place probability raw row score seed size spans start toxic training words"
).split()

SYLLABLES = ("ba", "de", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "İSTANBUL ẞ K 😀 \x00    é",
    "1234 !!!",
)


def generate_text(
    seed: int | str, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run a reference SQL query from the ``llm`` package in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(
            load_sql(name, Path(llm.__file__).parent)
        ).to_arrow_table()


@contextmanager
def finely_divided(
    spark: SparkSession, partitions: int = 7, batch_rows: int = 5
) -> Iterator[None]:
    """Temporarily configure Spark so that even small inputs cross shuffle partition and Arrow batch boundaries."""
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
