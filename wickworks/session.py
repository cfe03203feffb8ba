"""Helpers for the Spark session and the shared checkpoint directory that holds intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily aggregates are small but expensive in window functions and writes, so let small shuffles use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Without this, a streaming query would accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run or micro-batch generates more than the default 100 cached classes and would recompile them each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed bars expand about 40x in a task's sort buffers and hash tables.
FILE_BYTES_PER_TASK = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("wickworks").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wickworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the total size of the input files.

    Spark sizes a shuffle from the session settings and its compressed size, which puts too many rows in a
    task that later expands them. For small or non-file input, Spark still chooses the partition count.
    """
    spark = df.sparkSession
    input_paths = (resolve_hadoop_path(spark, unquote(uri)) for uri in df.inputFiles())
    num_partitions = math.ceil(
        sum(fs.getFileStatus(path).getLen() for path, fs in input_paths)
        / FILE_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > spark.sparkContext.defaultParallelism
        else df.repartition(*keys)
    )


class ScratchDirectory:
    """A unique temporary directory under the checkpoint directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession):
        self.path = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/wickworks-{uuid.uuid4().hex}"
        )
        self._location, self._files = resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a scratch directory that is deleted on application exit."""
    return (output_dir or ScratchDirectory(spark).path).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and collect one small aggregate, such as a row count, in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as model coefficients, without using a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions in a thread pool to keep the cluster utilized."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
