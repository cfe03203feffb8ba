"""Materialize intermediate results as Parquet in the shared directory so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickworks.session import ScratchDirectory, resolve_hadoop_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup so each write in this block frees its shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


class PersistentFolder:
    """A ``ScratchDirectory`` replacement that is never deleted because later applications need its contents."""

    def __init__(self, path: str):
        self.path = path

    def remove(self) -> None:
        pass


Folder = ScratchDirectory | PersistentFolder


def stored(df: DataFrame, directory: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike a checkpoint, this gives Spark size statistics and column pruning."""
    return _write_and_reload(
        df, f"{(directory or ScratchDirectory(df.sparkSession)).path}/rows"
    )


def load_or_materialize(
    spark: SparkSession, directory: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load any application's completed output under ``directory``, or materialize the result of ``compute``.

    Each attempt writes to a new subdirectory, so partial output from a failed attempt is neither read nor deleted.
    """
    success_glob, fs = resolve_hadoop_path(spark, f"{directory}/*/_SUCCESS")
    if success_markers := fs.globStatus(success_glob):
        return spark.read.parquet(success_markers[0].getPath().getParent().toString())
    return _write_and_reload(compute(), f"{directory}/{uuid.uuid4().hex}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
