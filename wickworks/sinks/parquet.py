"""Plain Parquet tables that support overwrite, append and partition-level upsert."""

import logging
import threading
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat_ws, count, lit
from pyspark.sql.types import StructType

from wickworks.session import (
    resolve_hadoop_path,
    create_literal_df,
    resolve_output_dir,
    run_concurrently,
)

log = logging.getLogger(__name__)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_max_writers_lock = threading.RLock()


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives its value.

    Values must be non-null and path-safe, such as dates, integers and simple strings.
    """

    column: str
    expression: str


# Spark stages overwrites only for partitioned tables, so unpartitioned tables get one constant partition.
SINGLE_PARTITION = Partitioning("part", "0")


@dataclass(frozen=True)
class WriteResult:
    """The row count and partitions observed during a write."""

    row_count: int
    partitions: frozenset[str]


class Table:
    """A Parquet directory with an explicit schema. Reads return no rows until the first write creates it.

    A *partition* is the unit of selective reads and updates. Its name is its ``partition_by`` values joined
    by slashes. ``subfolders`` adds further directory levels within each partition.

    Every write stages its files and commits them only after all tasks succeed, so a failed write
    leaves the existing data readable and is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[Partitioning] = (SINGLE_PARTITION,),
        sort_by: Sequence[str] = (),
        subfolders: Sequence[Partitioning] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self._location, self._files = resolve_hadoop_path(spark, path)
        self._levels = {
            spec.column: spec.expression for spec in (*partition_by, *subfolders)
        }

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = sorted(map(self._folder, filter(self._holds, partitions)))
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*self.columns)
        )

    def partitions(self) -> frozenset[str]:
        """Return the names of the partitions that exist in storage."""
        discovered = list_partitions(self.spark, self.path, len(self.partition_by))
        partition_columns = [spec.column for spec in self.partition_by]
        if any(list(partition) != partition_columns for partition in discovered):
            raise ValueError(
                f"{self.path} is not partitioned by {', '.join(partition_columns)}"
            )
        return frozenset("/".join(partition.values()) for partition in discovered)

    def size_in_bytes(self, partitions: Collection) -> int:
        return sum(
            self._files.getContentSummary(self._place(partition)).getLength()
            for partition in partitions
        )

    def partition_of_row(self) -> Column:
        """Return a column expression for each row's partition name."""
        return concat_ws(
            "/", *[F.expr(spec.expression).cast("string") for spec in self.partition_by]
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, so a small partition goes to one task and a large one is split."""
        return self._with_levels(df).hint("rebalance", *self._levels)

    def replace(self, df: DataFrame, gather: bool = True) -> WriteResult:
        """Overwrite the entire table with ``df``.

        Rows are rebalanced first to avoid small files. Pass ``gather=False`` to skip that shuffle if they are
        already rebalanced or span only a few partitions.
        """
        return self._overwrite(
            df,
            (
                {SINGLE_PARTITION.expression}
                if self.partition_by == (SINGLE_PARTITION,)
                else self.partitions()
            ),
            gather,
        )

    def append(self, df: DataFrame) -> WriteResult:
        return self._write(df, "append")

    def replace_partitions(self, df: DataFrame, gather: bool = True) -> WriteResult:
        """Overwrite only the partition directories that ``df`` has rows for. This is idempotent."""
        return self._write(df, "overwrite", gather)

    def upsert(
        self, df: DataFrame, keys_df: DataFrame, partitions: Collection | None = None
    ) -> WriteResult:
        """Delete the stored rows that match ``keys_df`` on all of its columns, and insert ``df``.

        Only the affected partitions are rewritten. Pass ``partitions``, if known, to skip the scan that finds them.
        """
        if partitions is None:
            affected_rows = df.select(*self.columns)
            if self.partitions():
                affected_rows = affected_rows.unionByName(
                    self.read().join(keys_df, keys_df.columns, "left_semi")
                )
            partitions = affected_rows.agg(
                collect_set(self.partition_of_row())
            ).first()[0]
        unmatched_rows = self.read(partitions).join(
            keys_df, keys_df.columns, "left_anti"
        )
        return self._overwrite(
            df.select(*self.columns).unionByName(unmatched_rows),
            filter(self._holds, partitions),
        )

    def _holds(self, partition: object) -> bool:
        return self._files.exists(self._place(partition))

    def _place(self, partition: object):
        return self._location.suffix(self._folder(partition).removeprefix(self.path))

    def _folder(self, partition: object) -> str:
        spec_values = zip(self.partition_by, str(partition).split("/"), strict=True)
        return "/".join(
            [self.path, *[f"{spec.column}={value}" for spec, value in spec_values]]
        )

    def _with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(expr)
                for name, expr in self._levels.items()
                if name not in self.columns
            }
        )

    def _overwrite(
        self, df: DataFrame, partitions: Iterable, gather: bool = True
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and truncate any of ``partitions`` that receive no rows."""
        partitions = {str(partition) for partition in partitions}
        result = self._write(df, "overwrite", gather)
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        if stale_paths := [
            self._folder(partition) for partition in partitions - result.partitions
        ]:
            empty_df = create_literal_df(self.spark, [], self.schema).drop(
                *self._levels
            )
            run_concurrently(
                self.spark,
                lambda path: empty_df.write.parquet(path, "overwrite"),
                stale_paths,
            )
        return result

    def _write(self, df: DataFrame, mode: str, gather: bool = True) -> WriteResult:
        df = self._with_levels(df).select(
            *dict.fromkeys([*self.columns, *self._levels])
        )
        if gather and self.partition_by != (SINGLE_PARTITION,):
            df = df.hint("rebalance", *self._levels)
        partition_columns = [spec.column for spec in self.partition_by]
        values_sql = ", ".join(
            f"string(place.{column})" for column in partition_columns
        )
        partition_names = F.expr(
            f"transform(collect_set(struct({', '.join(partition_columns)})), place -> concat_ws('/', {values_sql}))"
        )
        observation = Observation()
        df = df.observe(
            observation,
            count(lit(1)).alias("row_count"),
            partition_names.alias("partitions"),
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self._levels, *self.sort_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._levels).parquet(self.path)
        metrics = observation.get
        log.info("wrote %d rows to %s", metrics["row_count"], self.path)
        return WriteResult(metrics["row_count"], frozenset(metrics["partitions"]))


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily allow concurrent file writers for ``folders`` directories, so tasks skip sorting by partition."""
    # The setting is session-wide, so without the lock overlapping blocks would restore each other's value.
    with _max_writers_lock:
        previous_limit = spark.conf.get(MAX_WRITERS_CONF)
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        spark.conf.set(MAX_WRITERS_CONF, max(int(previous_limit), folders + 1))
        try:
            yield
        finally:
            spark.conf.set(MAX_WRITERS_CONF, previous_limit)


def list_partitions(spark: SparkSession, path: str, depth: int) -> list[dict[str, str]]:
    """Return a column-to-value mapping for each partition directory ``depth`` levels below ``path``."""
    root, fs = resolve_hadoop_path(spark, path)
    partitions = [(root, {})] if fs.exists(root) else []
    for _ in range(depth):
        children = [
            (status.getPath(), values)
            for parent, values in partitions
            for status in fs.listStatus(parent)
        ]
        parsed = [
            (child, values, child.getName().split("=", 1)) for child, values in children
        ]
        partitions = [
            (child, values | dict([key_value]))
            for child, values, key_value in parsed
            if len(key_value) == 2
        ]
    return [values for _, values in partitions]


def overwrite_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>``, log its row count, and read it back."""
    spark = df.sparkSession
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/{name}", df.schema)
    table.replace(df)
    return table.read()
