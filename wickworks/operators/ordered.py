"""Window calculations over skewed series that may be too large for one task.

A standard window puts all rows of a key in one task, and the most active symbol can account for a third of the
bars. This module range-partitions the rows into chunks of similar size and evaluates windows per chunk.
Only a few overlap rows or a single subtotal are passed across each chunk boundary.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    when,
)

from wickworks.functions.windows import preceding_window, cumulative_window
from wickworks.operators.joins import broadcast_if_small
from wickworks.session import materialize, materialize_with_metric

CHUNK_COLUMN = "_piece"
_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of a non-null value, with a function to merge in the result of preceding chunks."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda chunk_sum, preceding_sum: chunk_sum + coalesce(preceding_sum, lit(0)),
    )


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each series."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


class ChunkedSeries:
    """Ordered rows per key, range-partitioned into chunks.

    Keys must not be null, and ``order`` must have no ties within a key. ``pieces`` is the target number of
    chunks and defaults to the number of shuffle partitions Spark chooses.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        pieces: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self._piece_keys = [*keys, CHUNK_COLUMN]
        partitioned = df.repartitionByRange(
            *([pieces] if pieces else []), *keys, *order
        )
        # Range boundaries come from sampling, so materialize to give every consumer the same chunks.
        self.rows, max_chunk_id = materialize_with_metric(
            partitioned.withColumn(CHUNK_COLUMN, spark_partition_id()),
            F.max(CHUNK_COLUMN),
        )
        self.pieces = (max_chunk_id or 0) + 1

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self._piece_keys).orderBy(*self.order)

    def sliding(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int,
        after: int = 0,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Apply ``transform(df, window)``, whose frames span at most ``before`` preceding and ``after`` following rows.

        Any ``aggregates`` are then added as in :meth:`running`, and may reference the columns ``transform`` adds.
        """
        overlap_rows = self._border(before, desc, (1, before))
        overlap_rows = materialize(
            overlap_rows.unionByName(self._border(after, asc, (-after, -1)))
            if after
            else overlap_rows
        )

        def apply_with_overlap(df: DataFrame) -> DataFrame:
            padded = self._by_piece(
                df.withColumn(_OVERLAP_COLUMN, lit(False)).unionByName(overlap_rows)
            )
            return (
                transform(padded, self.window)
                .filter(~col(_OVERLAP_COLUMN))
                .drop(_OVERLAP_COLUMN)
            )

        return (
            self._with_totals(
                apply_with_overlap(self.rows),
                apply_with_overlap(self._cut_rows),
                aggregates,
            )
            if aggregates
            else apply_with_overlap(self.rows)
        )

    def running(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates over each full series, across chunk boundaries."""
        return self._with_totals(self._by_piece(self.rows), self.rows, aggregates)

    def _by_piece(self, df: DataFrame) -> DataFrame:
        """Repartition to one chunk per task; hash partitioning would assign several chunks to some tasks."""
        return df.repartitionById(self.pieces, col(CHUNK_COLUMN))

    def _with_totals(
        self,
        df: DataFrame,
        subtotal_source: DataFrame,
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        """Add running aggregates to ``df``. ``subtotal_source`` must include all rows of multi-chunk series."""
        subtotals = subtotal_source.groupBy(*self._piece_keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        preceding_chunks = preceding_window(self._piece_order)
        carry_over = subtotals.select(
            *self._piece_keys,
            *[
                agg.aggregate(name).over(preceding_chunks).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ],
        ).dropna()
        # Safe to broadcast: a chunk continues at most one series, so it has at most one carry-over row.
        joined = df.join(broadcast(carry_over), self._piece_keys, "left")
        chunk_frame = cumulative_window(self.window)
        running_columns = {
            name: agg.combine(
                agg.aggregate(agg.value).over(chunk_frame), col(f"_carried_{name}")
            )
            for name, agg in aggregates.items()
        }
        return joined.withColumns(running_columns).drop(
            *[f"_carried_{name}" for name in aggregates]
        )

    @property
    def _piece_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(CHUNK_COLUMN)

    @cached_property
    def _cut_pieces(self) -> DataFrame:
        """The chunk keys of series that span multiple chunks: at most two rows per chunk boundary."""
        chunks = self.rows.select(*self._piece_keys).distinct()
        chunk_counts = chunks.withColumn(
            "_pieces", F.count("*").over(Window.partitionBy(*self.keys))
        )
        return materialize(chunk_counts.filter(col("_pieces") > 1).drop("_pieces"))

    @property
    def _cut_rows(self) -> DataFrame:
        return self.rows.join(
            broadcast(self._cut_pieces), self._piece_keys, "left_semi"
        )

    def _border(
        self,
        count: int,
        sort_direction: Callable[[str], Column],
        chunk_offsets: tuple[int, int],
    ) -> DataFrame:
        """Replicate each chunk's boundary rows to its neighbouring chunks as overlap rows.

        A neighbour may hold only one row, so rows are replicated to ``count`` chunks, not just the adjacent one.
        """
        neighbours = collect_list(CHUNK_COLUMN).over(
            self._piece_order.rowsBetween(*chunk_offsets)
        )
        source_chunks = self._cut_pieces.withColumn("_neighbours", neighbours)
        boundary_window = Window.partitionBy(*self._piece_keys).orderBy(
            *map(sort_direction, self.order)
        )
        boundary_rows = (
            self._cut_rows.withColumn("_depth", row_number().over(boundary_window))
            .filter(col("_depth") <= count)
            .join(broadcast(source_chunks), self._piece_keys)
        )
        overlap_rows = boundary_rows.withColumn(
            CHUNK_COLUMN, explode("_neighbours")
        ).drop("_depth", "_neighbours")
        return overlap_rows.withColumn(_OVERLAP_COLUMN, lit(True))


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Compute the ``count``, the exact ``median`` of a non-null column, and any extra ``aggregates`` per key.

    Spark's built-in ``median`` collects a whole group in one task. Here a quantile sketch gives lower and upper
    bounds on the median, and only the distinct values between them are ranked. ``df`` is read twice.
    """
    # The sketch's relative rank error is at most 0.001; the bounds allow five times that on each side.
    approx_bounds = percentile_approx(value_column, [0.495, 0.505], 1000)
    # Small groups use their full range: the margin can be less than one rank, and pruning saves nothing.
    is_small_group = F.count("*") < 1000
    group_stats = broadcast_if_small(
        df.groupBy(*keys).agg(
            F.count("*").alias("count"),
            when(is_small_group, array(F.min(value_column), F.max(value_column)))
            .otherwise(approx_bounds)
            .alias("_bracket"),
            *aggregates,
        )
    )
    lower_bound = col("_bracket")[0]
    upper_bound = col("_bracket")[1]
    # Values below the lower bound are counted under a single null value, which sorts first.
    value_counts = (
        df.join(group_stats.select(*keys, "count", "_bracket"), list(keys))
        .filter(col(value_column) <= upper_bound)
        .groupBy(
            *keys,
            "count",
            when(col(value_column) >= lower_bound, col(value_column)).alias("_value"),
        )
        .agg(F.count("*").alias("_copies"))
    )
    ranked = ChunkedSeries(value_counts, keys, ["_value"]).running(
        _last_rank=running_sum("_copies")
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            col("_last_rank") - col("_copies") + 1, col("_last_rank")
        )
        return F.max(when(contains_rank, col("_value")))

    median_rank = (col("count") + 1) / 2
    median = (
        get_value_at_rank(floor(median_rank)) + get_value_at_rank(ceil(median_rank))
    ) / 2
    return group_stats.drop("_bracket").join(
        ranked.groupBy(*keys).agg(median.alias("median")), list(keys)
    )
