"""Blocked all-pairs comparison of the symbols in a group, without materializing a row per pair.

Each group's symbols are hashed into blocks of bounded size. Each pair of blocks forms a *tile*, which one task
computes as a matrix product. The task returns only the results the caller needs, such as each symbol's top
matches. This spreads a skewed group (say, a third of the market) over many tasks while covering every pair.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickworks.operators.joins import broadcast_if_small

# Symbols per block. At this size, a tile needs a few 8 MB matrices.
BLOCK_SIZE = 1000
# Symbols processed at a time by operations that allocate many temporary arrays.
SLICE_SIZE = 100


@dataclass(frozen=True)
class Tile:
    """Two blocks of series to compare. A diagonal tile compares a block with itself.

    ``symbols`` is sorted. ``values`` has a row per symbol and a column per entry of ``steps``, with NaN
    for missing values. ``left`` and ``right`` are the row indices of the two blocks. ``details``
    holds any additional requested columns, aligned with ``symbols``.
    """

    symbols: np.ndarray
    steps: np.ndarray
    values: np.ndarray
    left: np.ndarray
    right: np.ndarray
    diagonal: bool
    details: pa.Table | None = None

    def directions(self, *matrices: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Return ``(left, right, *matrices)`` for left-by-right matrices, plus the transpose if off-diagonal."""
        transposed = (
            []
            if self.diagonal
            else [(self.right, self.left, *[matrix.T for matrix in matrices])]
        )
        return [(self.left, self.right, *matrices), *transposed]


def collect_series(
    df: DataFrame, keys: Sequence[str], step: Column, value_column: str
) -> DataFrame:
    """Collect each key's rows into a ``points`` array of structs with an integer ``step`` and a ``value``."""
    point = struct(step.alias("step"), col(value_column).alias("value"))
    return df.groupBy(*keys).agg(collect_list(point).alias("points"))


def make_row_slices(row_count: int) -> list[slice]:
    """Split ``row_count`` rows into consecutive slices of ``SLICE_SIZE``."""
    return [
        slice(start, start + SLICE_SIZE) for start in range(0, row_count, SLICE_SIZE)
    ]


def as_matrix(points: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Pivot ``points`` into sorted distinct steps and a matrix with one column per step and NaN for missing values."""
    steps = np.sort(
        pc.unique(pc.struct_field(pc.list_flatten(points), "step")).to_numpy()
    )
    matrix = np.full((len(points), len(steps)), np.nan)
    for row_slice in make_row_slices(len(points)):
        flat = pc.list_flatten(points[row_slice])
        lengths = pc.list_value_length(points[row_slice]).to_numpy()
        columns = np.searchsorted(steps, pc.struct_field(flat, "step").to_numpy())
        matrix[row_slice][np.repeat(np.arange(len(lengths)), lengths), columns] = (
            pc.struct_field(flat, "value").to_numpy()
        )
    return steps, matrix


def map_tiles(
    series: DataFrame,
    group: Sequence[str],
    compare: Callable[[Tile], Iterable[Mapping[str, np.ndarray]]],
    columns: str,
    block_size: int = BLOCK_SIZE,
    unpack: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]] = as_matrix,
    details: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to every tile of every group and return the group keys with the output ``columns``.

    ``series`` must contain the group keys, ``symbol`` and ``points``. It is read twice, so materialize it first.
    Pass a custom ``unpack`` if ``points`` is not in the format produced by ``collect_series``.
    """
    schema = StructType(
        [*[series.schema[key] for key in group], *StructType.fromDDL(columns)]
    )
    arrow_schema = to_arrow_schema(schema)
    output_fields = list(arrow_schema)[len(group) :]

    def process_tile(table: pa.Table) -> pa.Table:
        # Sort the unpacked matrix rows instead of the points column to avoid copying all the points.
        sort_indices = pc.sort_indices(table["symbol"]).to_numpy()
        points = table["points"]
        table = table.drop_columns("points").take(sort_indices)
        block, first_block, second_block = (
            table[name].to_numpy() for name in ("block", "first_block", "second_block")
        )
        left = np.flatnonzero(block == first_block)
        right = np.flatnonzero(block == second_block)
        results = [arrow_schema.empty_table()]
        if len(left) and len(right):
            steps, values = unpack(points)
            symbols = table["symbol"].to_numpy()
            values = values[sort_indices]
            tile = Tile(
                symbols,
                steps,
                values,
                left,
                right,
                first_block[0] == second_block[0],
                table.select(details),
            )
            for batch in compare(tile):
                arrays = [
                    pa.array(batch[field.name], field.type, from_pandas=True)
                    for field in output_fields
                ]
                key_arrays = [pa.repeat(table[key][0], len(arrays[0])) for key in group]
                results.append(pa.table([*key_arrays, *arrays], schema=arrow_schema))
        return pa.concat_tables(results)

    block_counts_df = broadcast_if_small(
        series.groupBy(*group).agg(ceil(count("*") / block_size).alias("blocks"))
    )
    tiled_df = (
        series.join(block_counts_df, list(group))
        .withColumn("block", pmod(xxhash64("symbol"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "first_block": least("block", "other"),
                "second_block": greatest("block", "other"),
            }
        )
        .select(
            *group, "first_block", "second_block", "block", "symbol", "points", *details
        )
    )
    return tiled_df.groupBy(*group, "first_block", "second_block").applyInArrow(
        process_tile, schema
    )
