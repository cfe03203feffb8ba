"""Recursive per-symbol calculations on daily data that window functions cannot express."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Arrays = Mapping[str, np.ndarray]


def apply_per_symbol(
    df: DataFrame, func: Callable[[Arrays], Arrays], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each symbol's rows in date order and return ``symbol`` plus the ``output_ddl`` columns.

    ``func`` takes and returns arrays keyed by column name, with nulls represented as NaN or NaT. Each group
    holds one symbol's daily rows, so its size is bounded by the number of trading days.
    """
    schema = StructType.fromDDL(f"symbol string, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)
    output_fields = list(arrow_schema)[1:]

    def process_group(group: pa.Table) -> pa.Table:
        sorted_group = group.drop_columns("symbol").sort_by("date")
        result = func(
            {name: sorted_group[name].to_numpy() for name in sorted_group.column_names}
        )
        arrays = [
            pa.array(result[field.name], field.type, from_pandas=True)
            for field in output_fields
        ]
        return pa.table(
            [pa.repeat(group["symbol"][0], len(arrays[0])), *arrays],
            schema=arrow_schema,
        )

    return df.groupBy("symbol").applyInArrow(process_group, schema)
