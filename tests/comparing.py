"""Helpers for comparing Spark results with DuckDB results and with each other."""

import contextlib
import io
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickworks.plans.sql import load_sql
from wickworks.sources.tables import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(query).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(data_dir, load_sql(name)).to_pandas()


def compute_return_vectors(data_dir: str) -> pd.DataFrame:
    """Return centred, L2-normalised returns (symbol by date) for non-constant series with at least 60 returns."""
    returns = run_sql_definition(data_dir, "daily_returns").pivot(
        index="date", columns="symbol", values="daily_return"
    )
    returns = returns.loc[
        :, (returns.count() >= 60) & (returns.min() < returns.max())
    ].dropna(how="all")
    centred = (returns - returns.mean()).fillna(0.0)
    return (centred / np.linalg.norm(centred, axis=0)).T


def insert_stocks_sequentially(incoming: pa.Table, existing: pa.Table) -> pa.Table:
    """Simulate in-order inserts with unique constraints on symbol and ISIN, and return the accepted rows."""
    symbols = set(existing["symbol"].to_pylist())
    isin_codes = set(existing["isin_code"].to_pylist())
    inserted = []
    for row in incoming.sort_by("row_id").select(existing.column_names).to_pylist():
        if (
            all(row.values())
            and row["symbol"] not in symbols
            and row["isin_code"] not in isin_codes
        ):
            symbols.add(row["symbol"])
            isin_codes.add(row["isin_code"])
            inserted.append(row)
    return pa.Table.from_pylist(inserted, existing.schema)


@contextlib.contextmanager
def unreadable(root: Path, *folders: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under these glob patterns, and fail if any is rewritten in the block."""
    originals = {
        file: file.read_bytes()
        for folder in folders
        for file in root.glob(f"{folder}/**/*.parquet")
    }
    assert originals, "nothing is being watched"
    for file in originals:
        file.write_bytes(b"not to be read")
    yield
    for file, contents in originals.items():
        assert file.exists(), f"{file} was rewritten"
        file.write_bytes(contents)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        actual_nulls = actual[name].is_null().to_numpy()
        expected_nulls = expected[name].is_null().to_numpy()
        if pa.types.is_floating(actual[name].type):
            equal = np.isclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            equal = (actual_values == expected_values) | actual_nulls
        mismatches = np.flatnonzero(~equal | (actual_nulls != expected_nulls))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, expected\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    tz_naive_fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(tz_naive_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
