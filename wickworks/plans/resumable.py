"""A run that builds the six result tables and can be interrupted at any point and resumed."""

import threading

from pyspark.sql import DataFrame

from wickworks.plans.results import RESULT_SPECS, digest
from wickworks.plans.warehouse import Warehouse, validate_name
from wickworks.session import create_literal_df, run_concurrently
from wickworks.sinks.parquet import Table


class IncompleteTableError(LookupError):
    """Raised when a table is not marked complete, even if its directory contains files."""


class ResumableRun:
    """A named run in a warehouse. Progress across attempts is tracked only through the run's persisted ledger.

    A table is recorded in the ledger only after its write has committed. A table that was started but not recorded
    is rewritten from scratch, overwriting any output from the interrupted attempt.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        path = f"{warehouse.folder}/run_ledgers/{validate_name(name)}"
        # A row with a null table name marks the start of an attempt.
        self.ledger = Table(warehouse.spark, path, "attempt int, table_name string")
        self._ledger_lock = threading.Lock()

    def completed(self) -> dict[str, int]:
        """Map each completed table's name to the attempt that completed it."""
        return {
            name: attempt for name, attempt in self._latest_entries().items() if name
        }

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``IncompleteTableError`` if it is not marked complete."""
        return self._read(name, self.completed())

    def attempt(self, minute_lines: DataFrame, stocks: DataFrame) -> list[str]:
        """Write the pending tables and return their names. Only the daily summary reads ``minute_lines``."""
        warehouse = self.warehouse
        entries = self._latest_entries()
        pending_tables = [name for name in RESULT_SPECS if name not in entries]
        if not pending_tables:
            return []
        attempt_number = max(entries.values(), default=0) + 1
        self._enter(attempt_number, None)

        def write_and_record(name: str, summary: DataFrame) -> None:
            warehouse.replace_result(name, summary)
            self._enter(attempt_number, name)

        if "daily_summary" in pending_tables:
            warehouse.load_minute_lines(minute_lines, stocks)
            write_and_record("daily_summary", warehouse.summary_of_parts())
        stored_summary = warehouse.results["daily_summary"].read()
        pending_indicators = [
            name for name in pending_tables if name != "daily_summary"
        ]
        run_concurrently(
            warehouse.spark,
            lambda name: write_and_record(name, stored_summary),
            pending_indicators,
        )
        warehouse.record_loaded_deliveries()
        return pending_tables

    def report(self) -> DataFrame:
        """Return the digest of all six tables, with the attempt that completed each."""
        completed = self.completed()
        attempts = create_literal_df(
            self.warehouse.spark, completed.items(), "table_name string, attempt int"
        )
        return digest(
            {name: self._read(name, completed) for name in RESULT_SPECS}
        ).join(attempts, "table_name")

    def _read(self, name: str, completed: dict[str, int]) -> DataFrame:
        if name not in completed:
            raise IncompleteTableError(name)
        return self.warehouse.results[name].read()

    def _latest_entries(self) -> dict[str | None, int]:
        entries = sorted(self.ledger.read().collect(), key=lambda entry: entry.attempt)
        return {entry.table_name: entry.attempt for entry in entries}

    def _enter(self, attempt: int, name: str | None) -> None:
        # Serialize appends, because concurrent writes to the same path would share a staging directory.
        with self._ledger_lock:
            self.ledger.append(
                create_literal_df(
                    self.warehouse.spark, [(attempt, name)], self.ledger.schema
                )
            )
