"""Row count and duration metrics for each step of a run."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros

from wickworks.session import create_literal_df
from wickworks.sinks.parquet import Table

log = logging.getLogger(__name__)

_STEP_SCHEMA = "step string, row_count bigint, seconds double"
METRICS_SCHEMA = f"run_started_at timestamp, {_STEP_SCHEMA}"


class StepMetrics(NamedTuple):
    step: str
    row_count: int
    seconds: float


class RunMetrics:
    """Step metrics for one run. Steps may overlap, so their durations can sum to more than the wall-clock time."""

    def __init__(self) -> None:
        self.steps: list[StepMetrics] = []
        self._started_at = time.time_ns() // 1000
        self._clock = time.perf_counter()
        self._seconds = Counter()

    @contextmanager
    def charging(self, step: str) -> Iterator[None]:
        """Add this block's elapsed time to a step that ``measure`` will record later."""
        start = time.perf_counter()
        yield
        self._seconds[step] += time.perf_counter() - start

    def measure(self, step: str, action: Callable[..., int], *args) -> None:
        """Run ``action``, which must return a row count, and record the step's metrics."""
        with self.charging(step):
            row_count = action(*args)
        step_metrics = StepMetrics(step, row_count, self._seconds[step])
        self.steps.append(step_metrics)
        log.info("%s: %d rows in %.2f s", *step_metrics)

    def append_to(self, table: Table) -> DataFrame:
        """Append the step metrics and a ``total`` row to the metrics table, and read back this run's rows."""
        total = StepMetrics(
            "total",
            sum(step.row_count for step in self.steps),
            time.perf_counter() - self._clock,
        )
        started_at = timestamp_micros(lit(self._started_at))
        metrics_df = create_literal_df(table.spark, [*self.steps, total], _STEP_SCHEMA)
        table.append(metrics_df.withColumn("run_started_at", started_at).coalesce(1))
        return (
            table.read()
            .filter(col("run_started_at") == started_at)
            .drop("run_started_at")
        )


def format_prometheus_metrics(metrics_df: DataFrame) -> str:
    """Render per-step totals across runs as a row counter and a duration summary in Prometheus text format."""
    step_totals = (
        metrics_df.groupBy("step")
        .agg(
            F.sum("row_count").alias("rows"),
            F.sum("seconds").alias("seconds"),
            count("*").alias("runs"),
        )
        .orderBy("step")
        .collect()
    )
    lines = [
        "# TYPE wickworks_rows_total counter",
        *[
            f'wickworks_rows_total{{step="{row.step}"}} {row.rows}'
            for row in step_totals
        ],
        "# TYPE wickworks_step_seconds summary",
        *[
            f'wickworks_step_seconds_sum{{step="{row.step}"}} {row.seconds}'
            for row in step_totals
        ],
        *[
            f'wickworks_step_seconds_count{{step="{row.step}"}} {row.runs}'
            for row in step_totals
        ],
    ]
    return "\n".join(lines) + "\n"
