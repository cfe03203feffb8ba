"""Specs for the six result tables: the daily summary and five indicators, each keyed by symbol and date."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from wickworks.functions.prices import as_double
from wickworks.operators import indicators

DAY_KEY = ["symbol", "date"]


@dataclass(frozen=True)
class ResultSpec:
    """Schema and transformation for a result table.

    ``values`` is the DDL for the value columns, which ``calculate`` adds to a daily summary. ``headline`` is the
    column used for the checksum in ``digest``. ``period``, if set, is stored with every row.
    """

    values: str
    calculate: Callable[[DataFrame], DataFrame]
    headline: str
    period: int | None = None

    @property
    def schema(self) -> str:
        return f"symbol string, date date, {self.values}" + (
            ", period int" if self.period else ""
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``period`` column if this spec defines a period."""
        return df.withColumn("period", lit(self.period)) if self.period else df


RESULT_SPECS = {
    "daily_summary": ResultSpec(
        "open float, high float, low float, close float, volume double, prev_close float, "
        "absolute_change float, percentage_change double",
        lambda df: df,
        headline="close",
    ),
    "moving_average_50": ResultSpec(
        "moving_average double",
        lambda df: df.withColumn("moving_average", indicators.moving_average()),
        headline="moving_average",
        period=indicators.MOVING_AVERAGE_PERIOD,
    ),
    "rsi_14": ResultSpec(
        "rsi_14 double",
        lambda df: df.withColumn("rsi_14", indicators.rsi()),
        headline="rsi_14",
        period=indicators.RSI_PERIOD,
    ),
    "bollinger_20": ResultSpec(
        "bollinger_upper double, bollinger_lower double",
        indicators.with_bollinger_bands,
        headline="bollinger_upper",
    ),
    "atr_14": ResultSpec(
        "atr double",
        lambda df: df.withColumn("atr", indicators.atr()),
        headline="atr",
        period=indicators.ATR_PERIOD,
    ),
    "obv": ResultSpec(
        "obv double",
        lambda df: df.withColumn("obv", indicators.obv()),
        headline="obv",
    ),
}


def digest(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, date range and checksum per result table and symbol, for comparing copies."""
    checksum_inputs = [
        df.select(
            lit(name).alias("table_name"),
            *DAY_KEY,
            as_double(RESULT_SPECS[name].headline).alias("value"),
        )
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, checksum_inputs)
        .groupBy("table_name", "symbol")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            coalesce(F.sum(F.abs("value")), lit(0.0)).alias("abs_sum"),
        )
    )
