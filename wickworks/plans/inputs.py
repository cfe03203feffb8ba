"""Input datasets shared by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickworks.operators import bars, candles, corporate_actions
from wickworks.sources.tables import read_table


@dataclass(frozen=True)
class MarketData:
    """Lazy access to the market tables in a directory and the cleaned bars derived from them."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def stocks(self) -> DataFrame:
        return self.table("stocks")

    @property
    def minute_lines(self) -> DataFrame:
        return self.table("minute_lines")

    @property
    def calendar(self) -> DataFrame:
        return self.table("trading_calendar")

    @property
    def minute_bars(self) -> DataFrame:
        return bars.minute_bars(self.minute_lines, self.stocks)

    @property
    def daily_summary(self) -> DataFrame:
        return candles.daily_summary(self.minute_lines, self.stocks)

    @property
    def archive_days(self) -> DataFrame:
        return bars.archive_days(self.table("daily_bars"))

    @property
    def adjusted_closes(self) -> DataFrame:
        return corporate_actions.adjusted_closes(
            self.archive_days, self.table("corporate_actions")
        )

    @property
    def feed_bars(self) -> DataFrame:
        return bars.feed_bars(self.table("bar_feed"))
