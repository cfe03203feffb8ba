"""Registry of streaming jobs, keyed by name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickworks.plans.warehouse import Warehouse
from wickworks.streaming.alerts import BandAlerts, PriceJumps
from wickworks.streaming.bars import BarUpsert, LiveDailySummary, SectorTurnover
from wickworks.streaming.base import StreamJob
from wickworks.streaming.charts import LiveCandles, LiveMacd
from wickworks.streaming.indicators import IndicatorRefresh
from wickworks.streaming.monitoring import FeedHealth, ActivitySessions


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job class and an optional function that reads its static input from a warehouse."""

    job: type[StreamJob]
    static_input: Callable[[Warehouse], DataFrame] | None = None

    def create(self, warehouse: Warehouse, output_dir: str) -> StreamJob:
        inputs = [self.static_input(warehouse)] if self.static_input else []
        return self.job(warehouse.spark, *inputs, output_dir=output_dir)


def _read_stocks(warehouse: Warehouse) -> DataFrame:
    return warehouse.stocks.read()


def _read_bollinger_bands(warehouse: Warehouse) -> DataFrame:
    return warehouse.results["bollinger_20"].read()


STREAMS = {
    "indicator_refresh": StreamSpec(IndicatorRefresh, _read_stocks),
    "bar_upsert": StreamSpec(BarUpsert, _read_stocks),
    "daily_summary": StreamSpec(LiveDailySummary, _read_stocks),
    "sector_turnover": StreamSpec(SectorTurnover, _read_stocks),
    "band_alerts": StreamSpec(BandAlerts, _read_bollinger_bands),
    "price_jumps": StreamSpec(PriceJumps),
    "trading_spells": StreamSpec(ActivitySessions),
    "feed_health": StreamSpec(FeedHealth),
    "candles": StreamSpec(LiveCandles),
    "macd": StreamSpec(LiveMacd),
}
