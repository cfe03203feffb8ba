"""Incrementally refresh the daily summary and indicators as minute files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wickworks.plans.warehouse import Warehouse
from wickworks.sources.tables import SCHEMAS
from wickworks.streaming.base import StreamJob


class IndicatorRefresh(StreamJob):
    """Merge each micro-batch of minute records into the six result tables, however late the data is.

    Each load is identified by its batch ID, so replaying a batch after a failure is idempotent.
    Spark only replays the latest batch, so the parts written by all earlier batches are safe to compact.
    """

    input_columns = SCHEMAS["minute_lines"]

    def __init__(
        self, spark: SparkSession, stocks: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.stocks = stocks
        self.warehouse = Warehouse(spark, self.folder)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.fold_in(f"batch-{batch_id}", batch_df, self.stocks, settled=True)

    def result(self) -> DataFrame:
        return self.warehouse.side_by_side()
