"""Streaming aggregation of daily turnover per instrument from orders that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.money import sum_where
from lotwise.operators.fills import (
    is_buy,
    is_sell,
    priced_fills,
    submission_day,
    traded_value,
)
from lotwise.storage.tables import AppendTable
from lotwise.streaming.job import StreamJob

_DAILY_KEYS = ("instrument", "trade_date")
_METRIC_COLUMNS = ("fills", "bought", "sold", "turnover")


class DailyTurnoverStream(StreamJob):
    """Maintains daily `totals` and routes fills loaded more than `grace_hours` after submission to `late_fills`.

    Lateness depends only on a fill's own load and submission timestamps, not on batch boundaries or order. Each
    micro-batch appends partial aggregates per instrument and day, which are summed on read, so the query needs no
    state or watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        grace_hours: int = 72,
    ):
        super().__init__(spark, folder, interval)
        self.grace_hours = grace_hours
        self.totals = AppendTable(spark, f"{folder}/totals")
        self.late_fills = AppendTable(spark, f"{folder}/late_fills")

    def start(self, orders: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of typed orders."""
        return [
            self._start(
                priced_fills(orders).writeStream.foreachBatch(self._book), "turnover"
            )
        ]

    def read(self) -> DataFrame:
        """Return one row of totals per instrument and UTC day, including days that are still open."""
        return (
            self.totals.read()
            .groupBy(*_DAILY_KEYS)
            .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        )

    def _book(self, fills: DataFrame, batch_id: int) -> None:
        load_delay = col("loaded_at") - col("submission_time")
        is_late = (
            load_delay > make_dt_interval(hours=lit(self.grace_hours))
        ).eqNullSafe(True)
        batch_totals = (
            fills.filter(~is_late)
            .groupBy("instrument", submission_day().alias("trade_date"))
            .agg(
                count("*").alias("fills"),
                sum_where(is_buy(), col("filled_quantity")).alias("bought"),
                sum_where(is_sell(), col("filled_quantity")).alias("sold"),
                F.sum(traded_value()).alias("turnover"),
            )
        )
        self.totals.append(batch_totals, batch_id)
        self.late_fills.append(fills.filter(is_late), batch_id)
