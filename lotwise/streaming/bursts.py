"""Sessionize each account's orders into trading bursts, separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    floor,
    isnull,
    lit,
    make_dt_interval,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lotwise.functions.times import epoch_seconds
from lotwise.operators.fills import is_executed
from lotwise.storage.scratch import checkpoint
from lotwise.storage.tables import AppendTable, UpsertTable, collect_partition_values
from lotwise.streaming.job import StreamJob

_BURST_KEYS = ("account_id", "started_at")
_SLOT_KEYS = ("account_id", "slot")
# With the default gap, a period spans about three weeks.
_SLOTS_PER_PERIOD = 1024


class TradingBurstStream(StreamJob):
    """Maintains one row per burst in `bursts`. A burst ends when its account is inactive for over `gap_minutes`.

    An order may arrive arbitrarily late and merge two stored bursts. Spark's session windows would either drop it
    or rewrite every burst in every batch, so merging is implemented here. Time is bucketed into slots as long as the
    gap. An account's orders within a slot always belong to the same burst, so each batch is pre-aggregated to one row
    per account and slot before sorting, regardless of account skew. `slots` stores the instruments of each slot for
    the distinct count.

    Both tables are partitioned by period. A batch reads only the periods that could hold a burst to merge with its
    orders, based on the maximum burst length tracked in `lengths`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, folder, interval)
        self.gap_minutes = gap_minutes
        self.bursts = UpsertTable(
            spark, f"{folder}/bursts", _BURST_KEYS, _period(self._slot_of("started_at"))
        )
        self.slots = AppendTable(spark, f"{folder}/slots", _period(col("slot")))
        self.lengths = AppendTable(spark, f"{folder}/lengths")

    def start(self, orders_df: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of typed orders."""
        projected_df = orders_df.select(
            "account_id", "instrument", "status", "submission_time"
        )
        return [
            self._start(projected_df.writeStream.foreachBatch(self._merge), "bursts")
        ]

    def read(self) -> DataFrame:
        """Return the current bursts, including open ones."""
        return self.bursts.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = batch_df.withColumn("slot", self._slot_of("submission_time"))
        self.slots.append(
            orders_df.select(*_SLOT_KEYS, "instrument").distinct(), batch_id
        )
        segments_df = orders_df.groupBy(*_SLOT_KEYS).agg(
            F.min("submission_time").alias("started_at"),
            F.max("submission_time").alias("ended_at"),
            count("*").alias("orders"),
            count_if(is_executed()).alias("executed"),
        )
        periods = self._periods_in_reach(orders_df, batch_id)
        if batch_id > 0:
            stored_df = self.bursts.read(
                batch_id - 1, orders_df.select("account_id").distinct(), periods
            )
            is_merge_candidate = (
                col("ended_at")
                >= orders_df.select(F.min("submission_time") - self._gap()).scalar()
            )
            segments_df = segments_df.unionByName(
                stored_df.filter(is_merge_candidate).drop("instruments"),
                allowMissingColumns=True,
            )

        sessionized_df = checkpoint(self._with_burst_start(segments_df))
        is_stored = isnull("slot")
        changed_bursts_df = (
            sessionized_df.groupBy("account_id", col("burst_start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("orders").alias("orders"),
                F.sum("executed").alias("executed"),
                every(is_stored).alias("unchanged"),
            )
            .filter(~col("unchanged"))
            .drop("unchanged")
        )
        deletes_df = sessionized_df.filter(
            is_stored & (col("started_at") != col("burst_start"))
        ).select(*_BURST_KEYS)
        upserts_df = checkpoint(
            self._with_instruments(
                changed_bursts_df, self.slots.read(batch_id, periods)
            )
        )
        max_length = F.max(
            self._slot_of("ended_at") - self._slot_of("started_at")
        ).alias("slots")
        self.lengths.append(upserts_df.agg(max_length), batch_id)
        changes_df = upserts_df.unionByName(deletes_df, allowMissingColumns=True)
        self.bursts.upsert(changes_df, batch_id, delete_when=isnull("ended_at"))

    def _periods_in_reach(self, orders_df: DataFrame, batch_id: int) -> set[int]:
        max_length = (
            self.lengths.read(batch_id - 1).agg(F.max("slots")).first()[0]
            if batch_id > 0
            else None
        )
        slot = col("slot")
        margin = (max_length or 0) + 1
        return collect_partition_values(
            orders_df, explode(sequence(_period(slot - margin), _period(slot + margin)))
        )

    def _with_burst_start(self, segments_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("account_id").orderBy("started_at", "slot")
        idle_time = col("started_at") - F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = idle_time.isNull() | (idle_time > self._gap())
        burst_start = F.max("opening").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return segments_df.withColumn(
            "opening", when(is_new_burst, col("started_at"))
        ).withColumn("burst_start", burst_start)

    def _with_instruments(self, bursts_df: DataFrame, slots_df: DataFrame) -> DataFrame:
        return (
            bursts_df.withColumn(
                "slot",
                explode(
                    sequence(self._slot_of("started_at"), self._slot_of("ended_at"))
                ),
            )
            .join(slots_df, list(_SLOT_KEYS))
            .groupBy(*bursts_df.columns)
            .agg(count_distinct("instrument").alias("instruments"))
        )

    def _gap(self) -> Column:
        return make_dt_interval(mins=lit(self.gap_minutes))

    def _slot_of(self, timestamp_col: str) -> Column:
        return floor(epoch_seconds(col(timestamp_col)) / (60 * self.gap_minutes))


def _period(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_PERIOD)
