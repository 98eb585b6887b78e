"""Track the latest state of each order from a feed with duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.orders import (
    parse_and_validate_orders,
    rejected_orders,
    valid_orders,
)
from lotwise.schemas import ORDER_KEYS, ORDER_STATE_COLUMNS
from lotwise.storage.tables import UpsertTable
from lotwise.streaming.job import StreamJob
from lotwise.tariff import STANDARD_TARIFF, Tariff


class OrderStateStream(StreamJob):
    """Maintains one row per order in `states` and one per invalid message in `rejects`.

    The message with the highest `message_id` determines the order's state, regardless of arrival order. Duplicates
    may arrive arbitrarily late, so seen IDs are kept in the state store indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        tariff: Tariff = STANDARD_TARIFF,
    ):
        super().__init__(spark, folder, interval)
        self.tariff = tariff
        self.states = UpsertTable(spark, f"{folder}/states", ORDER_KEYS)
        self.rejects = UpsertTable(spark, f"{folder}/rejects", ["message_id"])

    def start(self, raw_orders_df: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of raw order messages."""
        validated_df = parse_and_validate_orders(raw_orders_df, self.tariff)
        states_df = (
            valid_orders(validated_df)
            .select("message_id", *ORDER_KEYS, *ORDER_STATE_COLUMNS)
            .dropDuplicates(["message_id"])
            .groupBy(*ORDER_KEYS)
            .agg(
                F.max("message_id").alias("last_message_id"),
                *(
                    max_by(name, "message_id").alias(name)
                    for name in ORDER_STATE_COLUMNS
                ),
                min_by("status", "message_id").alias("first_status"),
                count("*").alias("messages"),
            )
        )
        return [
            self._start(
                states_df.writeStream.outputMode("update").foreachBatch(
                    self.states.upsert
                ),
                "states",
            ),
            self._start(
                rejected_orders(validated_df).writeStream.foreachBatch(
                    self._quarantine
                ),
                "rejects",
            ),
        ]

    def read(self) -> DataFrame:
        """Return the current state of each order."""
        return self.states.read()

    def _quarantine(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rejects.upsert(batch_df.distinct(), batch_id)
