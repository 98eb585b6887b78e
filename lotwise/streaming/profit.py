"""Incrementally update the profit report from a stream of orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotwise.operators.profit import (
    ACCOUNT_KEYS,
    portfolio_totals,
    select_report_columns,
    aggregate_by_side,
    with_profit,
)
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.storage.tables import UpsertTable, collect_partition_values, hash_bucket
from lotwise.streaming.job import StreamJob
from lotwise.tariff import STANDARD_TARIFF, Tariff


class ProfitReportStream(StreamJob):
    """Maintains `ledger` per account and instrument, and `totals` per account.

    The streaming state holds one row of exact, unrounded sums per position. The report covers all history, so there
    is no watermark and late orders are never dropped. The ledger is hash-partitioned by account, and a batch reads
    only the buckets of its own accounts. Set `buckets` to about one per gigabyte of ledger, and never change it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        tariff: Tariff = STANDARD_TARIFF,
        buckets: int = 16,
    ):
        super().__init__(spark, folder, interval)
        self.tariff = tariff
        self.ledger = UpsertTable(
            spark,
            f"{folder}/ledger",
            POSITION_KEYS,
            hash_bucket(buckets, *ACCOUNT_KEYS),
        )
        self.totals = UpsertTable(spark, f"{folder}/totals", ACCOUNT_KEYS)

    def start(self, orders_df: DataFrame) -> list[StreamingQuery]:
        """Start processing a stream of typed orders."""
        writer = aggregate_by_side(orders_df, ACCOUNT_KEYS).writeStream.outputMode(
            "update"
        )
        return [self._start(writer.foreachBatch(self._store), "ledger")]

    def read(self) -> DataFrame:
        """Return the current profit report."""
        return select_report_columns(self.ledger.read(), ACCOUNT_KEYS)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(with_profit(batch_df, self.tariff))
        self.ledger.upsert(updates_df, batch_id)
        accounts_df = updates_df.select(*ACCOUNT_KEYS).distinct()
        account_positions_df = self.ledger.read(
            batch_id,
            accounts_df,
            collect_partition_values(updates_df, self.ledger.partition),
        )
        self.totals.upsert(
            portfolio_totals(account_positions_df, ACCOUNT_KEYS), batch_id
        )
