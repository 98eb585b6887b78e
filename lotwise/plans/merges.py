"""Incrementally updated tables: the order book, the quote history and a closed period's profit report.

Each merge upserts only the changed rows in a single atomic commit, so an interrupted merge leaves the table unchanged.
Merges are idempotent, and the result does not depend on how the messages are batched.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from lotwise.operators import profit
from lotwise.operators.quotes import filter_quotes_with_keys
from lotwise.operators.revisions import get_rows_to_upsert, build_initial_snapshot
from lotwise.plans.ingest import split_order_messages, split_quote_messages
from lotwise.relational.joins import null_safe_join
from lotwise.schemas import (
    ORDER_KEYS,
    ORDER_STATE_COLUMNS,
    POSITION_KEYS,
    QUOTE_SCHEMA,
    QUOTE_KEYS,
)
from lotwise.storage.scratch import checkpoint
from lotwise.storage.tables import UpsertTable
from lotwise.tariff import STANDARD_TARIFF, Tariff

_RESTATED_METRICS = ("net_profit", "tax_amount", "total_commission")


class OrderBook:
    """The latest state of each order, stored in `order_book`. Invalid messages go to `order_book_rejects`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(spark, f"{folder}/order_book", ORDER_KEYS)
        self.rejects = UpsertTable(
            spark, f"{folder}/order_book_rejects", ["message_id"]
        )

    def start(self, orders: DataFrame) -> None:
        """Overwrite the table with an initial snapshot of `orders`, keeping the highest `row_id` per order."""
        initial_orders = orders.select("row_id", *ORDER_KEYS, *ORDER_STATE_COLUMNS)
        self.table.replace(build_initial_snapshot(initial_orders, ORDER_KEYS, "row_id"))

    def merge(self, raw_orders: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> None:
        """Upsert status messages, updating pending orders and inserting new ones."""
        messages, rejects = split_order_messages(raw_orders, tariff)
        self.rejects.upsert(rejects)
        _apply(
            self.table,
            messages.select("message_id", *ORDER_KEYS, *ORDER_STATE_COLUMNS),
            "submission_time",
        )

    def read(self) -> DataFrame:
        """Return the orders, each with its `action` since the initial snapshot: 'kept', 'updated' or 'inserted'."""
        return self.table.read().drop("message_id")


class QuoteHistory:
    """One quote per instrument and day, stored in `quote_history`. Invalid messages go to `quote_history_rejects`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(spark, f"{folder}/quote_history", QUOTE_KEYS)
        self.rejects = UpsertTable(
            spark, f"{folder}/quote_history_rejects", ["message_id"]
        )

    def start(self, quotes: DataFrame) -> None:
        """Overwrite the table with an initial snapshot of `quotes`, keeping the highest `quote_id` per key."""
        initial_quotes = filter_quotes_with_keys(quotes).select(
            "quote_id", *QUOTE_SCHEMA
        )
        self.table.replace(
            build_initial_snapshot(initial_quotes, QUOTE_KEYS, "quote_id")
        )

    def merge(self, raw_quotes: DataFrame) -> None:
        """Upsert new trading sessions, backfills and corrections from the feed."""
        messages, rejects = split_quote_messages(raw_quotes)
        self.rejects.upsert(rejects)
        _apply(self.table, filter_quotes_with_keys(messages), "quote_date")

    def read(self) -> DataFrame:
        """Return the quotes, each with its `action` since the initial snapshot: 'kept', 'updated' or 'inserted'."""
        return self.table.read().drop("message_id")


class PeriodReport:
    """The profit report for orders submitted before `period_end`, stored in `period_report`.

    The period is first closed using the orders loaded before `closed_at`, then restated to include late-arriving
    orders. Both timestamps are naive datetimes in UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_end: datetime,
        closed_at: datetime,
        tariff: Tariff = STANDARD_TARIFF,
    ):
        self.table = UpsertTable(spark, f"{folder}/period_report", POSITION_KEYS)
        self._in_period = col("submission_time") < _to_timestamp_literal(period_end)
        self._late = col("loaded_at") >= _to_timestamp_literal(closed_at)
        self._tariff = tariff

    def close(self, orders: DataFrame) -> None:
        """Write the report as of `closed_at`, excluding late-arriving orders."""
        on_time_orders = orders.filter(self._in_period & ~self._late)
        self.table.replace(
            profit.profit_report(on_time_orders, profit.ACCOUNT_KEYS, self._tariff)
        )

    def restate(self, orders: DataFrame) -> DataFrame:
        """Upsert the rows affected by late-arriving orders, and return their old and new metrics.

        Affected rows are recomputed from all their orders rather than adjusted, so the update is idempotent.
        """
        late_order_count = count_if(self._late).alias("late_orders")
        totals = profit.aggregate_by_side(
            orders.filter(self._in_period), profit.ACCOUNT_KEYS, late_order_count
        )
        restated = checkpoint(
            profit.with_profit(totals.filter(col("late_orders") > 0), self._tariff)
        )
        previous = self.table.read()
        self.table.upsert(profit.select_report_columns(restated, profit.ACCOUNT_KEYS))

        old = previous.select(
            *POSITION_KEYS,
            *(col(name).alias(f"old_{name}") for name in _RESTATED_METRICS),
        )
        new = restated.withColumnsRenamed(
            {name: f"new_{name}" for name in _RESTATED_METRICS}
        )
        metric_columns = (
            f"{prefix}_{name}"
            for name in _RESTATED_METRICS
            for prefix in ("old", "new")
        )
        return null_safe_join(new, old, POSITION_KEYS, "left").select(
            *POSITION_KEYS, "late_orders", *metric_columns
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.table.read()


def _apply(table: UpsertTable, messages: DataFrame, time_key: str) -> None:
    """Upsert `messages`. Stored rows older than the earliest message cannot match, so skip them to reduce shuffle."""
    recent_rows = table.read().filter(
        col(time_key) >= messages.select(F.min(time_key)).scalar()
    )
    table.upsert(get_rows_to_upsert(recent_rows, messages, table.keys))


def _to_timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
