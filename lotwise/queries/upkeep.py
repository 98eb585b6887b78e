"""Table maintenance queries: archiving, upserts and restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotwise.plans.histories import archive_orders
from lotwise.plans.merges import OrderBook, PeriodReport, QuoteHistory
from lotwise.sources.tables import read_orders, read_quotes, read_table
from lotwise.storage.scratch import create_scratch_folder

YEAR_END = datetime(2026, 1, 1)
BOOKS_CLOSED_AT = datetime(2026, 1, 2)


def order_archive_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders to CSV partitioned by month and read them back."""
    return archive_orders(
        read_orders(spark, data_dir), create_scratch_folder(spark, "archive")
    )


def order_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status messages into the stored order book and return the result."""
    order_book = OrderBook(spark, create_scratch_folder(spark, "book"))
    order_book.start(read_orders(spark, data_dir))
    order_book.merge(read_table(spark, data_dir, "raw_orders"))
    return order_book.read()


def quote_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new sessions, backfills and corrections into the stored quote history and return the result."""
    history = QuoteHistory(spark, create_scratch_folder(spark, "quotes"))
    history.start(read_quotes(spark, data_dir))
    history.merge(read_table(spark, data_dir, "raw_quotes"))
    return history.read()


def profit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that late-arriving orders make to the stored profit report through the end of 2025."""
    orders_df = read_orders(spark, data_dir)
    report = PeriodReport(
        spark, create_scratch_folder(spark, "restatement"), YEAR_END, BOOKS_CLOSED_AT
    )
    report.close(orders_df)
    return report.restate(orders_df)
