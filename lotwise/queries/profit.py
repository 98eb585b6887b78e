"""Queries for the profit report and its variants."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import profit
from lotwise.plans import reports
from lotwise.sinks.profit_text import describe_reports
from lotwise.sources.tables import read_orders
from lotwise.storage.scratch import create_scratch_folder


def profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average-cost profit, commission and tax per account and instrument, as written to sorted CSV."""
    return reports.write_profit_table(
        read_orders(spark, data_dir), create_scratch_folder(spark, "profit")
    )


def whole_book_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit report with all accounts combined into one portfolio, as written to sorted CSV."""
    return reports.write_profit_table(
        read_orders(spark, data_dir), create_scratch_folder(spark, "profit"), by=()
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's trading period and total commission, tax and net profit."""
    return reports.write_portfolio_summary(
        read_orders(spark, data_dir), create_scratch_folder(spark, "summary")
    )


def profit_report_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report file for each account and return its full text."""
    return reports.write_account_reports(
        read_orders(spark, data_dir), create_scratch_folder(spark, "reports")
    )


def profit_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the period, totals, table header and instruments from each account's report file."""
    return describe_reports(profit_report_texts(spark, data_dir), "account_id")


def profit_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit report with currency and exchange as extra grouping keys, to avoid summing across currencies."""
    return profit.profit_report(
        read_orders(spark, data_dir), by=["account_id", "currency", "exchange"]
    )


def sold_shares_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised profit on sold shares and the cost basis of the remaining shares."""
    return profit.compute_sold_shares_profit(read_orders(spark, data_dir))


def commission_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's totals at commission rates of 3.9%, 0.39% and 0.039%."""
    return profit.compute_commission_scenarios(read_orders(spark, data_dir))


def profit_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten closed positions per instrument by net profit."""
    return profit.build_profit_leaderboard(
        profit.profit_report(read_orders(spark, data_dir), profit.ACCOUNT_KEYS)
    )
