"""Data quality checks on the stored orders and quotes."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import audits
from lotwise.sources.tables import read_orders, read_quotes


def commission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executed orders whose commission does not match the tariff."""
    return audits.commission_audit(read_orders(spark, data_dir))


def order_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per account that the profit report omits, double-counts or values incorrectly."""
    return audits.order_quality_audit(read_orders(spark, data_dir))


def quote_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate quotes, conflicting closes, missing sessions and invalid prices per instrument."""
    return audits.quote_quality_audit(read_quotes(spark, data_dir))


def limit_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fill's limit price, which the report uses as the execution price, against the day's trading range."""
    return audits.limit_price_check(
        read_orders(spark, data_dir), read_quotes(spark, data_dir)
    )
