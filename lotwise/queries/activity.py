"""Summaries of trading activity."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import activity
from lotwise.plans.histories import write_trader_sketches
from lotwise.sources.tables import read_orders
from lotwise.storage.scratch import create_scratch_folder


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded value, commission and active accounts by currency, exchange and month, with subtotals."""
    return activity.turnover_rollup(read_orders(spark, data_dir))


def order_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts by status and the fill rate per instrument, order type and side."""
    return activity.order_fill_rates(read_orders(spark, data_dir))


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts trading each instrument, per month and overall, from stored monthly sketches."""
    sketches = write_trader_sketches(
        read_orders(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return activity.estimate_traders_by_period(sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of executed order value per instrument."""
    return activity.order_value_quantiles(read_orders(spark, data_dir))


def heavy_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: instruments that account for at least 1% of a month's orders."""
    return activity.find_heavy_hitter_instruments(read_orders(spark, data_dir))
