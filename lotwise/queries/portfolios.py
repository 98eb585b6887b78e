"""Portfolio valuation, return and risk queries."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import holdings, performance
from lotwise.plans.histories import write_portfolio_values
from lotwise.sources.tables import read_orders, read_quotes, read_targets
from lotwise.storage.scratch import create_scratch_folder


def open_position_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each open position at its latest close and compute the net profit if sold."""
    return holdings.open_position_valuation(*_read_orders_and_quotes(spark, data_dir))


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each portfolio is in its largest holdings."""
    return holdings.portfolio_concentration(*_read_orders_and_quotes(spark, data_dir))


def holdings_upside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each account's holdings at the analyst consensus price target."""
    return holdings.holdings_upside(
        *_read_orders_and_quotes(spark, data_dir), read_targets(spark, data_dir)
    )


def daily_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value per account and trading session."""
    return write_portfolio_values(
        *_read_orders_and_quotes(spark, data_dir),
        create_scratch_folder(spark, "values")
    )


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly time-weighted growth factor, which is independent of cash flow timing."""
    return performance.time_weighted_return(*_read_orders_and_quotes(spark, data_dir))


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's internal rate of return (IRR) as a daily growth factor."""
    return performance.compute_money_weighted_return(
        *_read_orders_and_quotes(spark, data_dir)
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's one-day 95% value at risk and expected shortfall by historical simulation."""
    return performance.portfolio_value_at_risk(
        *_read_orders_and_quotes(spark, data_dir)
    )


def _read_orders_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, data_dir), read_quotes(spark, data_dir)
