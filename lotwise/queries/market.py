"""Time series and statistics derived from the quote history."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import market
from lotwise.sources.tables import read_quotes


def quote_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a price per instrument and trading session, forward-filling missing quotes."""
    return market.fill_quote_gaps(read_quotes(spark, data_dir))


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily returns with 20-day moving average prices and rolling volatility."""
    return market.compute_rolling_returns(read_quotes(spark, data_dir))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into monthly OHLCV bars per instrument."""
    return market.compute_monthly_bars(read_quotes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's maximum drawdown and recovery date."""
    return market.compute_max_drawdown(read_quotes(spark, data_dir))


def instrument_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's beta relative to the market."""
    return market.compute_instrument_beta(read_quotes(spark, data_dir))
