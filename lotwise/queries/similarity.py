"""Instrument correlation and portfolio similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import correlations, peers
from lotwise.sources.tables import read_orders, read_quotes


def correlated_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instrument pairs with a daily return correlation of at least 0.8, which offer little diversification."""
    return correlations.correlated_instruments(read_quotes(spark, data_dir))


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose held instruments have a Jaccard similarity of at least 0.6, for peer comparison."""
    return peers.find_similar_portfolios(read_orders(spark, data_dir))
