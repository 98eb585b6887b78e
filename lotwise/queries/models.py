"""Prediction, segmentation, anomaly scoring and budget allocation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotwise.models.allocation import allocate_budget
from lotwise.models.anomalies import score_orders
from lotwise.models.order_fills import predict_order_fills
from lotwise.models.price_ranges import forecast_price_ranges
from lotwise.models.segments import segment_investors
from lotwise.models.target_hits import predict_target_hits
from lotwise.sources.tables import read_orders, read_quotes, read_targets
from lotwise.storage.scratch import create_scratch_folder

# Models are trained on data available before this date and score records on or after it.
CUTOFF_DATE = date(2025, 12, 1)


def order_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fill probability of each recent priced order and include the actual outcome."""
    model_dir = create_scratch_folder(spark, "model")
    return predict_order_fills(
        read_orders(spark, data_dir),
        read_quotes(spark, data_dir),
        model_dir,
        CUTOFF_DATE,
    )


def target_hit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent price target is reached within 30 days."""
    model_dir = create_scratch_folder(spark, "model")
    return predict_target_hits(
        read_targets(spark, data_dir),
        read_quotes(spark, data_dir),
        model_dir,
        CUTOFF_DATE,
    )


def price_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each recent session's price range one day ahead, to help set limit and stop prices."""
    return forecast_price_ranges(
        read_quotes(spark, data_dir), create_scratch_folder(spark, "model"), CUTOFF_DATE
    )


def investor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by trading style."""
    return segment_investors(
        read_orders(spark, data_dir), create_scratch_folder(spark, "segments")
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order based on its price, size and timing."""
    return score_orders(read_orders(spark, data_dir), read_quotes(spark, data_dir))


def budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a budget of 10,000 per account to whole shares, balancing profit against risk."""
    return allocate_budget(
        read_orders(spark, data_dir),
        read_quotes(spark, data_dir),
        read_targets(spark, data_dir),
    )
