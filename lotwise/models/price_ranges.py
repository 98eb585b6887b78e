"""Forecast each day's price range from moving averages of prior ranges over several lookback windows.

This is the heterogeneous autoregressive (HAR) model of Corsi, "A Simple Approximate Long-Memory Model of Realized
Volatility", 2009. It is fitted on log ranges, which targets the median and therefore a low absolute error.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    try_divide,
)

from lotwise.functions.money import is_finite
from lotwise.models.training import bounded, build_feature_vector, fit_and_save, predict
from lotwise.operators.quotes import instrument_date_window, deduplicate_quotes
from lotwise.schemas import QUOTE_KEYS
from lotwise.storage.scratch import checkpoint

_LOOKBACK_WINDOWS = (1, 3, 10, 60, 250)
_BASELINE_WINDOW = 20
# Ranges are clipped to these bounds before the log transform, to guard against flat days and mistyped closes.
_NARROWEST, _WIDEST = 0.002, 0.5


def build_range_features(quotes: DataFrame) -> DataFrame:
    """Build `features`, from prior days only, for each day with a valid range and at least 20 prior valid days.

    `baseline` is the mean log range of the previous 20 days. The features and `label` are deviations from it.
    """
    low = col("min_price")
    high = col("max_price")
    prior_day_count = col("earlier_days")

    def trailing_mean(lookback: int) -> Column:
        total = col("earlier_total") - lag("earlier_total", lookback, 0.0).over(
            instrument_date_window()
        )
        return try_divide(total, least(prior_day_count, lit(lookback)))

    baseline = col("baseline")
    features = {
        f"last {lookback} days": bounded(trailing_mean(lookback) - baseline, 3)
        for lookback in _LOOKBACK_WINDOWS
    }
    prior_days_window = instrument_date_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        deduplicate_quotes(quotes)
        .filter((low > 0) & is_finite(high) & (high >= low))
        .select(
            *QUOTE_KEYS, ((high - low) / col("closing_price")).alias("actual_range")
        )
        .withColumn(
            "level", log(least(greatest("actual_range", lit(_NARROWEST)), lit(_WIDEST)))
        )
        .withColumns(
            {
                "previous_range": lag("actual_range").over(instrument_date_window()),
                "earlier_days": count("*").over(prior_days_window),
                "earlier_total": coalesce(
                    F.sum("level").over(prior_days_window), lit(0.0)
                ),
            }
        )
        .withColumn("baseline", trailing_mean(_BASELINE_WINDOW))
        .select("*", build_feature_vector(features))
        .withColumn("label", col("level") - baseline)
        .filter(prior_day_count >= _BASELINE_WINDOW)
        .select(
            *QUOTE_KEYS, "actual_range", "previous_range", baseline, "features", "label"
        )
    )


def forecast_price_ranges(
    quotes: DataFrame, output_folder: str, cutoff: date
) -> DataFrame:
    """Train on the days before `cutoff`, save `price_range_model`, and forecast the days from `cutoff` on."""
    model_path = f"{output_folder}/price_range_model"
    examples = checkpoint(build_range_features(quotes))
    is_before_cutoff = col("quote_date") < lit(cutoff)
    regression = GeneralizedLinearRegression(family="gaussian", regParam=0.001)
    fit_and_save(
        regression,
        examples.filter(is_before_cutoff).select("features", "label"),
        model_path,
        untrained="0.0D",
    )
    return predict(examples.filter(~is_before_cutoff), model_path).select(
        *QUOTE_KEYS,
        "actual_range",
        "previous_range",
        exp(col("baseline") + col("prediction")).alias("predicted_range"),
    )
