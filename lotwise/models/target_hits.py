"""Predict the probability that a new price target is hit, mainly from its volatility-scaled distance from the price."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    isnotnull,
    lit,
    log,
    signum,
    sqrt,
)

from lotwise.models.market_state import compute_market_state
from lotwise.models.training import (
    bounded,
    build_feature_vector,
    fit_and_save,
    build_logistic_regression,
    predict,
)
from lotwise.operators.backtests import with_target_outcomes
from lotwise.operators.targets import get_daily_targets, with_close_at_publication
from lotwise.schemas import QUOTE_KEYS, TARGET_KEYS
from lotwise.storage.scratch import checkpoint

_TARGET_COLUMNS = (*TARGET_KEYS, "upside", "start_price")


def build_target_features(
    targets: DataFrame, market_states: DataFrame, horizon_days: int
) -> DataFrame:
    """Return the daily targets that have a `start_price`, with `features` from the market state at publication."""
    implied_log_return = log(col("upside") / col("start_price"))
    horizon_volatility = col("typical_move") * math.sqrt(horizon_days)
    scaled_distance = F.abs(implied_log_return) / horizon_volatility
    features = {
        "distance in usual reaches": bounded(scaled_distance, 6),
        "its square root": bounded(sqrt(scaled_distance), 3),
        "plain distance": bounded(F.abs(implied_log_return) * 10, 6),
        "expects a rise": col("upside") >= col("start_price"),
        "trend towards the target": bounded(
            signum(implied_log_return) * col("trend") / horizon_volatility, 3
        ),
        "weeks since the close": bounded(
            floor(datediff("created_at", "quote_date") / 7), 4
        ),
    }
    return (
        with_close_at_publication(get_daily_targets(targets), market_states)
        .withColumnRenamed("closing_price", "start_price")
        .filter(isnotnull("start_price"))
        .select(*_TARGET_COLUMNS, build_feature_vector(features))
    )


def predict_target_hits(
    targets: DataFrame,
    quotes: DataFrame,
    output_folder: str,
    cutoff: date,
    horizon_days: int = 30,
) -> DataFrame:
    """Train and save `target_hit_model`, then score the targets published on or after `cutoff`.

    Training uses only targets whose full horizon ended before the cutoff, to prevent leakage from later closes.
    """
    model_path = f"{output_folder}/target_hit_model"
    market_states = checkpoint(compute_market_state(quotes))
    examples = checkpoint(build_target_features(targets, market_states, horizon_days))
    matured_targets = examples.filter(
        col("created_at") < lit(cutoff - timedelta(days=horizon_days))
    )
    outcomes = with_target_outcomes(
        matured_targets.select(*_TARGET_COLUMNS),
        market_states.select(*QUOTE_KEYS, "closing_price"),
        horizon_days,
    )
    labels = outcomes.select(
        *TARGET_KEYS, isnotnull("hit_date").cast("double").alias("label")
    )
    training_data = matured_targets.join(labels, list(TARGET_KEYS)).select(
        "features", "label"
    )
    fit_and_save(
        build_logistic_regression(), training_data, model_path, untrained="0.5D"
    )
    predictions = predict(examples.filter(col("created_at") >= lit(cutoff)), model_path)
    return predictions.select(*_TARGET_COLUMNS, col("prediction").alias("probability"))
