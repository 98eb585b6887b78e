"""Predict the fill probability of a priced order, mainly from its limit price's aggressiveness against the last close."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnull, lit, log, when

from lotwise.functions.money import is_positive_finite
from lotwise.models.market_state import with_prior_market_state
from lotwise.models.training import (
    bounded,
    build_feature_vector,
    fit_and_save,
    build_logistic_regression,
    predict,
)
from lotwise.operators.fills import is_buy, is_executed, submission_day
from lotwise.schemas import BUY, EXECUTED_STATUSES, SELL
from lotwise.storage.scratch import checkpoint

# The statuses of orders that reached the market and have an outcome.
_RESOLVED_STATUSES = (*EXECUTED_STATUSES, "Closed", "Cancelled", "Expired")


def build_order_features(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return priced buy and sell orders with `features` built only from data available at submission time."""
    priced_orders = orders.filter(
        col("order_side").isin(BUY, SELL) & is_positive_finite(col("price"))
    )
    direction = when(is_buy(), 1.0).otherwise(-1.0)
    aggressiveness = direction * log(col("price") / col("closing_price"))
    scaled_aggressiveness = aggressiveness / col("typical_move")
    features = {
        "reach, near the close": bounded(aggressiveness * 100, 1),
        "reach, further out": bounded(aggressiveness * 100, 4),
        "reach in typical moves, near the close": bounded(scaled_aggressiveness, 1),
        "reach in typical moves, further out": bounded(scaled_aggressiveness, 4),
        "typical move": bounded(col("typical_move") * 100, 10),
        "no quotes": isnull("closing_price"),
        "no trades last time": col("volume").eqNullSafe(0),
        "age of the close": bounded(log(datediff(submission_day(), "quote_date")), 4),
        "buys": is_buy(),
        "has a stop": col("order_type").eqNullSafe("StopLimit"),
    }
    return with_prior_market_state(priced_orders, quotes).select(
        *orders.columns, build_feature_vector(features)
    )


def predict_order_fills(
    orders: DataFrame, quotes: DataFrame, output_folder: str, cutoff: date
) -> DataFrame:
    """Train on resolved orders submitted before `cutoff`, save `order_fill_model`, and score those from `cutoff` on."""
    model_path = f"{output_folder}/order_fill_model"
    examples = checkpoint(
        build_order_features(
            orders.filter(col("status").isin(*_RESOLVED_STATUSES)), quotes
        ).select(
            "row_id",
            "features",
            is_executed().alias("executed"),
            (submission_day() < lit(cutoff)).alias("past"),
        )
    )
    training_data = examples.filter(col("past")).select(
        "features", col("executed").cast("double").alias("label")
    )
    fit_and_save(
        build_logistic_regression(), training_data, model_path, untrained="0.5D"
    )
    predictions = predict(examples.filter(~col("past")), model_path)
    return predictions.select(
        "row_id", "executed", col("prediction").alias("probability")
    )
