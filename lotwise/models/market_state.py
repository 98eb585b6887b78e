"""Point-in-time market features for each instrument as of each close."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, lit, when

from lotwise.operators.fills import submission_day
from lotwise.operators.quotes import (
    instrument_date_window,
    deduplicate_quotes,
    with_daily_return,
)
from lotwise.relational.joins import as_of_join
from lotwise.schemas import QUOTE_KEYS

# A close that more than halves or doubles in one day is treated as a data entry error, not a real price move.
_PLAUSIBLE_RETURN_RANGE = (-0.5, 1.0)
_ROLLING_WINDOW_CLOSES = 20
# Prior for the daily move, used for instruments with no history. It has the weight of one observation.
_DEFAULT_TYPICAL_MOVE = 0.015


def plausible_return() -> Column:
    """Return `daily_return`, or null if it is outside the plausible range and so indicates a bad quote."""
    return when(
        col("daily_return").between(*_PLAUSIBLE_RETURN_RANGE), col("daily_return")
    )


def compute_market_state(quotes: DataFrame) -> DataFrame:
    """Return each close with its volume, daily return, and the `typical_move` and `trend` over a trailing window."""
    rolling_window = instrument_date_window().rowsBetween(1 - _ROLLING_WINDOW_CLOSES, 0)
    daily_return = col("daily_return")
    abs_return_sum = coalesce(F.sum(F.abs(daily_return)).over(rolling_window), lit(0.0))
    typical_move = (abs_return_sum + _DEFAULT_TYPICAL_MOVE) / (
        count(daily_return).over(rolling_window) + 1
    )
    return (
        with_daily_return(
            deduplicate_quotes(
                quotes.select("quote_id", *QUOTE_KEYS, "closing_price", "volume")
            )
        )
        .withColumn("daily_return", plausible_return())
        .withColumns(
            {
                "typical_move": typical_move,
                "trend": F.sum(daily_return).over(rolling_window),
            }
        )
    )


def with_prior_market_state(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the market state as of the last close before each order's UTC submission date, or nulls if there is none."""
    return as_of_join(
        orders,
        compute_market_state(quotes),
        "instrument",
        date_sub(submission_day(), 1),
        "quote_date",
    )
