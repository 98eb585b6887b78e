"""Detect orders that deviate from their account and instrument baselines, such as a misplaced decimal point in a price.

Baselines use medians and quartiles, so they are robust to the outliers being detected. All three scores share one
scale: standard deviations of a normal distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_entries,
    percentile,
    rint,
    sqrt,
    struct,
    try_element_at,
    when,
)

from lotwise.functions.money import is_positive_finite, sum_where
from lotwise.functions.parsing import first_matching_condition
from lotwise.functions.times import month_start, to_market_time
from lotwise.models.market_state import with_prior_market_state
from lotwise.relational.joins import salted_join
from lotwise.schemas import POSITION_KEYS

_OUTPUT_COLUMNS = ("row_id", *POSITION_KEYS, "submission_time", "price", "quantity")
_HOURS_PER_DAY = 24
# Histogram bin width for log values, about 2%. Binning bounds the number of distinct values per group.
_BIN_WIDTH = 0.02
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Minimum number of orders needed to compute baseline quartiles.
_MIN_BASELINE_ORDERS = 5
# Lower bounds on the dispersion of prices and order values, on a natural log scale.
_LEAST_PRICE_SPREAD = 0.05
_LEAST_SIZE_SPREAD = 0.5
# Usual distance between a limit price and the last close, in typical daily moves.
_MOVES_PER_SPREAD = 3
# Weight, in orders, of the instrument's hourly distribution when smoothing an account's.
_SMOOTHING_ORDERS = 10
# Score assigned to an invalid price or quantity.
_INVALID_VALUE_SCORE = 100.0


def score_orders(
    orders: DataFrame, quotes: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score each order's price, size and timing, and set `reason` if the highest score exceeds `threshold`.

    * Price: the smaller of the deviations from the last close and from the instrument's monthly median limit price,
      so that one bad quote does not flag a whole day's orders.
    * Size: the deviation of the order value from the account's median, falling back to the instrument's.
    * Timing: how rare orders are in that hour of the day for the account and, with less weight, the instrument.

    A score that cannot be computed, such as the price score of a market order, is null.
    """
    account_baseline = col("habit")
    size_score = coalesce(
        _robust_z_score(
            _log_value(), account_baseline["quartiles"], _LEAST_SIZE_SPREAD
        ),
        col("size_in_market"),
    )
    scores = {
        "price": when(
            ~is_positive_finite(col("price")), _INVALID_VALUE_SCORE
        ).otherwise(col("price_in_market")),
        "size": when(col("quantity") <= 0, _INVALID_VALUE_SCORE).otherwise(size_score),
        "timing": _hour_rarity_score(account_baseline, col("share_of_hour")),
    }
    baselines_by_account = _compute_baseline(
        orders, ["account_id"], _log_value(), by_hour=True
    )
    reason = first_matching_condition(
        {name: col(f"{name}_score") == col("score") for name in scores}
    )
    return (
        salted_join(
            _score_against_market(orders, quotes),
            baselines_by_account,
            ["account_id"],
            ["row_id"],
            "left",
        )
        .select(
            *_OUTPUT_COLUMNS,
            *(score.alias(f"{name}_score") for name, score in scores.items()),
        )
        .withColumn("score", greatest(*(f"{name}_score" for name in scores)))
        .withColumn("reason", when(col("score") > threshold, reason))
    )


def _score_against_market(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Score each order against its instrument only, adding `price_in_market`, `size_in_market` and `share_of_hour`.

    A baseline struct is much wider than an order row, so it is reduced to these columns before the next shuffle.
    """
    expected_deviation = greatest(
        col("typical_move") * _MOVES_PER_SPREAD, lit(_LEAST_PRICE_SPREAD)
    )
    close_score = F.abs(_log_price() - log("closing_price")) / expected_deviation
    scored_orders = with_prior_market_state(
        orders.select(*_OUTPUT_COLUMNS), quotes
    ).select(*_OUTPUT_COLUMNS, close_score.alias("from_close"))

    baseline = col("habit")
    price_quartiles = try_element_at("going_rates", _submission_month())
    hour_share = coalesce(
        baseline["per_hour"][_submission_hour()]
        / (baseline["orders"] + _HOURS_PER_DAY - 1),
        lit(1 / _HOURS_PER_DAY),
    )
    return salted_join(
        scored_orders,
        _compute_instrument_baselines(orders),
        ["instrument"],
        ["row_id"],
        "left",
    ).select(
        *_OUTPUT_COLUMNS,
        least(
            "from_close",
            _robust_z_score(_log_price(), price_quartiles, _LEAST_PRICE_SPREAD),
        ).alias("price_in_market"),
        _robust_z_score(_log_value(), baseline["quartiles"], _LEAST_SIZE_SPREAD).alias(
            "size_in_market"
        ),
        hour_share.alias("share_of_hour"),
    )


def _compute_instrument_baselines(orders: DataFrame) -> DataFrame:
    """Compute each instrument's baseline (`habit`) and its map of month to log-price quartiles (`going_rates`).

    The map's size is bounded by the number of calendar months in the data.
    """
    monthly_price_quartiles = (
        _compute_baseline(
            orders.withColumn("month", _submission_month()),
            ["instrument", "month"],
            _log_price(),
            by_hour=False,
        )
        .filter(isnotnull("month") & isnotnull("habit.quartiles"))
        .groupBy("instrument")
        .agg(
            map_from_entries(collect_list(struct("month", "habit.quartiles"))).alias(
                "going_rates"
            )
        )
    )
    return _compute_baseline(orders, ["instrument"], _log_value(), by_hour=True).join(
        monthly_price_quartiles, "instrument", "left"
    )


def _compute_baseline(
    orders: DataFrame, keys: list[str], value: Column, by_hour: bool
) -> DataFrame:
    """Compute a `habit` struct per key: the `quartiles` of `value`, the `orders` count and optional `per_hour` counts."""
    bin_columns = [
        (rint(value / _BIN_WIDTH) * _BIN_WIDTH).alias("bin"),
        *([_submission_hour().alias("hour")] if by_hour else []),
    ]
    has_min_orders = sum_where(isnotnull("bin"), col("orders")) >= _MIN_BASELINE_ORDERS
    aggregations = [
        when(has_min_orders, percentile("bin", [0.25, 0.5, 0.75], col("orders"))).alias(
            "quartiles"
        ),
        F.sum("orders").alias("orders"),
    ]
    if by_hour:
        hourly_counts = (
            sum_where(col("hour") == hour, col("orders"))
            for hour in range(_HOURS_PER_DAY)
        )
        aggregations.append(array(*hourly_counts).alias("per_hour"))
    histogram = orders.groupBy(*keys, *bin_columns).agg(count("*").alias("orders"))
    return histogram.groupBy(*keys).agg(struct(*aggregations).alias("habit"))


def _robust_z_score(value: Column, quartiles: Column, min_spread: float) -> Column:
    q1, median, q3 = (quartiles[index] for index in range(3))
    return F.abs(value - median) / greatest(
        (q3 - q1) / _IQR_PER_STDDEV, lit(min_spread)
    )


def _hour_rarity_score(
    account_baseline: Column, instrument_hour_share: Column
) -> Column:
    """Score how rare the order's submission hour is for its account.

    The order itself is excluded from the account's counts; otherwise no hour could look rare in a small account.
    """
    probability = (
        account_baseline["per_hour"][_submission_hour()]
        - 1
        + _SMOOTHING_ORDERS * instrument_hour_share
    ) / (account_baseline["orders"] - 1 + _SMOOTHING_ORDERS)
    return sqrt(greatest(-2 * log(probability * _HOURS_PER_DAY), lit(0.0)))


def _log_price() -> Column:
    return when(is_positive_finite(col("price")), log("price"))


def _log_value() -> Column:
    return _log_price() + log("quantity")


def _submission_month() -> Column:
    return month_start(col("submission_time"))


def _submission_hour() -> Column:
    return F.hour(to_market_time(col("submission_time")))
