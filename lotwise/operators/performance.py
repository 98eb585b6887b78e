"""Portfolio value, return and risk metrics per account. No rounding or currency conversion is applied.

Fills are first aggregated to one row per position and day, so the number of calendar days bounds the size of every
window partition and array in this module.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    dayofmonth,
    element_at,
    flatten,
    get,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    reverse,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
    zip_with,
)

from lotwise.functions.money import array_sum, sum_where
from lotwise.functions.times import month_start
from lotwise.operators.fills import (
    fills,
    is_buy,
    is_sell,
    priced_fills,
    signed_filled_quantity,
    submission_day,
    traded_value,
)
from lotwise.operators.holdings import (
    compute_position_values,
    join_instrument_attributes,
)
from lotwise.operators.paths import (
    BLOCK_STEPS,
    sum_series_by_block,
    compute_value_by_step,
    collect_series_arrays,
)
from lotwise.operators.quotes import (
    get_daily_closes,
    compute_daily_returns,
    filter_valid_quotes,
)
from lotwise.operators.sessions import TradingCalendar
from lotwise.relational.clustering import cluster_by_keys
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint

# Bisection bounds (as daily growth factors) and iteration count for the money-weighted return.
_LOWEST_GROWTH, _HIGHEST_GROWTH = 0.9, 1.1
_BISECTION_ITERATIONS = 32


def daily_portfolio_value(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each account's open position count and market value for every session with an open position."""
    calendar = TradingCalendar(filter_valid_quotes(quotes))
    deltas = calendar.with_next_session_no(fills(orders), submission_day()).select(
        *POSITION_KEYS,
        col("session_no").alias("step"),
        signed_filled_quantity().alias("shares")
    )
    trades = (
        cluster_by_keys(deltas, POSITION_KEYS, "step")
        .groupBy(*POSITION_KEYS, "step")
        .agg(F.sum("shares").alias("shares"))
    )
    closes = calendar.with_session_no(get_daily_closes(quotes)).withColumnRenamed(
        "session_no", "step"
    )
    daily_values = (
        compute_value_by_step(trades, closes, calendar.length)
        .select("*", posexplode("held").alias("offset", "positions"))
        .filter(col("positions") > 0)
        .withColumn("session_no", col("block_start") + col("offset"))
    )
    return calendar.with_session_date(daily_values).select(
        "account_id",
        "session_date",
        "positions",
        (col("positions") - get("valued", "offset")).alias("unpriced_positions"),
        _coalesce_zero(get("totals", "offset")).alias("market_value"),
    )


def time_weighted_return(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each account's monthly time-weighted return as the product of cash-flow-adjusted daily growth factors.

    Buys are treated as start-of-day cash flows and sells as end-of-day cash flows. Each month is aggregated as one
    block, so its growth is computed from a single row.
    """

    def add_flows(values: Column | str, flows_col: str) -> Column:
        return zip_with(
            values,
            flows_col,
            lambda value, flow: _coalesce_zero(value) + _coalesce_zero(flow),
        )

    inputs = _build_valuation_inputs(
        orders, quotes, _month_aligned_step, by_position=True
    )
    num_months = (
        (inputs.last_day.year - inputs.first_day.year) * 12
        + inputs.last_day.month
        - inputs.first_day.month
        + 1
    )
    month = add_months(
        month_start(lit(inputs.first_day)),
        (col("block_start") / BLOCK_STEPS).cast("int"),
    )
    num_days = dayofmonth(least(F.last_day(month), lit(inputs.last_day)))
    start_values = F.slice(
        add_flows(array_prepend("totals", col("carried")), "paid_in"), 1, num_days
    )
    factors = zip_with(
        start_values,
        add_flows("totals", "paid_out"),
        lambda start, end: when(start > 0, end / start),
    )
    return (
        compute_value_by_step(
            inputs.trades,
            inputs.closes,
            num_months * BLOCK_STEPS,
            ["paid_in", "paid_out"],
        )
        .filter((month <= lit(inputs.last_day)) & (array_max(start_values) > 0))
        .withColumn("factors", array_compact(factors))
        .select(
            "account_id",
            month.alias("month"),
            size("factors").cast("bigint").alias("invested_days"),
            aggregate("factors", lit(1.0), lambda acc, factor: acc * factor).alias(
                "growth"
            ),
        )
    )


def compute_money_weighted_return(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each account's money-weighted return (internal rate of return) as a daily growth factor.

    This is the constant factor that compounds the account's cash flows to its ending value. It is found by bisection,
    and `solved` is true only if it lies between 0.9 and 1.1.
    """
    inputs = _build_valuation_inputs(orders, quotes, datediff)
    age_days = (inputs.last_day - inputs.first_day).days - col("step")
    cash_flow = struct(
        age_days.alias("age"), (col("paid_out") - col("paid_in")).alias("net")
    )
    accounts = (
        checkpoint(inputs.trades)
        .withColumn("end_value", when(col("is_last"), col("held") * col("last_close")))
        .groupBy("account_id", "step")
        .agg(*_build_sum_aggs("paid_in", "paid_out", "end_value"))
        .groupBy("account_id")
        .agg(
            *_build_sum_aggs("paid_in", "paid_out", "end_value"),
            sort_array(collect_list(cash_flow)).alias("payments")
        )
        .withColumn("oldest", element_at("payments", -1)["age"])
        .withColumn("low_sign", _net_future_value_sign(lit(_LOWEST_GROWTH)))
        .withColumn(
            "solved", col("low_sign") * _net_future_value_sign(lit(_HIGHEST_GROWTH)) < 0
        )
    )
    widths = [
        (_HIGHEST_GROWTH - _LOWEST_GROWTH) / 2**i
        for i in range(1, _BISECTION_ITERATIONS + 1)
    ]
    root = aggregate(
        lit(widths),
        lit(_LOWEST_GROWTH),
        lambda low, width: when(
            _net_future_value_sign(low + width) == col("low_sign"), low + width
        ).otherwise(low),
        lambda low: low + widths[-1] / 2,
    )
    return accounts.select(
        "account_id",
        "paid_in",
        "paid_out",
        "end_value",
        "solved",
        when(col("solved"), root).alias("daily_growth"),
    )


def portfolio_value_at_risk(
    orders: DataFrame, quotes: DataFrame, tail_percent: float = 5
) -> DataFrame:
    """Compute value at risk and expected shortfall of each account's current positions by historical simulation.

    `value_at_risk` is the smallest loss among the worst `tail_percent` of days, and `expected_shortfall` is their mean
    loss. Both are null if there are no daily returns.
    """
    returns = checkpoint(compute_daily_returns(get_daily_closes(quotes)))
    calendar = TradingCalendar(returns)
    positions = checkpoint(compute_position_values(orders, quotes))
    holding_intervals = positions.withColumns(
        {
            "weight": col("market_value"),
            "first_step": lit(0),
            "last_step": lit(max(calendar.length - 1, 0)),
        }
    )
    simulated_pnl = sum_series_by_block(
        holding_intervals,
        collect_series_arrays(calendar.as_points(returns, "daily_return")),
    )

    tail_days = max(1, math.ceil(calendar.length * tail_percent / 100))
    pnl_in_range = F.slice("totals", 1, calendar.length - col("block_start"))
    largest_losses = F.slice(
        reverse(sort_array(flatten(collect_list("losses")))), 1, tail_days
    )
    # Two-stage top-N: an account's largest losses are among the largest of each tile, so only those are shuffled.
    tail_losses = (
        simulated_pnl.withColumn(
            "losses", transform(pnl_in_range, lambda pnl: 0.0 - _coalesce_zero(pnl))
        )
        .groupBy("tile", "account_id")
        .agg(largest_losses.alias("losses"))
        .groupBy("account_id")
        .agg(largest_losses.alias("tail"))
    )
    return (
        positions.groupBy("account_id")
        .agg(*_build_sum_aggs("market_value"))
        .join(tail_losses, "account_id", "left")
        .select(
            "account_id",
            "market_value",
            array_min("tail").alias("value_at_risk"),
            try_divide(array_sum(col("tail")), array_size("tail")).alias(
                "expected_shortfall"
            ),
        )
    )


@dataclass(frozen=True)
class _ValuationInputs:
    """Daily trades and closing prices, indexed by one `step` per calendar day of the quote history."""

    trades: DataFrame
    closes: DataFrame
    first_day: date
    last_day: date


def _build_valuation_inputs(
    orders: DataFrame,
    quotes: DataFrame,
    day_to_step: Callable[[Column, Column], Column],
    by_position: bool = False,
) -> _ValuationInputs:
    """Build daily trades and closing prices for the positions that can be valued on every day.

    A position qualifies if it has a closing price on or before the day it opens and never ends a day short.

    `day_to_step` maps a day and the first day of the quote history to an increasing index. With `by_position`, the
    window functions run after the join, so downstream windows partitioned by position need no extra shuffle.
    """
    first_day, last_day = (
        filter_valid_quotes(quotes)
        .agg(F.min("quote_date"), F.max("quote_date"))
        .first()
    )
    if first_day is None:
        first_day = last_day = date.max
    closes = checkpoint(
        get_daily_closes(quotes).withColumn(
            "step", day_to_step(col("quote_date"), lit(first_day))
        )
    )
    listings = closes.groupBy("instrument").agg(
        F.min("step").alias("listed_from"),
        max_by("closing_price", "step").alias("last_close"),
    )

    running_window = Window.partitionBy(*POSITION_KEYS).orderBy("step")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def filter_long_only(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(
                {
                    "held": F.sum("shares").over(running_window),
                    "is_last": lead("step").over(running_window).isNull(),
                }
            )
            .withColumns(
                {
                    "least_held": F.min("held").over(full_window),
                    "opened": F.min("step").over(full_window),
                }
            )
            .filter(col("least_held") >= 0)
        )

    trades = (
        priced_fills(orders)
        .filter(submission_day() <= lit(last_day))
        .groupBy(
            *POSITION_KEYS, day_to_step(submission_day(), lit(first_day)).alias("step")
        )
        .agg(
            F.sum(signed_filled_quantity()).alias("shares"),
            sum_where(is_buy(), traded_value() + col("commission")).alias("paid_in"),
            sum_where(is_sell(), traded_value() - col("commission")).alias("paid_out"),
        )
    )
    if by_position:
        enriched_trades = filter_long_only(join_instrument_attributes(trades, listings))
    else:
        enriched_trades = join_instrument_attributes(filter_long_only(trades), listings)
    valid_trades = enriched_trades.filter(col("listed_from") <= col("opened"))
    return _ValuationInputs(
        valid_trades.drop("least_held", "opened", "listed_from"),
        closes,
        first_day,
        last_day,
    )


def _month_aligned_step(day: Column, first_day: Column) -> Column:
    """Map `day` to a step, with one block per month from the month of `first_day`. Short months leave steps unused."""
    month_offset = (
        (year(day) - year(first_day)) * 12 + F.month(day) - F.month(first_day)
    )
    return month_offset * BLOCK_STEPS + dayofmonth(day) - 1


def _net_future_value_sign(growth: Column) -> Column:
    """Return the sign of the ending value plus all cash flows compounded to the last day.

    For growth above 1, values are instead discounted to the earliest cash flow to avoid overflow on long histories.
    """
    discount_days = when(growth > 1, col("oldest")).otherwise(0)
    return signum(
        aggregate(
            "payments",
            col("end_value") * F.pow(growth, -discount_days),
            lambda acc, cash_flow: acc
            + cash_flow["net"] * F.pow(growth, cash_flow["age"] - discount_days),
        )
    )


def _coalesce_zero(amount: Column) -> Column:
    return coalesce(amount, lit(0.0))


def _build_sum_aggs(*col_names: str) -> list[Column]:
    return [_coalesce_zero(F.sum(name)).alias(name) for name in col_names]
