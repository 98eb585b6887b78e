"""Time series and statistics derived from the quote history.

Every window here runs over one row per instrument and day, so its partition size is bounded by the calendar regardless
of skew in the raw quotes. Values are not rounded.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    first,
    lag,
    lead,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from lotwise.functions.times import month_start
from lotwise.operators.quotes import (
    instrument_date_window,
    get_daily_closes,
    deduplicate_quotes,
    filter_valid_quotes,
    with_daily_return,
)
from lotwise.operators.sessions import TradingCalendar
from lotwise.relational.ordered import OrderedGroups
from lotwise.schemas import QUOTE_KEYS
from lotwise.storage.scratch import checkpoint

SESSIONS_PER_YEAR = 252


def fill_quote_gaps(quotes: DataFrame) -> DataFrame:
    """Forward-fill each instrument's close over every session since its first close, and report its staleness."""
    calendar = TradingCalendar(filter_valid_quotes(quotes))
    next_close_session = lead("session_no", 1, calendar.length).over(
        instrument_date_window()
    )
    forward_filled = (
        calendar.with_session_no(get_daily_closes(quotes))
        .withColumn("last_session_no", next_close_session - 1)
        .select(
            "instrument",
            "closing_price",
            col("quote_date").alias("source_date"),
            posexplode(sequence("session_no", "last_session_no")).alias(
                "stale_sessions", "session_no"
            ),
        )
    )
    return calendar.with_session_date(forward_filled).select(
        "instrument",
        "session_date",
        "closing_price",
        "source_date",
        col("stale_sessions").cast("bigint"),
    )


def compute_rolling_returns(quotes: DataFrame, span: int = 20) -> DataFrame:
    """Compute daily returns, simple and exponential moving averages, and annualised volatility over `span` closes."""
    close = col("closing_price")
    close_no = col("close_no")
    rolling_window = instrument_date_window().rowsBetween(1 - span, 0)
    sma_col, ema_col, volatility_col = (
        f"{name}_{span}" for name in ("average", "smoothed", "volatility")
    )
    rolling_stddev = stddev_samp("daily_return").over(rolling_window)
    rolling_stats = (
        with_daily_return(get_daily_closes(quotes))
        .withColumn("close_no", row_number().over(instrument_date_window()))
        .withColumn(sma_col, when(close_no >= span, avg(close).over(rolling_window)))
        .withColumn(
            volatility_col,
            when(close_no > span, rolling_stddev * math.sqrt(SESSIONS_PER_YEAR)),
        )
    )
    alpha = when(close_no == 1, 1.0).otherwise(2 / (span + 1))
    return (
        OrderedGroups.bounded(rolling_stats, ["instrument"], ["quote_date"])
        .with_recurrence(ema_col, factor=1 - alpha, term=alpha * close)
        .rows()
        .select(*QUOTE_KEYS, close, "daily_return", sma_col, ema_col, volatility_col)
    )


def compute_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into monthly OHLCV bars. Days without trades have zero prices and are excluded."""
    return (
        deduplicate_quotes(quotes)
        .filter(col("volume") > 0)
        .groupBy("instrument", month_start(col("quote_date")).alias("month"))
        .agg(
            count("*").alias("traded_days"),
            min_by("opening_price", "quote_date").alias("opening_price"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
            max_by("closing_price", "quote_date").alias("closing_price"),
            F.sum("volume").alias("volume"),
            F.sum("transaction_number").alias("transaction_number"),
            (F.sum(col("closing_price") * col("volume")) / F.sum("volume")).alias(
                "weighted_close"
            ),
        )
    )


def compute_max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown and its recovery date. Ties resolve to the earliest trough."""
    close = col("closing_price")
    quote_date = col("quote_date")
    peak = col("peak")
    trough = col("trough")
    expanding_window = instrument_date_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = instrument_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_recovered = (
        (trough.ratio < 1) & (quote_date > trough.quote_date) & (close >= trough.peak)
    )
    return (
        get_daily_closes(quotes)
        .withColumn("peak", F.max(close).over(expanding_window))
        .withColumn(
            "trough",
            F.min(struct((close / peak).alias("ratio"), quote_date, close, peak)).over(
                full_window
            ),
        )
        .groupBy("instrument")
        .agg(
            F.min(when(close == trough.peak, quote_date)).alias("peak_date"),
            first(trough.peak).alias("peak_price"),
            first(trough.quote_date).alias("trough_date"),
            first(trough.closing_price).alias("trough_price"),
            (1 - first(trough.ratio)).alias("drawdown"),
            F.min(when(is_recovered, quote_date)).alias("recovery_date"),
        )
    )


def compute_session_returns(quotes: DataFrame) -> DataFrame:
    """Compute close-to-close returns between consecutive sessions, excluding returns that span a gap."""
    session_closes = TradingCalendar(filter_valid_quotes(quotes)).with_session_no(
        get_daily_closes(quotes)
    )
    return (
        with_daily_return(session_closes)
        .withColumn(
            "sessions_apart",
            col("session_no") - lag("session_no").over(instrument_date_window()),
        )
        .filter(col("sessions_apart") == 1)
        .select(*QUOTE_KEYS, "daily_return")
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the equal-weighted mean of each day's returns, by broadcasting one row per day."""
    returns = checkpoint(returns)
    market_returns = returns.groupBy("quote_date").agg(
        avg("daily_return").alias("market_return")
    )
    return returns.join(broadcast(market_returns), "quote_date")


def compute_instrument_beta(quotes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each instrument's beta and correlation against the market return, or null where undefined."""

    def variance_or_null(col_name: str) -> Column:
        return when(F.min(col_name) < F.max(col_name), var_pop(col_name))

    covariance = covar_pop("daily_return", "market_return")
    return (
        with_market_return(compute_session_returns(quotes))
        .groupBy("instrument")
        .agg(
            count("*").alias("observations"),
            try_divide(covariance, variance_or_null("market_return")).alias("beta"),
            try_divide(
                covariance,
                sqrt(
                    variance_or_null("daily_return") * variance_or_null("market_return")
                ),
            ).alias("correlation"),
        )
        .filter(col("observations") >= min_returns)
    )
