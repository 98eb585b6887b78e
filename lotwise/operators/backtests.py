"""Backtests of price movements and account trading activity around published price targets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from lotwise.functions.money import sum_where
from lotwise.operators.fills import fills, is_buy, is_sell, submission_day
from lotwise.operators.quotes import get_daily_closes, get_last_session_date
from lotwise.operators.targets import get_daily_targets, with_close_at_publication
from lotwise.relational.joins import interval_join
from lotwise.relational.ranking import mark_median, with_global_rank
from lotwise.schemas import POSITION_KEYS, TARGET_KEYS
from lotwise.storage.scratch import checkpoint

_FLOW_METRICS = ("bought", "sold", "accounts")


def with_target_outcomes(
    priced_targets: DataFrame, closes: DataFrame, horizon_days: int
) -> DataFrame:
    """Add `direction`, `hit_date` and `end_price` to daily targets that have a `start_price`."""
    upside = col("upside")
    close = col("closing_price")
    is_upward = upside >= col("start_price")
    is_hit = when(is_upward, close >= upside).otherwise(close <= upside)
    horizons = priced_targets.withColumns(
        {
            "first_day": date_add("created_at", 1),
            "last_day": date_add("created_at", horizon_days),
        }
    )
    return (
        interval_join(
            horizons,
            closes,
            "instrument",
            "first_day",
            "last_day",
            "quote_date",
            keep_unmatched=True,
        )
        .groupBy(*priced_targets.columns)
        .agg(
            when(is_upward, "up").otherwise("down").alias("direction"),
            F.min(when(is_hit, col("quote_date"))).alias("hit_date"),
            max_by(close, "quote_date").alias("end_price"),
        )
    )


def target_hit_backtest(
    targets: DataFrame, quotes: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Determine whether and when a close reached each daily target within the horizon, from above or below.

    A target is `matured` once the quote history covers its full horizon. Other targets are evaluated on the closes
    available so far.
    """
    closes = checkpoint(get_daily_closes(quotes))
    priced_targets = (
        with_close_at_publication(get_daily_targets(targets), closes)
        .filter(isnotnull("closing_price"))
        .select(*TARGET_KEYS, "upside", col("closing_price").alias("start_price"))
    )
    is_matured = date_add("created_at", horizon_days) <= get_last_session_date(closes)
    return with_target_outcomes(priced_targets, closes, horizon_days).withColumn(
        "matured", is_matured
    )


def analyst_scorecard(backtest: DataFrame) -> DataFrame:
    """Rank analysts by the hit rate of their matured targets and report their error against the end price."""
    optimism = col("upside") / col("end_price")
    target_metrics = checkpoint(
        backtest.filter(col("matured") & isnotnull("end_price")).select(
            *TARGET_KEYS,
            datediff("hit_date", "created_at").alias("days_to_hit"),
            F.abs(optimism - 1).alias("error"),
            optimism.alias("optimism"),
        )
    )
    for metric in ("error", "optimism"):
        target_metrics = mark_median(
            target_metrics,
            ["created_by"],
            metric,
            ["instrument", "created_at"],
            f"middle_{metric}",
        )
    scores = target_metrics.groupBy("created_by").agg(
        count("*").alias("targets"),
        count_distinct("instrument").alias("instruments"),
        count("days_to_hit").alias("hits"),
        (count("days_to_hit") / count("*")).alias("hit_rate"),
        avg("days_to_hit").alias("mean_days_to_hit"),
        avg("middle_error").alias("median_error"),
        avg("middle_optimism").alias("median_optimism"),
    )
    return with_global_rank(checkpoint(scores), "hit_rate", ["created_by"])


def order_flow_around_targets(
    targets: DataFrame, orders: DataFrame, days: int = 7
) -> DataFrame:
    """Aggregate shares bought, shares sold and distinct trading accounts before and after each daily target.

    Each period is `days` long. The publication date is the first day of the "after" period.
    """
    periods = array(
        struct(
            lit("before").alias("period"),
            date_sub("created_at", days).alias("first_day"),
        ),
        struct(lit("after").alias("period"), col("created_at").alias("first_day")),
    )
    agg_exprs = (
        sum_where(col("period") == period, col(metric)).alias(f"{metric}_{period}")
        for period in ("before", "after")
        for metric in _FLOW_METRICS
    )
    return (
        get_daily_targets(targets)
        .select(*TARGET_KEYS, inline(periods))
        .join(
            _aggregate_flow_per_period(orders, days),
            ["instrument", "first_day"],
            "left",
        )
        .groupBy(*TARGET_KEYS)
        .agg(*agg_exprs)
    )


def _aggregate_flow_per_period(orders: DataFrame, days: int) -> DataFrame:
    """Aggregate order flow per instrument over every non-empty sliding period of `days`, keyed by `first_day`.

    An account is counted only on its first active day in a period, i.e. when its previous trade predates the period.
    This turns the distinct count into a sum, so only daily totals need to be exploded into their periods.
    """
    days_since_prev_trade = datediff(
        "day", lag("day").over(Window.partitionBy(*POSITION_KEYS).orderBy("day"))
    )
    return (
        fills(orders)
        .groupBy(*POSITION_KEYS, submission_day().alias("day"))
        .agg(
            sum_where(is_buy(), col("filled_quantity")).alias("bought"),
            sum_where(is_sell(), col("filled_quantity")).alias("sold"),
        )
        .withColumn("pause", least(days_since_prev_trade, lit(days)))
        .groupBy("instrument", "day", "pause")
        .agg(
            F.sum("bought").alias("bought"),
            F.sum("sold").alias("sold"),
            count("*").alias("accounts"),
        )
        .withColumn("days_in", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("instrument", date_sub("day", col("days_in")).alias("first_day"))
        .agg(
            F.sum("bought").alias("bought"),
            F.sum("sold").alias("sold"),
            sum_where(col("pause") > col("days_in"), col("accounts")).alias("accounts"),
        )
    )
