"""Analyst price targets: version history, consensus, and projected profit at different prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    nanvl,
    struct,
    when,
)

from lotwise.functions.money import is_positive_finite
from lotwise.operators.quotes import (
    get_daily_closes,
    get_last_session_date,
    get_last_session_closes,
    latest_closes,
)
from lotwise.operators.upside import DEFAULT_INVESTMENT, with_projected_profit
from lotwise.relational.joins import as_of_join, interval_join, salted_join
from lotwise.relational.ranking import mark_median, get_top_n_per_key
from lotwise.schemas import QUOTE_KEYS, TARGET_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff

COVERAGE_KEYS = ("instrument", "created_by")
VALUATION_COLUMNS = ("actual_price", "quantity", "net_profit", "pct_change")
SWEEP_INVESTMENT_AMOUNTS = (100, 500, 1000, 5000, 20000, 100000)


def get_daily_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets to the highest valid price per instrument, author and day."""
    return (
        _filter_valid_targets(targets)
        .groupBy(*TARGET_KEYS)
        .agg(F.max("upside").alias("upside"))
    )


def current_targets(targets: DataFrame) -> DataFrame:
    """Return each author's latest daily target per instrument, even if stale."""
    latest_target = F.max(struct("created_at", "upside")).alias("newest")
    return (
        _filter_valid_targets(targets)
        .groupBy(*COVERAGE_KEYS)
        .agg(latest_target)
        .select(*COVERAGE_KEYS, "newest.*")
    )


def with_actual_price(
    latest_targets: DataFrame, closes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `actual_price` and `quote_date` to current targets from `closes`, which must have one row per instrument."""
    return salted_join(
        latest_targets,
        _rename_close_to_actual_price(closes),
        ["instrument"],
        ["created_by"],
        how,
    )


def with_close_at_publication(daily_targets: DataFrame, closes: DataFrame) -> DataFrame:
    """As-of join each target to the latest row of `closes` on or before its publication date."""
    return as_of_join(
        daily_targets, closes, "instrument", col("created_at"), "quote_date"
    )


def target_history(targets: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) target history per instrument and author.

    Repeating the previous value increments `confirmations` instead of creating a new version.
    """
    upside = col("upside")
    previous_upside = col("previous_upside")
    revision = (
        when(upside > previous_upside, "raised")
        .when(upside < previous_upside, "cut")
        .otherwise("initiated")
    )
    version_window = Window.partitionBy(*COVERAGE_KEYS).orderBy("version")
    return (
        get_daily_targets(targets)
        .withColumn(
            "changed", ~upside.eqNullSafe(lag(upside).over(_publication_window()))
        )
        .withColumn(
            "version", count_if("changed").over(_publication_window()).cast("int")
        )
        .groupBy(*COVERAGE_KEYS, "version", upside)
        .agg(
            F.min("created_at").alias("valid_from"),
            (count("*") - 1).alias("confirmations"),
        )
        .select(
            *COVERAGE_KEYS,
            "version",
            upside,
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            "confirmations",
            lag(upside).over(version_window).alias("previous_upside"),
        )
        .withColumn("revision", revision)
    )


def compute_median_targets(targets: DataFrame) -> DataFrame:
    """Return the number of `authors` and the exact median of their current targets (`consensus`) per instrument."""
    return (
        _mark_median_targets(current_targets(targets))
        .groupBy("instrument")
        .agg(count("*").alias("authors"), avg("middle").alias("consensus"))
    )


def consensus_targets(targets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return summary statistics of the current targets (one per author) and the latest close for each instrument."""
    return (
        with_actual_price(
            _mark_median_targets(current_targets(targets)),
            latest_closes(quotes),
            "left",
        )
        .groupBy("instrument")
        .agg(
            count("*").alias("authors"),
            F.min("upside").alias("low_target"),
            F.max("upside").alias("high_target"),
            avg("upside").alias("mean_target"),
            avg("middle").alias("median_target"),
            F.max("created_at").alias("newest_target"),
            F.max("actual_price").alias("actual_price"),
            (avg("middle") / F.max("actual_price")).alias("median_to_price"),
            F.sum((col("upside") > col("actual_price")).cast("int")).alias(
                "above_price"
            ),
        )
    )


def upside_at_publication(
    targets: DataFrame,
    quotes: DataFrame,
    investment: float = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Value each daily target at the latest close as of its publication date. Valuations are null if no close exists."""
    priced_targets = with_close_at_publication(
        get_daily_targets(targets),
        _rename_close_to_actual_price(get_daily_closes(quotes)),
    )
    valuations = with_projected_profit(priced_targets, investment, tariff)
    return valuations.select(*TARGET_KEYS, "upside", "quote_date", *VALUATION_COLUMNS)


def upside_history(
    targets: DataFrame,
    quotes: DataFrame,
    investment: float = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate the projected profit of the targets active at each daily close.

    A target is active until its author publishes the next one for that instrument.
    """
    target_intervals = (
        get_daily_targets(targets)
        .select(
            "instrument",
            "upside",
            "created_at",
            lead("created_at").over(_publication_window()).alias("replaced_at"),
        )
        .withColumn(
            "last_day", least(date_sub("replaced_at", 1), get_last_session_date(quotes))
        )
    )
    closes = _rename_close_to_actual_price(get_daily_closes(quotes))
    priced_targets = interval_join(
        target_intervals, closes, "instrument", "created_at", "last_day", "quote_date"
    )
    return (
        with_projected_profit(priced_targets, investment, tariff)
        .groupBy(*QUOTE_KEYS, "actual_price")
        .agg(
            count("*").alias("targets"),
            count_if(col("net_profit") > 0).alias("profitable_targets"),
            F.max("net_profit").alias("best_net_profit"),
            F.min("net_profit").alias("worst_net_profit"),
            avg("net_profit").alias("mean_net_profit"),
        )
    )


def simulate_paper_trading(
    targets: DataFrame,
    quotes: DataFrame,
    investment: float = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Backtest each author's targets and return the trades with their projected and actual profit.

    A target takes effect the day after publication. A close with a positive projected profit is a buy signal, and a
    close at or above the target is a sell signal. The two are mutually exclusive, so a position is open exactly when
    the latest signal was a buy, and trades occur where the signal changes. Open positions are valued at the latest close.
    """
    closes = checkpoint(_rename_close_to_actual_price(get_daily_closes(quotes)))
    last_day = least(
        lead("created_at").over(_publication_window()), get_last_session_date(quotes)
    )
    target_intervals = get_daily_targets(targets).withColumns(
        {"first_day": date_add("created_at", 1), "last_day": last_day}
    )
    priced_targets = interval_join(
        target_intervals, closes, "instrument", "first_day", "last_day", "quote_date"
    )
    date_window = Window.partitionBy(*COVERAGE_KEYS).orderBy("quote_date")
    is_buy_signal = col("buys")
    entries = (
        with_projected_profit(priced_targets, investment, tariff)
        .withColumn("buys", nanvl("net_profit", lit(0.0)) > 0)
        .filter(is_buy_signal | (col("actual_price") >= col("upside")))
        .withColumn(
            "turns", is_buy_signal != lag(is_buy_signal, 1, False).over(date_window)
        )
        .filter(col("turns"))
        .withColumn(
            "sale", lead(struct("quote_date", "actual_price")).over(date_window)
        )
        .filter(is_buy_signal)
        .select(
            *COVERAGE_KEYS,
            "quote_date",
            "actual_price",
            struct("upside", "net_profit").alias("promise"),
            "sale",
        )
    )
    latest_prices = closes.groupBy("instrument").agg(
        max_by("actual_price", "quote_date").alias("latest_price")
    )
    exits = salted_join(entries, latest_prices, ["instrument"], ["created_by"])
    exits = exits.withColumn("upside", coalesce("sale.actual_price", "latest_price"))
    return with_projected_profit(exits, investment, tariff).select(
        *COVERAGE_KEYS,
        col("quote_date").alias("entry_date"),
        col("actual_price").alias("entry_price"),
        "promise.upside",
        "quantity",
        col("promise.net_profit").alias("projected_profit"),
        col("sale.quote_date").alias("exit_date"),
        col("upside").alias("exit_price"),
        "net_profit",
    )


def rank_targets_by_profit(
    targets: DataFrame,
    quotes: DataFrame,
    top_n: int = 5,
    investment: float = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return each author's `top_n` most profitable current targets, among instruments with a close on the last session."""
    priced_targets = with_actual_price(
        current_targets(targets), get_last_session_closes(quotes)
    )
    profitable = with_projected_profit(priced_targets, investment, tariff).filter(
        col("net_profit") > 0
    )
    ranked = get_top_n_per_key(
        profitable,
        ["created_by"],
        [desc("net_profit"), desc("pct_change"), "instrument"],
        top_n,
    )
    return ranked.select(
        "created_by", "place", "instrument", "created_at", "upside", *VALUATION_COLUMNS
    )


def sweep_investment_amounts(
    targets: DataFrame,
    quotes: DataFrame,
    investments: Sequence[int] = SWEEP_INVESTMENT_AMOUNTS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Value each current target at its latest close, once per investment amount."""
    investment = col("investment")
    scenarios = with_actual_price(
        current_targets(targets), latest_closes(quotes)
    ).withColumn("investment", explode(lit(list(investments)).cast("array<bigint>")))
    return with_projected_profit(scenarios, investment, tariff).select(
        *COVERAGE_KEYS,
        investment,
        "upside",
        "actual_price",
        "quantity",
        "cost_basis",
        "net_profit",
        "pct_change",
        (col("cost_basis") > investment).alias("over_budget"),
    )


def _filter_valid_targets(targets: DataFrame) -> DataFrame:
    has_keys = (
        isnotnull("instrument") & isnotnull("created_by") & isnotnull("created_at")
    )
    return targets.filter(has_keys & is_positive_finite(col("upside")))


def _publication_window() -> WindowSpec:
    """Return a window partitioned by instrument and author and ordered by publication date.

    Each partition has at most one daily target per day, so its size is bounded by the number of calendar days.
    """
    return Window.partitionBy(*COVERAGE_KEYS).orderBy("created_at")


def _rename_close_to_actual_price(closes: DataFrame) -> DataFrame:
    return closes.withColumnRenamed("closing_price", "actual_price")


def _mark_median_targets(latest_targets: DataFrame) -> DataFrame:
    return mark_median(
        latest_targets, ["instrument"], "upside", ["created_by"], "middle"
    )
