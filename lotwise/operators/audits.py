"""Data quality checks on stored orders and quotes, for issues that would silently distort the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lag, lit, when

from lotwise.functions.money import is_finite, is_positive_finite, sum_where
from lotwise.functions.parsing import first_matching_condition
from lotwise.functions.times import to_market_time
from lotwise.operators.fills import (
    executed_orders,
    is_executed,
    priced_fills,
    traded_value,
)
from lotwise.operators.quotes import (
    instrument_date_window,
    deduplicate_quotes,
    filter_quotes_with_keys,
)
from lotwise.operators.sessions import TradingCalendar
from lotwise.schemas import BUY, ORDER, ORDER_STATUSES, POSITION_KEYS, QUOTE_KEYS, SELL
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff


def commission_audit(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF, tolerance: float = 0.01
) -> DataFrame:
    """Return the executed orders whose commission differs from the tariff by more than `tolerance`."""
    commission = col("commission")
    difference = col("difference")
    finding = (
        when(difference > 0, "overcharged")
        .when(commission == 0, "waived")
        .otherwise("undercharged")
    )
    return (
        executed_orders(orders)
        .filter(is_finite(col("price")) & is_finite(commission))
        .select(
            "row_id",
            *POSITION_KEYS,
            commission,
            tariff.commission(traded_value()).alias("expected_commission"),
        )
        .withColumn("difference", commission - col("expected_commission"))
        .filter(F.abs(difference) > tolerance)
        .withColumn("finding", finding)
    )


def order_quality_audit(orders: DataFrame) -> DataFrame:
    """Count, per account, the orders that the profit report omits, double-counts or values incorrectly.

    An order may be counted in several categories.
    """
    row_count = col("copies")
    filled_quantity = col("filled_quantity")
    has_known_values = col("order_side").isin(BUY, SELL) & col("status").isin(
        *ORDER_STATUSES
    )
    is_omitted = ~is_executed() & (filled_quantity > 0)
    is_unpriced = isnull("price") | ~is_positive_finite(col("price"))
    return (
        orders.groupBy("account_id", *ORDER)
        .agg(count("*").alias("copies"))
        .groupBy("account_id")
        .agg(
            F.sum(row_count).alias("orders"),
            sum_where(~has_known_values, row_count).alias("unknown_values"),
            sum_where(is_omitted, row_count).alias("omitted_fills"),
            sum_where(is_omitted, row_count * filled_quantity).alias("omitted_shares"),
            sum_where(is_executed() & is_unpriced, row_count).alias("unpriced_fills"),
            sum_where(
                (filled_quantity < 0) | (filled_quantity > col("quantity")), row_count
            ).alias("impossible_fills"),
            sum_where(isnull("instrument"), row_count).alias("no_instrument"),
            F.sum(row_count - 1).alias("repeated_rows"),
        )
    )


def quote_quality_audit(quotes: DataFrame) -> DataFrame:
    """Count duplicate, conflicting and missing days and invalid prices per instrument."""
    keyed_quotes = filter_quotes_with_keys(quotes)
    close = col("closing_price")

    def is_outside_range(price: Column) -> Column:
        return (price < col("min_price")) | (price > col("max_price"))

    has_range_error = (col("volume") > 0) & (
        is_outside_range(col("opening_price")) | is_outside_range(close)
    )
    daily_stats = keyed_quotes.groupBy(*QUOTE_KEYS).agg(
        count("*").alias("quote_rows"),
        (F.min(close) != F.max(close)).alias("conflicting"),
        count_if(~is_positive_finite(close)).alias("unusable_closes"),
        count_if(col("volume") == 0).alias("no_trade_rows"),
        count_if(has_range_error).alias("range_errors"),
    )
    return (
        TradingCalendar(keyed_quotes)
        .with_session_no(daily_stats)
        .withColumn(
            "gap",
            coalesce(
                col("session_no")
                - lag("session_no").over(instrument_date_window())
                - 1,
                lit(0),
            ),
        )
        .groupBy("instrument")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.sum("quote_rows").alias("quote_rows"),
            count_if(col("quote_rows") > 1).alias("repeated_days"),
            count_if("conflicting").alias("conflicting_days"),
            F.sum("gap").alias("missing_sessions"),
            F.max("gap").cast("bigint").alias("longest_gap"),
            *(
                F.sum(name).alias(name)
                for name in ("unusable_closes", "no_trade_rows", "range_errors")
            ),
        )
    )


def limit_price_check(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Validate each priced fill against its instrument's price range and volume on that trading day."""
    price = col("price")
    low = col("min_price")
    high = col("max_price")
    volume = col("volume")
    verdict_conditions = {
        "no_quote": isnull("closing_price"),
        "no_trades": volume <= 0,
        "bad_quote": low > high,
        "above_high": price > high,
        "below_low": price < low,
        "over_volume": col("filled_quantity") > volume,
        "inside": lit(True),
    }
    # Checkpoint to separate the join from the aggregation on the same keys, so that Spark can split skewed partitions.
    daily_quotes = checkpoint(
        deduplicate_quotes(quotes).select(
            *QUOTE_KEYS, low, high, volume, "closing_price"
        )
    )
    return (
        priced_fills(orders)
        .withColumn("quote_date", to_market_time(col("submission_time")).cast("date"))
        .join(daily_quotes, list(QUOTE_KEYS), "left")
        .select(
            "row_id",
            "instrument",
            col("quote_date").alias("trade_date"),
            first_matching_condition(verdict_conditions).alias("verdict"),
            (price / col("closing_price")).alias("price_to_close"),
        )
    )
