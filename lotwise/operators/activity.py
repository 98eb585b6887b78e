"""Trading activity summaries. All use partial (map-side) aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from lotwise.functions.money import sum_where
from lotwise.functions.times import month_start, format_month
from lotwise.operators.fills import fills, is_buy, is_sell, priced_fills, traded_value

# Maps each order status to the name of its count column.
_STATUS_COLUMNS = {
    "Pending": "pending",
    "PartiallyFilled": "partially_filled",
    "Filled": "filled",
    "Closed": "closed",
    "Cancelled": "cancelled",
    "Rejected": "rejected",
    "Expired": "expired",
}

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def turnover_rollup(orders: DataFrame) -> DataFrame:
    """Roll up traded value, commission and distinct accounts by month, exchange and currency, never across currencies.

    Fills are pre-aggregated per account and month before being expanded into the three grouping sets.
    """
    keys = ["currency", "exchange", "month"]
    amount_columns = ("buy_value", "sell_value", "commission")
    subtotal_level = when(grouping("exchange") == 1, "currency").when(
        grouping("month") == 1, "exchange"
    )
    return (
        priced_fills(orders)
        .withColumn("month", month_start(col("submission_time")))
        .groupBy(*keys, "account_id")
        .agg(
            count("*").alias("fills"),
            sum_where(is_buy(), traded_value()).alias("buy_value"),
            sum_where(is_sell(), traded_value()).alias("sell_value"),
            F.sum("commission").alias("commission"),
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            subtotal_level.otherwise("month").alias("level"),
            count_distinct("account_id").alias("accounts"),
            *(F.sum(name).alias(name) for name in ("fills", *amount_columns)),
        )
        .select("level", *keys, "fills", "accounts", *amount_columns)
    )


def order_fill_rates(orders: DataFrame) -> DataFrame:
    """Compute order counts by status and the fraction of ordered shares filled, per instrument, order type and side."""
    status = col("status")
    return (
        orders.groupBy("instrument", "order_type", "order_side")
        .agg(
            count("*").alias("orders"),
            *(
                count_if(status == name).alias(column)
                for name, column in _STATUS_COLUMNS.items()
            ),
            (count("*") - count_if(status.isin(*_STATUS_COLUMNS))).alias(
                "other_status"
            ),
            F.sum("quantity").alias("ordered_shares"),
            F.sum("filled_quantity").alias("filled_shares"),
        )
        .withColumn("fill_rate", try_divide("filled_shares", "ordered_shares"))
    )


def trader_sketches(orders: DataFrame) -> DataFrame:
    """Compute the fill count and a mergeable HyperLogLog sketch of account IDs per instrument and `month`."""
    return (
        fills(orders)
        .groupBy("instrument", month_start(col("submission_time")).alias("month"))
        .agg(
            count("*").alias("fills"),
            hll_sketch_agg("account_id", _HLL_PRECISION_BITS).alias("sketch"),
        )
    )


def estimate_traders_across_months(sketches: DataFrame) -> DataFrame:
    """Merge the given monthly sketches into total fills and estimated distinct accounts per instrument."""
    return sketches.groupBy("instrument").agg(
        F.sum("fills").alias("fills"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts"),
    )


def estimate_traders_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per instrument and `period`: each month (yyyy-MM) and the full history ('all')."""
    monthly = sketches.select(
        "instrument",
        format_month(col("month")).alias("period"),
        "fills",
        hll_sketch_estimate("sketch").alias("accounts"),
    )
    return monthly.unionByName(
        estimate_traders_across_months(sketches).withColumn("period", lit("all"))
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of priced fill values per instrument."""
    approx_quantiles = percentile_approx(
        traded_value(), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        priced_fills(orders)
        .groupBy("instrument")
        .agg(
            count("*").alias("fills"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
            F.max(traded_value()).alias("largest"),
        )
    )


def find_heavy_hitter_instruments(
    orders: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the instruments that account for at least `min_percent` of a month's orders.

    The counts are exact: they are partially aggregated before the shuffle, so a sketch would save little. The
    totals, one row per month, are broadcast.
    """
    instrument_counts = (
        orders.filter(isnotnull("instrument"))
        .groupBy(month_start(col("submission_time")).alias("month"), "instrument")
        .agg(count("*").alias("estimated_orders"))
    )
    monthly_totals = instrument_counts.groupBy("month").agg(
        F.sum("estimated_orders").alias("month_orders")
    )
    return instrument_counts.join(broadcast(monthly_totals), "month").filter(
        col("estimated_orders") * 100 >= col("month_orders") * min_percent
    )
