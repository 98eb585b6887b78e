"""Current account holdings, valued at the latest closes. No rounding or currency conversion is applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, try_divide

from lotwise.functions.money import sum_where
from lotwise.operators.fills import (
    fills,
    is_buy,
    aggregate_open_positions,
    priced_fills,
    traded_value,
)
from lotwise.operators.quotes import latest_closes
from lotwise.operators.targets import compute_median_targets
from lotwise.relational.joins import salted_join
from lotwise.relational.ranking import get_top_n_per_key
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff


def join_instrument_attributes(
    positions: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join positions to a table with one row per instrument, salting to avoid skew from widely held instruments."""
    return salted_join(positions, attributes, ["instrument"], ["account_id"], how)


def with_market_value(
    positions: DataFrame, quotes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the latest close, its date and `market_value`. Use `how="left"` to keep positions without a close."""
    return join_instrument_attributes(positions, latest_closes(quotes), how).withColumn(
        "market_value", col("held_quantity") * col("closing_price")
    )


def compute_position_values(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the account, instrument and `market_value` of every open position that has a close."""
    return with_market_value(aggregate_open_positions(fills(orders)), quotes).select(
        *POSITION_KEYS, "market_value"
    )


def open_position_valuation(
    orders: DataFrame, quotes: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return each open position with its average cost, market value and gain if sold, net of commission and tax."""
    average_cost = try_divide(
        sum_where(is_buy(), traded_value() + col("commission")),
        sum_where(is_buy(), col("filled_quantity")),
    )
    value = col("market_value")
    gain = value - col("held_quantity") * col("average_cost")
    positions = aggregate_open_positions(
        priced_fills(orders), average_cost.alias("average_cost")
    )
    return with_market_value(positions, quotes, "left").select(
        *positions.columns,
        "quote_date",
        "closing_price",
        value,
        gain.alias("unrealised_gain"),
        tariff.after_tax(gain - tariff.commission(value)).alias("net_if_sold"),
    )


def portfolio_concentration(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each account's top-1 and top-5 position weights and its effective number of positions."""
    value = col("market_value")
    positions = checkpoint(compute_position_values(orders, quotes))
    totals = positions.groupBy("account_id").agg(
        count("*").alias("positions"),
        F.sum(value).alias("market_value"),
        F.sum(value * value).alias("squares"),
    )
    top_positions = (
        get_top_n_per_key(positions, ["account_id"], [value.desc(), "instrument"], 5)
        .groupBy("account_id")
        .agg(
            min_by("instrument", "place").alias("top_instrument"),
            F.max(value).alias("top_value"),
            F.sum(value).alias("top5_value"),
        )
    )
    return totals.join(top_positions, "account_id").select(
        "account_id",
        "positions",
        value,
        "top_instrument",
        (col("top_value") / value).alias("top_weight"),
        (col("top5_value") / value).alias("top5_weight"),
        try_divide(value * value, col("squares")).alias("effective_positions"),
    )


def holdings_upside(
    orders: DataFrame,
    quotes: DataFrame,
    targets: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute each open position's net gain from selling at the consensus target instead of the latest close."""

    def net_proceeds(value: Column) -> Column:
        return value - tariff.commission(value)

    target_value = col("held_quantity") * col("consensus")
    positions = with_market_value(
        aggregate_open_positions(fills(orders)), quotes, "left"
    )
    return join_instrument_attributes(
        positions, compute_median_targets(targets), "left"
    ).select(
        *POSITION_KEYS,
        "held_quantity",
        coalesce("authors", lit(0)).alias("authors"),
        "consensus",
        "market_value",
        target_value.alias("target_value"),
        tariff.after_tax(
            net_proceeds(target_value) - net_proceeds(col("market_value"))
        ).alias("gain_from_waiting"),
    )
