"""Filter orders to fills and aggregate them into positions. Strings are matched exactly and duplicates are kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from lotwise.functions.money import is_positive_finite
from lotwise.schemas import BUY, EXECUTED_STATUSES, POSITION_KEYS, SELL


def is_executed() -> Column:
    """Return whether the order was fully or partially filled."""
    return col("status").isin(*EXECUTED_STATUSES)


def is_buy() -> Column:
    """Return whether the order is a buy."""
    return col("order_side") == BUY


def is_sell() -> Column:
    """Return whether the order is a sell."""
    return col("order_side") == SELL


def traded_value() -> Column:
    """Return the filled quantity times the limit price, which is the only price the broker reports."""
    return col("price") * col("filled_quantity")


def signed_filled_quantity() -> Column:
    """Return the filled quantity, negated for sells."""
    return when(is_buy(), col("filled_quantity")).otherwise(-col("filled_quantity"))


def submission_day() -> Column:
    """Return the UTC date on which the order was submitted."""
    return col("submission_time").cast("date")


def executed_orders(orders: DataFrame) -> DataFrame:
    """Return the orders included in the profit report. Fills on closed or cancelled orders are excluded."""
    return orders.filter(is_executed())


def fills(orders: DataFrame) -> DataFrame:
    """Return executed buys and sells with a non-null instrument and a positive filled quantity."""
    return executed_orders(orders).filter(
        col("order_side").isin(BUY, SELL)
        & isnotnull("instrument")
        & (col("filled_quantity") > 0)
    )


def priced_fills(orders: DataFrame) -> DataFrame:
    """Return fills with a positive, finite price."""
    return fills(orders).filter(is_positive_finite(col("price")))


def aggregate_open_positions(trades: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate fills per account and instrument into `held_quantity` and `agg_exprs`, keeping positive holdings."""
    held_quantity = F.sum(signed_filled_quantity()).alias("held_quantity")
    return (
        trades.groupBy(*POSITION_KEYS)
        .agg(held_quantity, *agg_exprs)
        .filter(col("held_quantity") > 0)
    )
