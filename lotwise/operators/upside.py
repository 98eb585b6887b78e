"""Projected profit of analyst price targets: buy at the close and sell at the target, net of commission and tax."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotwise.functions.money import ieee_divide, round_cents, round_whole
from lotwise.relational.ranking import sort_with_tiebreaker
from lotwise.schemas import TARGET_KEYS
from lotwise.tariff import STANDARD_TARIFF, Tariff

DEFAULT_INVESTMENT = 1000.0

REPORT_COLUMNS = (
    "instrument",
    "net_profit",
    "pct_change",
    "upside",
    "actual_price",
    "quantity",
    "created_by",
    "created_at",
)


def filter_latest_day(quotes: DataFrame) -> DataFrame:
    """Return all rows for the latest quote date, including duplicates and zero closing prices."""
    return quotes.filter(
        col("quote_date") == quotes.select(F.max("quote_date")).scalar()
    )


def join_targets_to_quotes(
    targets: DataFrame, quotes: DataFrame, *quote_columns: str
) -> DataFrame:
    """Left join targets to quotes on instrument, adding `actual_price` and `quote_columns`.

    The date is not part of the join key, so pass a single day's quotes. Unmatched targets are kept, and duplicate
    quotes produce duplicate rows. Neither side is pre-aggregated, so Spark can broadcast the quotes or split a
    skewed partition.
    """
    prices = quotes.select(
        "instrument", col("closing_price").alias("actual_price"), *quote_columns
    )
    return targets.join(prices, "instrument", "left")


def with_projected_profit(
    priced_targets: DataFrame,
    investment: float | Column = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Add the cost, commission, tax and profit columns for buying at `actual_price` and selling at `upside`.

    The quantity is rounded to the nearest share, so it may be 0 or cost more than `investment`. A quantity of 0 still
    incurs two minimum commissions. `net_profit` is rounded to whole units. A zero price yields NaN and a null price
    yields null.
    """
    quantity = col("quantity")
    cost = col("cost_basis")
    proceeds = col("net_proceeds")
    purchase_value = col("purchase_value")
    sale_value = col("sale_value")
    return (
        priced_targets.withColumn(
            "quantity", round_whole(ieee_divide(lit(investment), col("actual_price")))
        )
        .withColumns(
            {
                "purchase_value": round_cents(quantity * col("actual_price")),
                "sale_value": round_cents(quantity * col("upside")),
            }
        )
        .withColumns(
            {
                "buy_commission": round_cents(tariff.commission(purchase_value)),
                "sell_commission": round_cents(tariff.commission(sale_value)),
            }
        )
        .withColumns(
            {
                "cost_basis": round_cents(purchase_value + col("buy_commission")),
                "net_proceeds": round_cents(sale_value - col("sell_commission")),
            }
        )
        .withColumn("tax_base", round_cents(proceeds - cost))
        .withColumn("tax_amount", round_cents(tariff.tax(col("tax_base"))))
        .withColumns(
            {
                "net_profit": round_whole(proceeds - cost - col("tax_amount")),
                "pct_change": round_cents(ieee_divide(col("tax_base"), cost) * 100),
            }
        )
    )


def value_targets(
    targets: DataFrame,
    quotes: DataFrame,
    investment: float = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute each target's projected profit from the latest day's quotes, keeping all intermediate columns."""
    return with_projected_profit(
        join_targets_to_quotes(targets, filter_latest_day(quotes)), investment, tariff
    )


def upside_report(
    targets: DataFrame,
    quotes: DataFrame,
    investment: float = DEFAULT_INVESTMENT,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the report columns of `value_targets`, with the rows unsorted."""
    return value_targets(targets, quotes, investment, tariff).select(*REPORT_COLUMNS)


def in_report_order(report: DataFrame) -> DataFrame:
    """Sort by instrument, author and date, nulls first."""
    return sort_with_tiebreaker(report, TARGET_KEYS)
