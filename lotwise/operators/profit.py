"""Realised profit using the average cost method, per instrument and per portfolio.

The ledger is a single aggregation of executed orders followed by row-level arithmetic. `by` lists the grouping
columns that identify a portfolio; if it is empty, all orders form one portfolio. Note these report rules:

* The average cost includes all buys regardless of timing, and is rounded to cents before it is used.
* `net_profit` subtracts the cost of all buys, while tax and `pct_change` cover only the shares sold. A profitable
  partial sale can therefore show a loss; `compute_sold_shares_profit` allocates the cost proportionally instead.
* Tax is negative on a loss.
* Shares sold without any buy have no average cost. Their metrics are NaN, which propagates to the portfolio totals.
* Currencies are not converted. Include `currency` in `by` to aggregate them separately.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from lotwise.functions.money import (
    exact_sum,
    ieee_divide,
    is_finite,
    round_cents,
    sum_where,
)
from lotwise.functions.times import whole_days_between
from lotwise.operators.fills import (
    executed_orders,
    is_buy,
    is_executed,
    is_sell,
    priced_fills,
    traded_value,
)
from lotwise.relational.ranking import get_top_n_per_key
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff

ACCOUNT_KEYS = ("account_id",)

# The report's input columns from orders, and the metric columns that follow `instrument` in its output.
REPORT_INPUT_COLUMNS = (
    "instrument",
    "order_side",
    "filled_quantity",
    "price",
    "commission",
    "status",
    "submission_time",
)
REPORT_METRICS = (
    "net_profit",
    "pct_change",
    "total_commission",
    "tax_amount",
    "buy_quantity",
    "sell_quantity",
    "days_to_settle",
)

# Three interpretations of the tariff's "0.039" commission rate.
COMMISSION_SCENARIOS = {"standard": 0.039, "tenth": 0.0039, "hundredth": 0.00039}


def aggregate_by_side(
    orders: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate executed orders per portfolio and instrument.

    Returns the trading period, the quantity, commission and value of each side, and any `extra_aggs`. All are partially
    aggregated before the shuffle, so a hot key produces one row per task. Also supports streaming DataFrames.
    """
    return (
        executed_orders(orders)
        .groupBy(*by, "instrument")
        .agg(*_build_side_aggs(), *extra_aggs)
    )


def with_profit(totals: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add cost, proceeds, tax and profit columns to the output of `aggregate_by_side`."""
    cost = col("cost_basis")
    proceeds = col("net_proceeds")
    sell_qty = col("sell_quantity")
    return (
        totals.withColumns(
            {
                "days_to_settle": whole_days_between(
                    col("trade_period_start"), col("trade_period_end")
                ),
                "total_commission": round_cents(
                    col("buy_commission") + col("sell_commission")
                ),
                "cost_basis": col("purchase_value") + col("buy_commission"),
                "net_proceeds": col("sale_value") - col("sell_commission"),
            }
        )
        .withColumn(
            "average_cost_basis", round_cents(ieee_divide(cost, col("buy_quantity")))
        )
        .withColumn(
            "tax_base", round_cents(proceeds - col("average_cost_basis") * sell_qty)
        )
        .withColumn("tax_amount", round_cents(tariff.tax(col("tax_base"))))
        .withColumns(
            {
                "net_profit": when(
                    sell_qty > 0, round_cents(proceeds - cost - col("tax_amount"))
                ).otherwise(0.0),
                "pct_change": round_cents(ieee_divide(col("tax_base"), cost) * 100),
            }
        )
    )


def build_instrument_ledger(
    orders: DataFrame, by: Sequence[str] = (), tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return all intermediate and final columns of the average-cost calculation, per portfolio and instrument."""
    return with_profit(aggregate_by_side(orders, by), tariff)


def select_report_columns(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the report's output columns from a ledger."""
    return ledger.select(*by, "instrument", *REPORT_METRICS)


def profit_report(
    orders: DataFrame, by: Sequence[str] = (), tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return profit, commission and tax per portfolio and instrument. The result is unsorted."""
    return select_report_columns(build_instrument_ledger(orders, by, tariff), by)


def sort_report(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort by portfolio and instrument, nulls first."""
    return report.orderBy(*by, "instrument")


def portfolio_totals(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each portfolio's trading period and totals.

    Totals are summed from the rounded ledger rows because tax is not a linear function of the orders.
    """
    return ledger.groupBy(*by).agg(
        *_build_portfolio_aggs(), count("*").alias("instruments")
    )


def compute_account_totals(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute `portfolio_totals` for every account in one pass. Accounts with no executed orders have 0 `instruments`."""
    executed = is_executed().eqNullSafe(True)
    masked_cols = (
        when(executed, col(name)).alias(name) for name in REPORT_INPUT_COLUMNS
    )
    grouped = orders.select(
        *ACCOUNT_KEYS, executed.alias("executed"), *masked_cols
    ).groupBy(*POSITION_KEYS, "executed")
    ledger = with_profit(grouped.agg(*_build_side_aggs()), tariff)
    masked_ledger = ledger.withColumn(
        "tax_amount", when(col("executed"), col("tax_amount"))
    )
    return masked_ledger.groupBy(*ACCOUNT_KEYS).agg(
        *_build_portfolio_aggs(), count_if("executed").alias("instruments")
    )


def compute_sold_shares_profit(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute realised profit by allocating each position's cost between sold and remaining shares, without rounding."""
    buy_qty = col("bought")
    sell_qty = col("sold")
    matched_qty = col("covered")
    average_cost = col("average_cost")
    gain = col("realised_gain")
    return (
        priced_fills(orders)
        .groupBy(*POSITION_KEYS)
        .agg(
            sum_where(is_buy(), col("filled_quantity")).alias("bought"),
            sum_where(is_sell(), col("filled_quantity")).alias("sold"),
            sum_where(is_buy(), traded_value() + col("commission")).alias("cost"),
            sum_where(is_sell(), traded_value() - col("commission")).alias("proceeds"),
        )
        .filter((buy_qty > 0) & (sell_qty > 0))
        .select(
            *POSITION_KEYS,
            buy_qty,
            sell_qty,
            least(buy_qty, sell_qty).alias("covered"),
            (col("cost") / buy_qty).alias("average_cost"),
            (col("proceeds") / sell_qty).alias("average_proceeds"),
        )
        .withColumn(
            "realised_gain", matched_qty * (col("average_proceeds") - average_cost)
        )
        .withColumns(
            {
                "tax_amount": tariff.tax(gain),
                "net_profit": gain - tariff.tax(gain),
                "remaining_cost": (buy_qty - matched_qty) * average_cost,
            }
        )
    )


def compute_commission_scenarios(
    orders: DataFrame,
    rates: Mapping[str, float] = COMMISSION_SCENARIOS,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Recompute each account's totals under each named commission rate.

    All scenarios are aggregated in one pass over the orders. Instruments without a buy are excluded so that NaN does
    not propagate to the totals.
    """
    scenarios = array(
        *(
            struct(
                lit(name).alias("scenario"),
                *_build_side_commission_aggs(
                    replace(tariff, commission_rate=rate).commission(traded_value())
                ),
            )
            for name, rate in rates.items()
        )
    )
    totals = (
        aggregate_by_side(orders, ACCOUNT_KEYS, scenarios.alias("scenarios"))
        .filter(col("buy_quantity") > 0)
        .drop("buy_commission", "sell_commission")
        .select("*", inline("scenarios"))
    )
    return portfolio_totals(
        with_profit(totals, tariff), [*ACCOUNT_KEYS, "scenario"]
    ).select(
        *ACCOUNT_KEYS,
        "scenario",
        "instruments",
        "commission_total",
        "tax_amount_total",
        "net_profit_total",
    )


def build_profit_leaderboard(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best and worst closed positions per instrument from an account-level profit report."""
    closed_positions = checkpoint(
        report.filter(
            isnotnull("instrument")
            & (col("buy_quantity") > 0)
            & (col("buy_quantity") == col("sell_quantity"))
        ).select(*POSITION_KEYS, "net_profit", "pct_change", "days_to_settle")
    ).filter(is_finite(col("net_profit")))
    candidates = closed_positions.withColumn(
        "board", explode(array(lit("best"), lit("worst")))
    )
    sort_key = when(col("board") == "best", -col("net_profit")).otherwise(
        col("net_profit")
    )
    position_counts = closed_positions.groupBy("instrument").agg(
        count("*").alias("closed_positions")
    )
    return (
        get_top_n_per_key(
            candidates, ["instrument", "board"], [sort_key, "account_id"], top_n
        )
        .join(position_counts, "instrument")
        .select(
            "instrument",
            "board",
            "place",
            *ACCOUNT_KEYS,
            "net_profit",
            "pct_change",
            "days_to_settle",
            "closed_positions",
        )
    )


def _build_side_aggs() -> list[Column]:
    return [
        F.min("submission_time").alias("trade_period_start"),
        F.max("submission_time").alias("trade_period_end"),
        sum_where(is_buy(), col("filled_quantity")).alias("buy_quantity"),
        sum_where(is_sell(), col("filled_quantity")).alias("sell_quantity"),
        *_build_side_commission_aggs(col("commission")),
        _sum_money(when(is_buy(), traded_value())).alias("purchase_value"),
        _sum_money(when(is_sell(), traded_value())).alias("sale_value"),
    ]


def _build_portfolio_aggs() -> list[Column]:
    return [
        F.min("trade_period_start").alias("period_start"),
        F.max("trade_period_end").alias("period_end"),
        _sum_money(col("total_commission")).alias("commission_total"),
        _sum_money(col("tax_amount")).alias("tax_amount_total"),
        _sum_money(col("net_profit")).alias("net_profit_total"),
    ]


def _sum_money(amount: Column) -> Column:
    return round_cents(exact_sum(amount))


def _build_side_commission_aggs(commission: Column) -> list[Column]:
    return [
        _sum_money(when(is_buy(), commission)).alias("buy_commission"),
        _sum_money(when(is_sell(), commission)).alias("sell_commission"),
    ]
