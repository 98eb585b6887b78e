"""Fill-level position accounting: moving average cost, FIFO lot matching, yearly tax and oversold periods.

The number of fills per position is unbounded, so nothing here iterates over them. Each rule is expressed as running
sums, minima and maxima, which `OrderedGroups` computes in parallel. Values are not rounded and currencies are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    year,
)

from lotwise.functions.times import to_market_time, whole_days_between
from lotwise.operators.fills import (
    fills,
    is_buy,
    is_sell,
    priced_fills,
    signed_filled_quantity,
    traded_value,
)
from lotwise.relational.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff

_TIME_ORDER = ("submission_time", "row_id")
_FILL_COLUMNS = (*POSITION_KEYS, *_TIME_ORDER, "order_side", "filled_quantity")


def running_average_cost(orders: DataFrame) -> DataFrame:
    """Return each priced fill with the resulting held quantity, average cost and realised gain.

    A buy updates the weighted average with its cost, including commission. A sell leaves the average unchanged.
    """
    held_qty = col("held_quantity")
    filled_qty = col("filled_quantity")
    covered_qty = col("covered_quantity")
    average_cost = col("average_cost")
    gain = covered_qty * (col("price") - col("commission") / filled_qty - average_cost)
    return (
        _with_holdings(orders)
        .with_recurrence(
            "average_cost",
            factor=when(is_buy(), (held_qty - filled_qty) / held_qty).otherwise(1.0),
            term=when(
                is_buy(), (traded_value() + col("commission")) / held_qty
            ).otherwise(0.0),
        )
        .rows()
        .select(
            *_FILL_COLUMNS,
            held_qty,
            when(held_qty > 0, average_cost).alias("average_cost"),
            covered_qty,
            when(covered_qty > 0, gain).otherwise(0.0).alias("realised_gain"),
        )
    )


def fifo_lot_matching(orders: DataFrame) -> DataFrame:
    """Match sells to buys in FIFO order, returning one row per matched pair.

    Shares not covered by an earlier buy produce an extra row with null buy columns. Shares bought and covered shares
    sold are both indexed from 0, so the nth share sold matches the nth share bought. Each fill is then an index range,
    and a match is the interval from the start of a range to the nearest range end. This needs a single sort and never
    pairs a sell with a buy it does not overlap.
    """
    filled_qty = col("filled_quantity")
    covered_qty = col("covered_quantity")
    commission = col("commission")
    range_end = when(is_buy(), col("bought")).otherwise(
        col("bought") - col("held_quantity")
    )
    unit_value = (
        col("price") + when(is_buy(), commission).otherwise(-commission) / filled_qty
    )
    holdings = _with_holdings(orders)
    fill_ranges = checkpoint(
        holdings.rows().select(
            *POSITION_KEYS,
            "order_side",
            (range_end - when(is_buy(), filled_qty).otherwise(covered_qty)).alias(
                "start"
            ),
            struct(
                range_end.alias("end"), *_TIME_ORDER, unit_value.alias("unit_value")
            ).alias("fill"),
            when(is_sell(), filled_qty - covered_qty).alias("uncovered"),
        )
    )

    fill = col("fill")
    buy = col("buy")
    sell = col("sell")
    matched = (
        holdings.regrouped(
            fill_ranges.filter(fill.end > col("start")), ["start", "order_side"]
        )
        .with_running(
            buy=running_max(when(is_buy(), fill)),
            sell=running_max(when(is_sell(), fill)),
        )
        .rows()
        .filter(sell.isNotNull())
        .select(
            *POSITION_KEYS,
            sell,
            buy,
            (least(buy.end, sell.end) - col("start")).alias("quantity"),
        )
    )
    unmatched = fill_ranges.select(
        *POSITION_KEYS, fill.alias("sell"), col("uncovered").alias("quantity")
    )
    return (
        matched.unionByName(unmatched, allowMissingColumns=True)
        .filter(col("quantity") > 0)
        .select(
            sell.row_id.alias("sell_row_id"),
            buy.row_id.alias("buy_row_id"),
            *POSITION_KEYS,
            "quantity",
            (col("quantity") * buy.unit_value).alias("cost"),
            (col("quantity") * sell.unit_value).alias("proceeds"),
            whole_days_between(buy.submission_time, sell.submission_time).alias(
                "held_days"
            ),
        )
    )


def yearly_tax_statement(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute realised gain and tax per account and year in market time. Losses carry forward without limit."""
    return tax_years(running_average_cost(orders), tariff)


def tax_years(costed_fills: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute `yearly_tax_statement` from the output of `running_average_cost`."""
    yearly_gains = (
        costed_fills.filter(is_sell())
        .groupBy(
            "account_id", year(to_market_time(col("submission_time"))).alias("tax_year")
        )
        .agg(
            count("*").alias("sells"),
            F.sum(col("filled_quantity") - col("covered_quantity")).alias(
                "uncovered_quantity"
            ),
            F.sum("realised_gain").alias("gain"),
        )
    )
    zero = lit(0.0)
    gain = col("gain")
    prior_loss = col("loss_brought_forward")
    prior_years_window = (
        Window.partitionBy("account_id")
        .orderBy("tax_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unused_loss = aggregate(
        "earlier_gains", zero, lambda acc, year_gain: greatest(acc - year_gain, zero)
    )
    return (
        yearly_gains.withColumn(
            "earlier_gains", collect_list(gain).over(prior_years_window)
        )
        .withColumn("loss_brought_forward", unused_loss)
        .withColumn("taxable", greatest(gain - prior_loss, zero))
        .withColumn("loss_carried_forward", greatest(prior_loss - gain, zero))
        .withColumn("tax_due", tariff.tax(col("taxable")))
        .drop("earlier_gains")
    )


def find_oversold_periods(orders: DataFrame) -> DataFrame:
    """Return each run of consecutive fills during which an account had sold more of an instrument than it bought."""
    balance = col("balance")
    is_short = balance < 0
    was_short = balance - signed_filled_quantity() < 0
    return (
        OrderedGroups.of(
            fills(orders).select(*_FILL_COLUMNS), POSITION_KEYS, _TIME_ORDER
        )
        .with_running(balance=running_sum(signed_filled_quantity()))
        .with_running(
            opening=running_max(when(is_short & ~was_short, struct(*_TIME_ORDER)))
        )
        .rows()
        .filter(is_short | was_short)
        .groupBy(col("opening.row_id").alias("first_row_id"), *POSITION_KEYS)
        .agg(
            F.min("submission_time").alias("started_at"),
            F.max(when(~is_short, col("submission_time"))).alias("covered_at"),
            count_if(is_short).alias("fills"),
            (-F.min(balance)).alias("deepest_shortfall"),
        )
    )


def _with_holdings(orders: DataFrame) -> OrderedGroups:
    """Return priced fills with cumulative shares `bought`, `held_quantity` and each sell's `covered_quantity`.

    Shares sold in excess of the holding are ignored. Their cumulative count is the largest shortfall of the raw
    balance below zero so far, so the held quantity is the balance plus that shortfall.
    """
    balance = col("balance")
    held_qty = col("held_quantity")
    prev_balance = balance - signed_filled_quantity()
    prev_held_qty = prev_balance - col("lowest_before")
    return (
        OrderedGroups.of(
            priced_fills(orders).select(*_FILL_COLUMNS, "price", "commission"),
            POSITION_KEYS,
            _TIME_ORDER,
        )
        .with_running(
            balance=running_sum(signed_filled_quantity()),
            bought=running_sum(greatest(signed_filled_quantity(), lit(0))),
        )
        .with_running(lowest_before=running_min(prev_balance))
        .with_columns(
            held_quantity=greatest(prev_held_qty + signed_filled_quantity(), lit(0))
        )
        .with_columns(covered_quantity=greatest(prev_held_qty - held_qty, lit(0)))
    )
