"""Tax-loss harvesting: sell losing positions at year end to offset that year's taxable gain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    struct,
    when,
    year,
)

from lotwise.functions.times import to_market_time
from lotwise.operators.holdings import join_instrument_attributes
from lotwise.operators.lots import running_average_cost, tax_years
from lotwise.operators.quotes import get_last_session_closes
from lotwise.relational.ordered import OrderedGroups, running_sum
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff


def tax_loss_harvest(
    orders: DataFrame,
    quotes: DataFrame,
    tax_year: int,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Propose sales for each account with a taxable gain of at least 1, priced at the year's last session close.

    A position qualifies if selling it in full saves more tax than it costs in commission. Positions with the largest
    percentage loss are sold first, and the last sale is limited to the shares needed to offset the remaining gain.
    No rounding or currency conversion is applied.
    """
    orders_to_year_end = orders.filter(
        year(to_market_time(col("submission_time"))) <= tax_year
    )
    costed_fills = checkpoint(running_average_cost(orders_to_year_end))
    taxable, held_qty, price, cost = map(
        col, ("taxable", "held_quantity", "closing_price", "average_cost")
    )
    gains = tax_years(costed_fills, tariff).filter(
        (col("tax_year") == tax_year) & (taxable >= 1) & ~isnan(taxable)
    )
    holdings = (
        costed_fills.groupBy(*POSITION_KEYS)
        .agg(F.max(struct("submission_time", "row_id", held_qty, cost)).alias("last"))
        .select(*POSITION_KEYS, "last.held_quantity", "last.average_cost")
    )

    def sale_fee(shares: Column) -> Column:
        return tariff.commission(shares * price)

    def sale_loss(shares: Column) -> Column:
        return shares * (cost - price) + sale_fee(shares)

    losing_positions = checkpoint(
        join_instrument_attributes(
            holdings,
            get_last_session_closes(quotes.filter(year("quote_date") == tax_year)),
        )
        .filter(
            (held_qty > 0)
            & ~isnan(cost)
            & (tariff.tax(sale_loss(held_qty)) > sale_fee(held_qty))
        )
        .join(gains.select("account_id", taxable), "account_id")
        .withColumn("ratio", price / cost)
    )

    remaining_gain = col("left")
    quantity = col("quantity")
    qty_at_rate = remaining_gain / (cost - price + price * tariff.commission_rate)
    estimated_qty = floor(
        least(
            qty_at_rate,
            (remaining_gain - tariff.minimum_commission) / (cost - price),
            held_qty,
        )
    )
    required_qty = when(
        sale_loss(estimated_qty) >= remaining_gain, estimated_qty
    ).otherwise(estimated_qty + 1)
    return (
        OrderedGroups.of(losing_positions, ["account_id"], ["ratio", "instrument"])
        .with_running(
            place=running_sum(lit(1)),
            losses=running_sum(least(sale_loss(held_qty), 2 * taxable)),
        )
        .rows()
        .withColumn(
            "left", taxable - (col("losses") - least(sale_loss(held_qty), 2 * taxable))
        )
        .filter(remaining_gain > 0)
        .withColumn("quantity", least(greatest(required_qty, lit(1)), held_qty))
        .select(
            *POSITION_KEYS,
            col("place").cast("int").alias("place"),
            quantity,
            price,
            sale_fee(quantity).alias("fee"),
            sale_loss(quantity).alias("loss"),
            greatest(remaining_gain - sale_loss(quantity), lit(0.0)).alias(
                "taxable_left"
            ),
            tariff.tax(least(remaining_gain, sale_loss(quantity))).alias("tax_saved"),
        )
    )
