"""Parse the broker's ten raw string fields into typed, validated orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from lotwise.functions.parsing import (
    first_matching_condition,
    parse_day_first_timestamp,
    parse_float,
    parse_integer,
    parse_keyword,
)
from lotwise.functions.text import empty_as_null, is_empty, strip
from lotwise.functions.times import detect_dst_issue, from_market_time
from lotwise.operators.fills import traded_value
from lotwise.relational.shaping import with_pushdown_barrier
from lotwise.schemas import BUY, ORDER, RAW_ORDER_FIELDS, SELL
from lotwise.tariff import STANDARD_TARIFF, Tariff

# Map the broker's Polish side and status values to their English equivalents.
SIDE_MAPPING = {"K": BUY, "S": SELL}
STATUS_MAPPING = {
    "przyjęte": "Pending",
    "zamknięte": "Closed",
    "zrealizowane": "Filled",
    "anulowane": "Cancelled",
    "odrzucone": "Rejected",
}

VALIDATION_COLUMNS = ("first_error", "errors", "time_problem")


def order_side(text: Column) -> Column:
    """Parse the order side as Buy or Sell, or null if unrecognised."""
    return parse_keyword(strip(text), SIDE_MAPPING)


def parse_order_status(text: Column) -> Column:
    """Map the broker's status to its English equivalent, or null if unrecognised."""
    return parse_keyword(strip(text), STATUS_MAPPING)


def parse_share_count(text: Column) -> Column:
    """Parse an integer share count. Fractions and values with thousands separators return null."""
    return parse_integer(strip(text))


def parse_limit_price(text: Column) -> Column:
    """Parse a price with a decimal comma or point, or an infinity or NaN literal. Malformed values return null."""
    return parse_float(replace(strip(text), lit(","), lit(".")))


def order_type(price_limit: Column, activation_limit: Column) -> Column:
    """Return StopLimit if an activation limit is set, else Limit if a price limit is set, else null.

    A whitespace-only limit counts as set.
    """
    return when(~is_empty(activation_limit), "StopLimit").when(
        ~is_empty(price_limit), "Limit"
    )


def parse_and_validate_orders(
    raw_orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Parse and validate raw orders from a batch or streaming DataFrame.

    The ten string fields are nested in the `raw` struct and other columns pass through. Adds the twelve order columns
    (null where parsing fails) and the validation columns: `first_error` (null for a valid order), `errors` (all failed
    checks) and `time_problem`. The export has no commission field, so the tariff is applied to every order, filled or
    not.
    """
    passthrough_cols = [
        name for name in raw_orders.columns if name not in RAW_ORDER_FIELDS
    ]
    parsed = raw_orders.select(
        *passthrough_cols,
        struct(*RAW_ORDER_FIELDS).alias("raw"),
        empty_as_null(col("instrument_symbol")).alias("instrument"),
        lit("Stock").alias("instrument_type"),
        order_type(col("price_limit"), col("activation_limit")).alias("order_type"),
        order_side(col("side")).alias("order_side"),
        parse_share_count(col("quantity")).alias("quantity"),
        parse_share_count(col("filled_quantity")).alias("filled_quantity"),
        parse_limit_price(col("price_limit")).alias("price"),
        parse_order_status(col("status")).alias("status"),
        empty_as_null(col("currency")).alias("currency"),
        empty_as_null(col("exchange")).alias("exchange"),
        parse_day_first_timestamp(col("order_date")).alias("local_time"),
        is_empty(col("price_limit")).alias("unpriced"),
    )
    local_time = col("local_time")
    utc_time = col("utc_time")
    time_problem = when(local_time.isNull(), "unreadable").otherwise(
        detect_dst_issue(local_time, utc_time)
    )
    timestamped = parsed.withColumn(
        "utc_time", from_market_time(local_time)
    ).withColumn("time_problem", time_problem)
    error_conditions = {
        "type": isnull("order_type"),
        "side": isnull("order_side"),
        "quantity": isnull("quantity"),
        "filled_quantity": isnull("filled_quantity"),
        "price": isnull("price") & ~col("unpriced"),
        "commission": col("unpriced"),
        "status": isnull("status"),
        "time": isnotnull("time_problem"),
    }
    validated = timestamped.withColumns(
        {
            "commission": when(
                traded_value().isNotNull(), tariff.commission(traded_value())
            ),
            "submission_time": when(isnull("time_problem"), utc_time),
            "first_error": first_matching_condition(error_conditions),
            "errors": concat_ws(
                ",",
                *(
                    when(condition, name)
                    for name, condition in error_conditions.items()
                ),
            ),
        }
    )
    return validated.select(*passthrough_cols, "raw", *ORDER, *VALIDATION_COLUMNS)


def valid_orders(validated: DataFrame) -> DataFrame:
    """Return the valid, typed orders from the output of `parse_and_validate_orders`."""
    orders = with_pushdown_barrier(validated.drop("raw", "errors", "time_problem"))
    return orders.filter(isnull("first_error")).drop("first_error")


def rejected_orders(
    validated: DataFrame, lineage_cols: Sequence[str] = ("message_id", "account_id")
) -> DataFrame:
    """Return invalid rows from `parse_and_validate_orders` with `lineage_cols`, validation columns and raw fields."""
    return with_pushdown_barrier(
        validated.select(*lineage_cols, *VALIDATION_COLUMNS, "raw.*")
    ).filter(isnotnull("first_error"))


def normalize_orders(
    raw_orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Parse raw orders and keep the valid ones. Columns other than the ten raw fields pass through."""
    return valid_orders(parse_and_validate_orders(raw_orders, tariff))
