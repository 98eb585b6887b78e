"""Raw and parsed order message fields, for debugging rejected records. Unparseable values are null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.functions.parsing import parse_day_first_timestamp
from lotwise.operators.orders import parse_and_validate_orders
from lotwise.sources.tables import read_table


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ordered and filled quantities."""
    return _select_parsed_fields(
        spark, data_dir, ["quantity", "filled_quantity"], "quantity", "filled_quantity"
    )


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the Polish order status to its English equivalent."""
    return _select_parsed_fields(spark, data_dir, ["status"], "status")


def order_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the submission timestamp in the market's local time."""
    return _select_parsed_fields(
        spark,
        data_dir,
        ["order_date"],
        parse_day_first_timestamp(col("raw.order_date")).alias("local_time"),
    )


def order_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission timestamp in UTC, or the reason the conversion failed."""
    return _select_parsed_fields(
        spark, data_dir, ["order_date"], "submission_time", "time_problem"
    )


def order_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order side (buy or sell)."""
    return _select_parsed_fields(spark, data_dir, ["side"], "order_side")


def order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the order type from which limit fields are populated."""
    return _select_parsed_fields(
        spark, data_dir, ["price_limit", "activation_limit"], "order_type"
    )


def order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the limit price."""
    return _select_parsed_fields(spark, data_dir, ["price_limit"], "price")


def order_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the commission on the filled shares according to the fee schedule."""
    return _select_parsed_fields(
        spark, data_dir, ["price_limit", "filled_quantity"], "commission"
    )


def _select_parsed_fields(
    spark: SparkSession,
    data_dir: str,
    raw_fields: list[str],
    *parsed_columns: Column | str,
) -> DataFrame:
    raw_columns = (col("raw")[name].alias(f"raw_{name}") for name in raw_fields)
    return parse_and_validate_orders(read_table(spark, data_dir, "raw_orders")).select(
        "message_id", *raw_columns, *parsed_columns
    )
