"""Jobs that rebuild history tables from the stored tables. Each job returns the table it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.functions.text import empty_as_null
from lotwise.functions.times import format_month
from lotwise.operators.activity import trader_sketches
from lotwise.operators.lots import yearly_tax_statement
from lotwise.operators.performance import daily_portfolio_value
from lotwise.operators.targets import target_history
from lotwise.schemas import ORDER
from lotwise.sinks.delimited import read_csv, write_csv
from lotwise.storage.tables import replace_table
from lotwise.tariff import STANDARD_TARIFF, Tariff

_ARCHIVE_SCHEMA = {
    "row_id": "bigint",
    "account_id": "bigint",
    "month": "string",
    **ORDER,
}


def archive_orders(orders: DataFrame, output_folder: str) -> DataFrame:
    """Write all orders as CSV to `order_archive`, partitioned by UTC month. Empty strings are written as null."""
    string_columns = {
        name: empty_as_null(col(name))
        for name, dtype in ORDER.items()
        if dtype == "string"
    }
    rows = orders.withColumns(
        {"month": format_month(col("submission_time")), **string_columns}
    ).select(*_ARCHIVE_SCHEMA)
    write_csv(rows, f"{output_folder}/order_archive", ["month"])
    return read_order_archive(orders.sparkSession, output_folder)


def read_order_archive(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the order archive with an explicit schema. Filtering on `month` enables partition pruning."""
    return read_csv(spark, f"{output_folder}/order_archive", _ARCHIVE_SCHEMA)


def write_target_history(targets: DataFrame, output_folder: str) -> DataFrame:
    """Write the version history of each author's price targets to `target_history`."""
    return replace_table(target_history(targets), f"{output_folder}/target_history")


def write_tax_statements(
    orders: DataFrame, output_folder: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Write each account's yearly tax statement to `tax_statements`, partitioned by tax year."""
    return replace_table(
        yearly_tax_statement(orders, tariff),
        f"{output_folder}/tax_statements",
        ["tax_year"],
    )


def write_portfolio_values(
    orders: DataFrame, quotes: DataFrame, output_folder: str
) -> DataFrame:
    """Write the portfolio value per account and trading session to `portfolio_values`."""
    return replace_table(
        daily_portfolio_value(orders, quotes), f"{output_folder}/portfolio_values"
    )


def write_trader_sketches(orders: DataFrame, output_folder: str) -> DataFrame:
    """Write the monthly sketches to `trader_sketches`. `estimate_traders_across_months` merges any range of them."""
    return replace_table(
        trader_sketches(orders).sortWithinPartitions("month"),
        f"{output_folder}/trader_sketches",
    )
