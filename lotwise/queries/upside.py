"""The upside report for an investment of 1000, and its intermediate steps. Each metric is returned with its inputs."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import upside
from lotwise.plans.reports import write_upside_report
from lotwise.schemas import TARGET_KEYS
from lotwise.sources.tables import read_quotes, read_targets
from lotwise.storage.scratch import create_scratch_folder


def upside_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each price target at the latest close, net of commission and tax, and return the sorted CSV output."""
    output_dir = create_scratch_folder(spark, "upside")
    return write_upside_report(
        read_targets(spark, data_dir), read_quotes(spark, data_dir), output_dir
    )


def join_targets_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join targets to the latest day's closing prices on instrument, returning one row per matching quote."""
    return upside.join_targets_to_quotes(
        read_targets(spark, data_dir),
        upside.filter_latest_day(read_quotes(spark, data_dir)),
    )


def position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shares the investment buys, rounded to the nearest whole share."""
    return _select_valuation_columns(spark, data_dir, "actual_price", "quantity")


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position value at the current price and at the target price."""
    return _select_valuation_columns(
        spark,
        data_dir,
        "quantity",
        "actual_price",
        "upside",
        "purchase_value",
        "sale_value",
    )


def projected_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and sell commissions."""
    return _select_valuation_columns(
        spark,
        data_dir,
        "purchase_value",
        "sale_value",
        "buy_commission",
        "sell_commission",
    )


def projected_cost_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost basis and net proceeds, both after commission."""
    return _select_valuation_columns(
        spark, data_dir, "purchase_value", "sale_value", "cost_basis", "net_proceeds"
    )


def projected_tax_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-tax gain."""
    return _select_valuation_columns(
        spark, data_dir, "cost_basis", "net_proceeds", "tax_base"
    )


def projected_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax on the gain, which is negative for a loss."""
    return _select_valuation_columns(spark, data_dir, "tax_base", "tax_amount")


def projected_net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the after-tax profit, rounded to whole currency units."""
    return _select_valuation_columns(
        spark, data_dir, "cost_basis", "net_proceeds", "tax_amount", "net_profit"
    )


def projected_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-tax gain as a percentage of the cost basis."""
    return _select_valuation_columns(
        spark, data_dir, "tax_base", "cost_basis", "pct_change"
    )


def upside_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's eight output columns."""
    return upside.upside_report(
        read_targets(spark, data_dir), read_quotes(spark, data_dir)
    )


def sort_upside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted in its output order."""
    return upside.in_report_order(upside_columns(spark, data_dir))


def _select_valuation_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    valuation_df = upside.value_targets(
        read_targets(spark, data_dir), read_quotes(spark, data_dir)
    )
    return valuation_df.select(*TARGET_KEYS, *columns)
