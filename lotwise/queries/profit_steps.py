"""Intermediate steps of the average-cost calculation across all accounts. Each metric is returned with its inputs."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import fills, profit
from lotwise.sources.tables import read_orders

_PERIOD_COLUMNS = ("trade_period_start", "trade_period_end")
_QUANTITY_COLUMNS = ("buy_quantity", "sell_quantity")
_COMMISSION_COLUMNS = ("buy_commission", "sell_commission")
_VALUE_COLUMNS = ("purchase_value", "sale_value")
_COST_COLUMNS = ("total_commission", "cost_basis", "net_proceeds", "average_cost_basis")
_RESULT_COLUMNS = ("tax_base", "tax_amount", "net_profit", "pct_change")


def instrument_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intermediate and final metrics per instrument."""
    sum_columns = (*_QUANTITY_COLUMNS, *_COMMISSION_COLUMNS, *_VALUE_COLUMNS)
    return _select_ledger_columns(
        spark,
        data_dir,
        *_PERIOD_COLUMNS,
        "days_to_settle",
        *sum_columns,
        *_COST_COLUMNS,
        *_RESULT_COLUMNS
    )


def executed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully or partially filled orders used in the calculation."""
    return fills.executed_orders(read_orders(spark, data_dir))


def instrument_trade_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest submission times of each instrument's executed orders."""
    return _select_ledger_columns(spark, data_dir, *_PERIOD_COLUMNS)


def side_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total buy and sell quantities."""
    return _select_ledger_columns(spark, data_dir, *_QUANTITY_COLUMNS)


def side_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and sell commissions, rounded after summing."""
    return _select_ledger_columns(spark, data_dir, *_COMMISSION_COLUMNS)


def side_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase and sale values, rounded after summing."""
    return _select_ledger_columns(spark, data_dir, *_VALUE_COLUMNS)


def total_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of the buy and sell commissions."""
    return _select_ledger_columns(
        spark, data_dir, *_COMMISSION_COLUMNS, "total_commission"
    )


def cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total purchase cost, including commission."""
    return _select_ledger_columns(
        spark, data_dir, "purchase_value", "buy_commission", "cost_basis"
    )


def net_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total sale proceeds, net of commission."""
    return _select_ledger_columns(
        spark, data_dir, "sale_value", "sell_commission", "net_proceeds"
    )


def days_to_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of full 24-hour periods between the first and last executed orders."""
    return _select_ledger_columns(spark, data_dir, *_PERIOD_COLUMNS, "days_to_settle")


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average cost per share bought, rounded to cents."""
    return _select_ledger_columns(
        spark, data_dir, "cost_basis", "buy_quantity", "average_cost_basis"
    )


def tax_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised gain on sold shares, using the rounded average cost."""
    return _select_ledger_columns(
        spark,
        data_dir,
        "net_proceeds",
        "average_cost_basis",
        "sell_quantity",
        "tax_base",
    )


def tax_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax on the realised gain, which is negative for a loss."""
    return _select_ledger_columns(spark, data_dir, "tax_base", "tax_amount")


def net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net proceeds minus the total cost basis and tax, or 0 if nothing was sold."""
    return _select_ledger_columns(
        spark,
        data_dir,
        "sell_quantity",
        "net_proceeds",
        "cost_basis",
        "tax_amount",
        "net_profit",
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-tax gain as a percentage of the total cost basis."""
    return _select_ledger_columns(
        spark, data_dir, "tax_base", "cost_basis", "pct_change"
    )


def profit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight output columns of the profit report."""
    return profit.profit_report(read_orders(spark, data_dir))


def sort_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit report sorted in output order."""
    return profit.sort_report(profit_columns(spark, data_dir))


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading period and totals across all accounts."""
    return profit.portfolio_totals(
        profit.build_instrument_ledger(read_orders(spark, data_dir))
    )


def _select_ledger_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return profit.build_instrument_ledger(read_orders(spark, data_dir)).select(
        "instrument", *columns
    )
