"""DuckDB SQL for the `profit_steps` queries."""

from lotwise.queries.common_sql import EXECUTED_PREDICATE
from lotwise.queries.profit_sql import METRIC_COLUMNS, SUMMARY_AGGS, ledger


def _build_ledger_query(columns: str) -> str:
    return f"SELECT instrument, {columns} FROM {ledger('instrument')}"


INSTRUMENT_LEDGER = f"SELECT * FROM {ledger('instrument')}"
EXECUTED_ORDERS = f"SELECT * FROM trade_orders WHERE {EXECUTED_PREDICATE}"
INSTRUMENT_TRADE_PERIOD = _build_ledger_query("trade_period_start, trade_period_end")
SIDE_QUANTITIES = _build_ledger_query("buy_quantity, sell_quantity")
SIDE_COMMISSIONS = _build_ledger_query("buy_commission, sell_commission")
SIDE_VALUES = _build_ledger_query("purchase_value, sale_value")
TOTAL_COMMISSION = _build_ledger_query(
    "buy_commission, sell_commission, total_commission"
)
COST_BASIS = _build_ledger_query("purchase_value, buy_commission, cost_basis")
NET_PROCEEDS = _build_ledger_query("sale_value, sell_commission, net_proceeds")
DAYS_TO_SETTLE = _build_ledger_query(
    "trade_period_start, trade_period_end, days_to_settle"
)
AVERAGE_COST_BASIS = _build_ledger_query("cost_basis, buy_quantity, average_cost_basis")
TAX_BASE = _build_ledger_query(
    "net_proceeds, average_cost_basis, sell_quantity, tax_base"
)
TAX_AMOUNT = _build_ledger_query("tax_base, tax_amount")
NET_PROFIT = _build_ledger_query(
    "sell_quantity, net_proceeds, cost_basis, tax_amount, net_profit"
)
PCT_CHANGE = _build_ledger_query("tax_base, cost_basis, pct_change")
PROFIT_COLUMNS = _build_ledger_query(METRIC_COLUMNS)
SORT_PROFIT = f"{PROFIT_COLUMNS} ORDER BY instrument NULLS FIRST"
PORTFOLIO_TOTALS = f"SELECT {SUMMARY_AGGS} FROM {ledger('instrument')}"
