"""DuckDB SQL for the queries in `upside`."""

from lotwise.queries.common_sql import round_cents_sql


def valued(source_query: str, investment: str = "1000e0") -> str:
    """Wrap `source_query` in a subquery that adds the metrics for buying at `actual_price` and selling at `upside`."""
    return f"""(
WITH sized AS (SELECT *, round_even({investment} / actual_price, 0) + 0e0 AS quantity FROM ({source_query})),
legs AS (
    SELECT *, {round_cents_sql("quantity * actual_price")} AS purchase_value, {round_cents_sql("quantity * upside")} AS sale_value
    FROM sized
),
charged AS (
    SELECT *, {round_cents_sql("greatest(purchase_value * 0.039e0, 5e0)")} AS buy_commission,
           {round_cents_sql("greatest(sale_value * 0.039e0, 5e0)")} AS sell_commission,
           {round_cents_sql("purchase_value + buy_commission")} AS cost_basis,
           {round_cents_sql("sale_value - sell_commission")} AS net_proceeds
    FROM legs
),
taxed AS (
    SELECT *, {round_cents_sql("net_proceeds - cost_basis")} AS tax_base, {round_cents_sql("tax_base * 0.19e0")} AS tax_amount FROM charged
)
SELECT *, round_even(net_proceeds - cost_basis - tax_amount, 0) + 0e0 AS net_profit,
       {round_cents_sql("tax_base / cost_basis * 100")} AS pct_change
FROM taxed
)"""


JOIN_TARGETS_QUOTES = """
SELECT t.*, q.closing_price AS actual_price
FROM price_targets t
LEFT JOIN (SELECT * FROM quotes WHERE quote_date = (SELECT max(quote_date) FROM quotes)) q
       ON q.instrument = t.instrument
"""


def _build_valuation_query(columns: str) -> str:
    return f"SELECT instrument, created_by, created_at, {columns} FROM {valued(JOIN_TARGETS_QUOTES)}"


UPSIDE_REPORT = f"""
SELECT instrument, net_profit, pct_change, upside, actual_price, quantity, created_by, created_at
FROM {valued(JOIN_TARGETS_QUOTES)}
"""
POSITION_SIZE = _build_valuation_query("actual_price, quantity")
POSITION_VALUES = _build_valuation_query(
    "quantity, actual_price, upside, purchase_value, sale_value"
)
PROJECTED_COMMISSIONS = _build_valuation_query(
    "purchase_value, sale_value, buy_commission, sell_commission"
)
PROJECTED_COST_PROCEEDS = _build_valuation_query(
    "purchase_value, sale_value, cost_basis, net_proceeds"
)
PROJECTED_TAX_BASE = _build_valuation_query("cost_basis, net_proceeds, tax_base")
PROJECTED_TAX = _build_valuation_query("tax_base, tax_amount")
PROJECTED_NET_PROFIT = _build_valuation_query(
    "cost_basis, net_proceeds, tax_amount, net_profit"
)
PROJECTED_PCT_CHANGE = _build_valuation_query("tax_base, cost_basis, pct_change")
UPSIDE_COLUMNS = UPSIDE_REPORT
SORT_UPSIDE = f"{UPSIDE_REPORT} ORDER BY instrument NULLS FIRST, created_by NULLS FIRST, created_at NULLS FIRST"
