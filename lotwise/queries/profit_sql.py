"""DuckDB SQL for the `profit` queries."""

from lotwise.queries.common_sql import (
    EXECUTED_PREDICATE,
    FILLS_CTE,
    round_cents_sql,
    sum_money_sql,
)

METRIC_COLUMNS = "net_profit, pct_change, total_commission, tax_amount, buy_quantity, sell_quantity, days_to_settle"

TOTAL_AGGS = f"""
    {sum_money_sql("total_commission")} AS commission_total,
    {sum_money_sql("tax_amount")} AS tax_amount_total,
    {sum_money_sql("net_profit")} AS net_profit_total"""

SUMMARY_AGGS = f"""
    min(trade_period_start) AS period_start, max(trade_period_end) AS period_end, {TOTAL_AGGS}, count(*) AS instruments"""


def ledger(group_keys: str, orders_table: str = "trade_orders") -> str:
    """Build a subquery that computes all average-cost metrics, grouped by `group_keys`."""
    return f"""(
WITH sided AS (SELECT *, order_side = 'Buy' AS buys, order_side = 'Sell' AS sells FROM {orders_table} WHERE {EXECUTED_PREDICATE}),
sums AS (
    SELECT {group_keys}, min(submission_time) AS trade_period_start, max(submission_time) AS trade_period_end,
           (epoch_us(max(submission_time)) - epoch_us(min(submission_time))) // 86400000000 AS days_to_settle,
           CAST(sum(if(buys, filled_quantity, 0)) AS BIGINT) AS buy_quantity,
           CAST(sum(if(sells, filled_quantity, 0)) AS BIGINT) AS sell_quantity,
           {sum_money_sql("if(buys, commission, 0)")} AS buy_commission,
           {sum_money_sql("if(sells, commission, 0)")} AS sell_commission,
           {sum_money_sql("if(buys, price * filled_quantity, 0)")} AS purchase_value,
           {sum_money_sql("if(sells, price * filled_quantity, 0)")} AS sale_value
    FROM sided GROUP BY {group_keys}
),
costs AS (
    SELECT *, {round_cents_sql("buy_commission + sell_commission")} AS total_commission,
           purchase_value + buy_commission AS cost_basis, sale_value - sell_commission AS net_proceeds,
           {round_cents_sql("cost_basis / buy_quantity")} AS average_cost_basis
    FROM sums
),
taxes AS (
    SELECT *, {round_cents_sql("net_proceeds - average_cost_basis * sell_quantity")} AS tax_base,
           {round_cents_sql("tax_base * 0.19e0")} AS tax_amount
    FROM costs
)
SELECT *, if(sell_quantity > 0, {round_cents_sql("net_proceeds - cost_basis - tax_amount")}, 0) AS net_profit,
       {round_cents_sql("tax_base / cost_basis * 100")} AS pct_change
FROM taxes
)"""


PROFIT_REPORT = f"SELECT account_id, instrument, {METRIC_COLUMNS} FROM {ledger('account_id, instrument')}"

WHOLE_BOOK_REPORT_CSV = (
    f"SELECT instrument, {METRIC_COLUMNS} FROM {ledger('instrument')}"
)

PORTFOLIO_SUMMARY = f"SELECT account_id, {SUMMARY_AGGS} FROM {ledger('account_id, instrument')} GROUP BY account_id"

PROFIT_REPORT_FILES = f"""
SELECT account_id,
       'Trade from ' || strftime(min(trade_period_start), '%Y-%m-%d %H:%M:%S') || ' UTC to '
           || strftime(max(trade_period_end), '%Y-%m-%d %H:%M:%S') || ' UTC' AS period_line,
       {sum_money_sql("total_commission")} AS commission,
       {sum_money_sql("tax_amount")} AS tax,
       {sum_money_sql("l.net_profit")} AS net_profit,
       'instrument;{METRIC_COLUMNS.replace(", ", ";")}' AS table_header,
       string_agg(coalesce(instrument, ''), '|' ORDER BY instrument NULLS FIRST) AS instruments
FROM {ledger("account_id, instrument")} l GROUP BY account_id
"""

PROFIT_BY_CURRENCY = f"""
SELECT account_id, currency, exchange, instrument, {METRIC_COLUMNS}
FROM {ledger("account_id, currency, exchange, instrument")}
"""

SOLD_SHARES_PROFIT = f"""
WITH {FILLS_CTE},
purchases AS (
    SELECT account_id, instrument, CAST(sum(filled_quantity) AS BIGINT) AS bought, sum(worth + commission) AS paid
    FROM priced_fills WHERE buys GROUP BY ALL
),
sales AS (
    SELECT account_id, instrument, CAST(sum(filled_quantity) AS BIGINT) AS sold, sum(worth - commission) AS received
    FROM priced_fills WHERE NOT buys GROUP BY ALL
)
SELECT account_id, instrument, bought, sold, least(bought, sold) AS covered,
       paid / bought AS average_cost, received / sold AS average_proceeds,
       covered * (average_proceeds - average_cost) AS realised_gain, 0.19e0 * realised_gain AS tax_amount,
       realised_gain - tax_amount AS net_profit, (bought - covered) * average_cost AS remaining_cost
FROM purchases JOIN sales USING (account_id, instrument)
"""

COMMISSION_SCENARIOS = f"""
WITH recharged AS (
    SELECT * REPLACE (greatest(price * filled_quantity * rate, 5e0) AS commission)
    FROM trade_orders, (VALUES ('standard', 0.039e0), ('tenth', 0.0039e0), ('hundredth', 0.00039e0)) s(scenario, rate)
)
SELECT account_id, scenario, count(*) AS instruments, {TOTAL_AGGS}
FROM {ledger("account_id, scenario, instrument", "recharged")}
WHERE buy_quantity > 0 GROUP BY account_id, scenario
"""

PROFIT_LEADERBOARD = f"""
WITH closed AS (
    SELECT *, count(*) OVER (PARTITION BY instrument) AS closed_positions,
           row_number() OVER (PARTITION BY instrument ORDER BY net_profit DESC, account_id) AS best,
           row_number() OVER (PARTITION BY instrument ORDER BY net_profit, account_id) AS worst
    FROM ({PROFIT_REPORT})
    WHERE instrument IS NOT NULL AND buy_quantity > 0 AND buy_quantity = sell_quantity AND isfinite(net_profit)
),
boards AS (SELECT *, 'best' AS board, best AS place FROM closed UNION ALL SELECT *, 'worst', worst FROM closed)
SELECT instrument, board, CAST(place AS INTEGER) AS place, account_id, net_profit, pct_change, days_to_settle,
       closed_positions
FROM boards WHERE place <= 10
"""
