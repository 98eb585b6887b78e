"""DuckDB SQL for the queries in `upkeep`."""

from lotwise.queries.common_sql import EXECUTED_PREDICATE
from lotwise.queries.loading_sql import NORMALIZE_ORDERS, NORMALIZE_QUOTES
from lotwise.queries.profit_sql import ledger


def _build_upsert_query(
    key_cols: str,
    value_cols: str,
    target_table: str,
    load_id_col: str,
    source_query: str,
) -> str:
    return f"""
SELECT {key_cols}, {value_cols},
       CASE WHEN NOT is_message THEN 'kept'
            WHEN bool_and(is_message) OVER (PARTITION BY {key_cols}) THEN 'inserted' ELSE 'updated' END AS action
FROM (
    SELECT {key_cols}, {value_cols}, false AS is_message, {load_id_col} AS id FROM {target_table}
    UNION ALL SELECT {key_cols}, {value_cols}, true, message_id FROM ({source_query})
)
QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY is_message DESC, id DESC) = 1
"""


ORDER_ARCHIVE_CSV = """
SELECT row_id, account_id, strftime(submission_time, '%Y-%m') AS month, nullif(instrument, '') AS instrument,
       nullif(instrument_type, '') AS instrument_type, nullif(order_type, '') AS order_type,
       nullif(order_side, '') AS order_side, quantity, filled_quantity, price, commission,
       nullif(status, '') AS status, submission_time, nullif(currency, '') AS currency, nullif(exchange, '') AS exchange
FROM trade_orders
"""

ORDER_BOOK_UPSERT = _build_upsert_query(
    "account_id, instrument, order_side, quantity, price, submission_time",
    "status, filled_quantity, commission",
    "trade_orders",
    "row_id",
    NORMALIZE_ORDERS,
)

_QUOTE_NUMERIC_COLUMNS = "opening_price, max_price, min_price, closing_price, volume, transaction_number, open_position_number"

QUOTE_HISTORY_UPSERT = f"""
SELECT * FROM ({_build_upsert_query("quote_date, instrument", _QUOTE_NUMERIC_COLUMNS, "quotes", "quote_id", NORMALIZE_QUOTES)})
WHERE quote_date IS NOT NULL AND instrument IS NOT NULL
"""

PROFIT_RESTATEMENT = f"""
WITH period AS (SELECT * FROM trade_orders WHERE submission_time < TIMESTAMP '2026-01-01'),
on_time AS (SELECT * FROM period WHERE loaded_at < TIMESTAMP '2026-01-02'),
late AS (
    SELECT account_id, instrument, count(*) AS late_orders
    FROM period WHERE loaded_at >= TIMESTAMP '2026-01-02' AND {EXECUTED_PREDICATE} GROUP BY ALL
)
SELECT l.*, o.net_profit AS old_net_profit, n.net_profit AS new_net_profit,
       o.tax_amount AS old_tax_amount, n.tax_amount AS new_tax_amount,
       o.total_commission AS old_total_commission, n.total_commission AS new_total_commission
FROM late l
JOIN {ledger("account_id, instrument", "period")} n
  ON n.account_id = l.account_id AND n.instrument IS NOT DISTINCT FROM l.instrument
LEFT JOIN {ledger("account_id, instrument", "on_time")} o
  ON o.account_id = l.account_id AND o.instrument IS NOT DISTINCT FROM l.instrument
"""
