"""DuckDB reference SQL for the queries in `audits`."""

from lotwise.queries.common_sql import (
    CLOSES_CTE,
    EXECUTED_PREDICATE,
    FILLS_CTE,
    MARKET_TIME_EXPR,
)

COMMISSION_AUDIT = f"""
SELECT row_id, account_id, instrument, commission,
       greatest(price * filled_quantity * 0.039e0, 5e0) AS expected_commission,
       commission - expected_commission AS difference,
       CASE WHEN difference > 0 THEN 'overcharged' WHEN commission = 0 THEN 'waived' ELSE 'undercharged' END AS finding
FROM trade_orders WHERE {EXECUTED_PREDICATE} AND isfinite(price) AND isfinite(commission) AND abs(difference) > 0.01e0
"""

ORDER_QUALITY_AUDIT = f"""
WITH marked AS (
    SELECT *, {EXECUTED_PREDICATE} AS executed,
           row_number() OVER (
               PARTITION BY account_id, instrument, instrument_type, order_type, order_side, quantity, filled_quantity,
                            price, commission, status, submission_time, currency, exchange
               ORDER BY row_id) > 1 AS repeated
    FROM trade_orders
)
SELECT account_id, count(*) AS orders,
       count(*) FILTER (order_side NOT IN ('Buy', 'Sell') OR status NOT IN
           ('Pending', 'PartiallyFilled', 'Filled', 'Closed', 'Cancelled', 'Rejected', 'Expired')) AS unknown_values,
       count(*) FILTER (NOT executed AND filled_quantity > 0) AS omitted_fills,
       CAST(sum(if(NOT executed AND filled_quantity > 0, filled_quantity, 0)) AS BIGINT) AS omitted_shares,
       count(*) FILTER (executed AND (price > 0 AND isfinite(price)) IS NOT TRUE) AS unpriced_fills,
       count(*) FILTER (filled_quantity < 0 OR filled_quantity > quantity) AS impossible_fills,
       count(*) FILTER (instrument IS NULL) AS no_instrument, count(*) FILTER (repeated) AS repeated_rows
FROM marked GROUP BY account_id
"""

QUOTE_QUALITY_AUDIT = """
WITH dated AS (
    SELECT *, dense_rank() OVER (ORDER BY quote_date) AS session_no
    FROM quotes WHERE instrument IS NOT NULL AND quote_date IS NOT NULL
),
marked AS (
    SELECT *, count(*) OVER same_day AS copies, count(DISTINCT closing_price) OVER same_day AS prices,
           session_no - lag(session_no) OVER (PARTITION BY instrument ORDER BY quote_date) - 1 AS gap
    FROM dated WINDOW same_day AS (PARTITION BY instrument, quote_date)
)
SELECT instrument, min(quote_date) AS first_date, max(quote_date) AS last_date, count(*) AS quote_rows,
       count(DISTINCT quote_date) FILTER (copies > 1) AS repeated_days,
       count(DISTINCT quote_date) FILTER (prices > 1) AS conflicting_days,
       max(session_no) - min(session_no) + 1 - count(DISTINCT quote_date) AS missing_sessions,
       greatest(max(gap), 0) AS longest_gap,
       count(*) FILTER (NOT (closing_price > 0 AND isfinite(closing_price))) AS unusable_closes,
       count(*) FILTER (volume = 0) AS no_trade_rows,
       count(*) FILTER (volume > 0 AND (least(opening_price, closing_price) < min_price
                                        OR greatest(opening_price, closing_price) > max_price)) AS range_errors
FROM marked GROUP BY instrument
"""

LIMIT_PRICE_CHECK = f"""
WITH {FILLS_CTE}, {CLOSES_CTE}, dated AS (SELECT *, CAST({MARKET_TIME_EXPR} AS DATE) AS trade_date FROM priced_fills)
SELECT row_id, f.instrument, trade_date,
       CASE WHEN quote_id IS NULL THEN 'no_quote' WHEN volume <= 0 THEN 'no_trades'
            WHEN min_price > max_price THEN 'bad_quote' WHEN price > max_price THEN 'above_high'
            WHEN price < min_price THEN 'below_low' WHEN filled_quantity > volume THEN 'over_volume'
            ELSE 'inside' END AS verdict,
       price / closing_price AS price_to_close
FROM dated f LEFT JOIN closes c ON c.instrument = f.instrument AND c.quote_date = f.trade_date
"""
