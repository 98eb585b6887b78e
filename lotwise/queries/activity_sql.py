"""DuckDB reference SQL for the exact (non-approximate) queries in `activity`."""

from lotwise.queries.common_sql import FILLS_CTE

TURNOVER_ROLLUP = f"""
WITH {FILLS_CTE}, dated AS (SELECT *, CAST(date_trunc('month', fill_date) AS DATE) AS month FROM priced_fills)
SELECT CASE grouping(exchange, month) WHEN 0 THEN 'month' WHEN 1 THEN 'exchange' ELSE 'currency' END AS level,
       currency, exchange, month, count(*) AS fills, count(DISTINCT account_id) AS accounts,
       sum(if(buys, worth, 0)) AS buy_value, sum(if(buys, 0, worth)) AS sell_value, sum(d.commission) AS commission
FROM dated d GROUP BY GROUPING SETS ((currency, exchange, month), (currency, exchange), (currency))
"""

ORDER_FILL_RATES = """
SELECT instrument, order_type, order_side, count(*) AS orders,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'PartiallyFilled') AS partially_filled,
       count(*) FILTER (status = 'Filled') AS filled, count(*) FILTER (status = 'Closed') AS closed,
       count(*) FILTER (status = 'Cancelled') AS cancelled, count(*) FILTER (status = 'Rejected') AS rejected,
       count(*) FILTER (status = 'Expired') AS expired,
       count(*) - pending - partially_filled - filled - closed - cancelled - rejected - expired AS other_status,
       CAST(sum(quantity) AS BIGINT) AS ordered_shares, CAST(sum(filled_quantity) AS BIGINT) AS filled_shares,
       filled_shares / nullif(ordered_shares, 0) AS fill_rate
FROM trade_orders GROUP BY instrument, order_type, order_side
"""

HEAVY_INSTRUMENTS = """
WITH counts AS (
    SELECT CAST(date_trunc('month', submission_time) AS DATE) AS month, instrument, count(*) AS estimated_orders
    FROM trade_orders WHERE instrument IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(estimated_orders) OVER (PARTITION BY month) AS BIGINT) AS month_orders
FROM counts QUALIFY estimated_orders * 100 >= month_orders
"""
