"""DuckDB SQL for the queries in `targets`."""

from lotwise.queries.common_sql import CLOSES_CTE, FILLS_CTE, TARGETS_CTE
from lotwise.queries.upside_sql import valued

TARGET_HISTORY = f"""
WITH {TARGETS_CTE},
compared AS (
    SELECT *, lag(upside) OVER w AS previous_upside, row_number() OVER w AS n,
           count(*) OVER (PARTITION BY instrument, created_by) AS published
    FROM targets WINDOW w AS (PARTITION BY instrument, created_by ORDER BY created_at)
)
SELECT instrument, created_by, CAST(row_number() OVER v AS INTEGER) AS version, upside, created_at AS valid_from,
       lead(created_at) OVER v AS valid_to, coalesce(lead(n) OVER v - 1, published) - n AS confirmations,
       previous_upside,
       CASE WHEN n = 1 THEN 'initiated' WHEN upside > previous_upside THEN 'raised' ELSE 'cut' END AS revision
FROM compared WHERE upside IS DISTINCT FROM previous_upside
WINDOW v AS (PARTITION BY instrument, created_by ORDER BY created_at)
"""

CONSENSUS_TARGETS = f"""
WITH {TARGETS_CTE}, {CLOSES_CTE}
SELECT instrument, count(*) AS authors, min(upside) AS low_target, max(upside) AS high_target,
       avg(upside) AS mean_target, median(upside) AS median_target, max(created_at) AS newest_target,
       closing_price AS actual_price, median(upside) / closing_price AS median_to_price,
       if(closing_price IS NULL, NULL, count(*) FILTER (upside > closing_price)) AS above_price
FROM current_targets LEFT JOIN latest_closes USING (instrument) GROUP BY instrument, closing_price
"""

_TARGETS_AT_PUBLICATION = """
SELECT t.*, c.quote_date, c.closing_price AS actual_price
FROM targets t ASOF LEFT JOIN closes c ON c.instrument = t.instrument AND t.created_at >= c.quote_date
"""

TARGETS_AT_LATEST_CLOSE = """
SELECT t.*, quote_date, closing_price AS actual_price FROM current_targets t JOIN latest_closes USING (instrument)
"""

_ACTIVE_TARGETS = """
SELECT c.instrument, c.quote_date, c.closing_price AS actual_price, arg_max(t.upside, t.created_at) AS upside
FROM closes c JOIN targets t ON t.instrument = c.instrument AND t.created_at <= c.quote_date
GROUP BY c.instrument, c.quote_date, c.closing_price, t.created_by
"""

_TARGETS_BY_INVESTMENT = f"SELECT *, unnest([100, 500, 1000, 5000, 20000, 100000]::BIGINT[]) AS investment FROM ({TARGETS_AT_LATEST_CLOSE})"

UPSIDE_AT_PUBLICATION = f"""
WITH {TARGETS_CTE}, {CLOSES_CTE}
SELECT instrument, created_by, created_at, upside, quote_date, actual_price, quantity, net_profit, pct_change
FROM {valued(_TARGETS_AT_PUBLICATION)}
"""

UPSIDE_HISTORY = f"""
WITH {TARGETS_CTE}, {CLOSES_CTE}
SELECT instrument, quote_date, actual_price, count(*) AS targets,
       count(*) FILTER (net_profit > 0) AS profitable_targets, max(net_profit) AS best_net_profit,
       min(net_profit) AS worst_net_profit, avg(net_profit) AS mean_net_profit
FROM {valued(_ACTIVE_TARGETS)} GROUP BY ALL
"""

UPSIDE_RANKING = f"""
WITH {TARGETS_CTE}, {CLOSES_CTE}
SELECT created_by,
       CAST(row_number() OVER (PARTITION BY created_by ORDER BY net_profit DESC, pct_change DESC, instrument)
            AS INTEGER) AS place,
       instrument, created_at, upside, actual_price, quantity, net_profit, pct_change
FROM {valued(TARGETS_AT_LATEST_CLOSE)}
WHERE quote_date = (SELECT max(quote_date) FROM closes) AND net_profit > 0
QUALIFY place <= 5
"""

UPSIDE_INVESTMENT_SWEEP = f"""
WITH {TARGETS_CTE}, {CLOSES_CTE}
SELECT instrument, created_by, investment, upside, actual_price, quantity, cost_basis, net_profit, pct_change,
       cost_basis > investment AS over_budget
FROM {valued(_TARGETS_BY_INVESTMENT, "investment")}
"""

TARGET_HIT_BACKTEST = f"""
WITH {TARGETS_CTE}, {CLOSES_CTE}
SELECT t.instrument, created_by, created_at, upside, actual_price AS start_price,
       if(upside >= actual_price, 'up', 'down') AS direction,
       min(c.quote_date) FILTER (if(upside >= actual_price, closing_price >= upside, closing_price <= upside))
           AS hit_date,
       arg_max(closing_price, c.quote_date) AS end_price,
       created_at + 90 <= (SELECT max(quote_date) FROM closes) AS matured
FROM ({_TARGETS_AT_PUBLICATION}) t
LEFT JOIN closes c ON c.instrument = t.instrument AND c.quote_date > created_at AND c.quote_date <= created_at + 90
WHERE actual_price IS NOT NULL
GROUP BY t.instrument, created_by, created_at, upside, actual_price
"""

ANALYST_SCORECARD = f"""
SELECT *, rank() OVER (ORDER BY hit_rate DESC) AS place
FROM (
    SELECT created_by, count(*) AS targets, count(DISTINCT instrument) AS instruments, count(hit_date) AS hits,
           count(hit_date) / count(*) AS hit_rate, avg(hit_date - created_at) AS mean_days_to_hit,
           median(abs(upside / end_price - 1)) AS median_error, median(upside / end_price) AS median_optimism
    FROM ({TARGET_HIT_BACKTEST}) WHERE matured AND end_price IS NOT NULL GROUP BY created_by
)
"""

ORDER_FLOW_AROUND_TARGETS = f"""
WITH {TARGETS_CTE}, {FILLS_CTE}
SELECT t.instrument, created_by, created_at,
       CAST(sum(if(fill_date < created_at AND buys, filled_quantity, 0)) AS BIGINT) AS bought_before,
       CAST(sum(if(fill_date < created_at AND NOT buys, filled_quantity, 0)) AS BIGINT) AS sold_before,
       count(DISTINCT account_id) FILTER (fill_date < created_at) AS accounts_before,
       CAST(sum(if(fill_date >= created_at AND buys, filled_quantity, 0)) AS BIGINT) AS bought_after,
       CAST(sum(if(fill_date >= created_at AND NOT buys, filled_quantity, 0)) AS BIGINT) AS sold_after,
       count(DISTINCT account_id) FILTER (fill_date >= created_at) AS accounts_after
FROM targets t
LEFT JOIN fills f ON f.instrument = t.instrument AND fill_date >= created_at - 7 AND fill_date < created_at + 7
GROUP BY t.instrument, created_by, created_at
"""
