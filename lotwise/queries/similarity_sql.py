"""DuckDB SQL for the queries of `similarity`. It compares all pairs."""

from lotwise.queries.common_sql import CLOSES_CTE, FILLS_CTE

SIMILAR_PORTFOLIOS = f"""
WITH {FILLS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY account_id) AS size FROM positions QUALIFY size >= 5)
SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON b.instrument = a.instrument AND a.account_id < b.account_id
GROUP BY a.account_id, b.account_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""

# Every qualifying pair, of which the query is allowed to miss a few.
ALL_CORRELATED_PAIRS = f"""
WITH {CLOSES_CTE},
dates AS (SELECT DISTINCT quote_date FROM moves WHERE daily_return IS NOT NULL),
listed AS (SELECT instrument FROM moves GROUP BY instrument HAVING count(daily_return) >= 50),
series AS (
    SELECT instrument, quote_date, coalesce(daily_return, 0) AS change
    FROM listed CROSS JOIN dates LEFT JOIN moves USING (instrument, quote_date)
)
SELECT a.instrument AS instrument_a, b.instrument AS instrument_b, corr(a.change, b.change) AS correlation
FROM series a JOIN series b ON b.quote_date = a.quote_date AND a.instrument < b.instrument
GROUP BY ALL HAVING correlation >= 0.8e0 AND isfinite(correlation)
"""
