"""DuckDB SQL for the `market` queries."""

from lotwise.queries.common_sql import CLOSES_CTE

QUOTE_GAP_FILL = f"""
WITH {CLOSES_CTE},
numbered AS (SELECT c.*, s.session_no FROM closes c JOIN sessions s ON s.session_date = c.quote_date),
grid AS (SELECT instrument, session_date, session_no FROM latest_closes CROSS JOIN sessions)
SELECT g.instrument, session_date, closing_price, quote_date AS source_date,
       g.session_no - c.session_no AS stale_sessions
FROM grid g ASOF JOIN numbered c ON c.instrument = g.instrument AND g.session_date >= c.quote_date
"""

ROLLING_RETURNS = f"""
WITH RECURSIVE {CLOSES_CTE},
windowed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY quote_date) AS n,
           avg(closing_price) OVER w AS mean, stddev_samp(daily_return) OVER w AS deviation
    FROM moves WINDOW w AS (PARTITION BY instrument ORDER BY quote_date ROWS 19 PRECEDING)
),
smoothed AS (
    SELECT instrument, n, closing_price AS smoothed_20 FROM windowed WHERE n = 1
    UNION ALL
    SELECT w.instrument, w.n, (2 * w.closing_price + 19 * s.smoothed_20) / 21
    FROM smoothed s JOIN windowed w ON w.instrument = s.instrument AND w.n = s.n + 1
)
SELECT instrument, quote_date, closing_price, daily_return, if(n >= 20, mean, NULL) AS average_20, smoothed_20,
       if(n > 20, deviation * sqrt(252), NULL) AS volatility_20
FROM windowed JOIN smoothed USING (instrument, n)
"""

MONTHLY_BARS = f"""
WITH {CLOSES_CTE}
SELECT instrument, CAST(date_trunc('month', quote_date) AS DATE) AS month, count(*) AS traded_days,
       arg_min(c.opening_price, quote_date) AS opening_price, max(c.max_price) AS max_price,
       min(c.min_price) AS min_price, arg_max(c.closing_price, quote_date) AS closing_price,
       CAST(sum(c.volume) AS BIGINT) AS volume, CAST(sum(c.transaction_number) AS BIGINT) AS transaction_number,
       sum(c.closing_price * c.volume) / sum(c.volume) AS weighted_close
FROM closes c WHERE c.volume > 0 GROUP BY ALL
"""

MAX_DRAWDOWN = f"""
WITH {CLOSES_CTE},
peaks AS (SELECT *, max(closing_price) OVER (PARTITION BY instrument ORDER BY quote_date) AS peak_price FROM closes),
troughs AS (
    SELECT instrument, peak_price, quote_date AS trough_date, closing_price AS trough_price FROM peaks
    QUALIFY row_number() OVER (PARTITION BY instrument ORDER BY closing_price / peak_price, quote_date) = 1
)
SELECT instrument, min(quote_date) FILTER (closing_price = peak_price) AS peak_date, peak_price, trough_date,
       trough_price, 1 - trough_price / peak_price AS drawdown,
       min(quote_date) FILTER (trough_price < peak_price AND quote_date > trough_date AND closing_price >= peak_price)
           AS recovery_date
FROM troughs JOIN closes USING (instrument) GROUP BY instrument, peak_price, trough_date, trough_price
"""

INSTRUMENT_BETA = f"""
WITH {CLOSES_CTE},
numbered AS (SELECT c.*, s.session_no FROM closes c JOIN sessions s ON s.session_date = c.quote_date),
paired AS (
    SELECT c.instrument, c.closing_price / p.closing_price - 1 AS own,
           avg(c.closing_price / p.closing_price - 1) OVER (PARTITION BY c.session_no) AS market
    FROM numbered c JOIN numbered p ON p.instrument = c.instrument AND p.session_no = c.session_no - 1
)
SELECT instrument, count(*) AS observations, covar_pop(own, market) / nullif(var_pop(market), 0) AS beta,
       if(var_pop(own) > 0 AND var_pop(market) > 0, corr(own, market), NULL) AS correlation
FROM paired GROUP BY instrument HAVING count(*) >= 30
"""
