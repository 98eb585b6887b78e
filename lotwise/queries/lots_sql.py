"""DuckDB SQL for the `lots` queries. A recursive CTE processes each position's fills sequentially."""

from lotwise.queries.common_sql import FILLS_CTE, MARKET_TIME_EXPR

_RUNNING_COST_CTE = f"""
{FILLS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account_id, instrument ORDER BY submission_time, row_id) AS n
    FROM priced_fills
),
walk AS (
    SELECT DISTINCT account_id, instrument, 0::BIGINT AS n, 0::BIGINT AS held, 0e0 AS average, 0::BIGINT AS covered
    FROM numbered
    UNION ALL
    SELECT f.account_id, f.instrument, f.n, greatest(w.held + f.shares, 0),
           if(f.buys, (w.held * w.average + f.worth + f.commission) / (w.held + f.filled_quantity), w.average),
           if(f.buys, 0, least(w.held, f.filled_quantity))
    FROM walk w JOIN numbered f ON f.account_id = w.account_id AND f.instrument = w.instrument AND f.n = w.n + 1
),
walked AS (
    SELECT *, if(covered > 0, covered * (price - commission / filled_quantity - average), 0) AS realised_gain
    FROM numbered JOIN walk USING (account_id, instrument, n)
)"""

RUNNING_AVERAGE_COST = f"""
WITH RECURSIVE {_RUNNING_COST_CTE}
SELECT row_id, account_id, instrument, order_side, held AS held_quantity, if(held > 0, average, NULL) AS average_cost,
       covered AS covered_quantity, realised_gain
FROM walked
"""

FIFO_LOT_MATCHING = f"""
WITH RECURSIVE {_RUNNING_COST_CTE},
ranges AS (
    SELECT *, sum(if(buys, filled_quantity, covered)) OVER (PARTITION BY account_id, instrument, buys ORDER BY n) AS top
    FROM walked
),
matches AS (
    SELECT s.row_id AS sell_row_id, b.row_id AS buy_row_id,
           least(s.top, b.top) - greatest(s.top - s.covered, b.top - b.filled_quantity) AS taken
    FROM ranges s JOIN ranges b ON b.account_id = s.account_id AND b.instrument = s.instrument
    WHERE b.buys AND NOT s.buys
    UNION ALL SELECT row_id, NULL, filled_quantity - covered FROM walked WHERE NOT buys
)
SELECT sell_row_id, buy_row_id, s.account_id, s.instrument, CAST(taken AS BIGINT) AS quantity,
       taken * (b.price + b.commission / b.filled_quantity) AS cost,
       taken * (s.price - s.commission / s.filled_quantity) AS proceeds,
       (epoch_us(s.submission_time) - epoch_us(b.submission_time)) // 86400000000 AS held_days
FROM matches JOIN numbered s ON s.row_id = sell_row_id LEFT JOIN numbered b ON b.row_id = buy_row_id
WHERE taken > 0
"""

YEARLY_TAX_STATEMENT = f"""
WITH RECURSIVE {_RUNNING_COST_CTE},
gains AS (
    SELECT account_id, CAST(year({MARKET_TIME_EXPR}) AS INTEGER) AS tax_year, count(*) AS sells,
           CAST(sum(filled_quantity - covered) AS BIGINT) AS uncovered_quantity, sum(realised_gain) AS gain
    FROM walked WHERE NOT buys GROUP BY ALL
),
tax_years AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY tax_year) AS n FROM gains),
losses AS (
    SELECT DISTINCT account_id, 1::BIGINT AS n, 0e0 AS brought FROM tax_years
    UNION ALL
    SELECT account_id, n + 1, greatest(brought - gain, 0) FROM losses JOIN tax_years USING (account_id, n)
)
SELECT account_id, tax_year, sells, uncovered_quantity, gain, brought AS loss_brought_forward,
       greatest(gain - brought, 0) AS taxable, greatest(brought - gain, 0) AS loss_carried_forward,
       0.19e0 * taxable AS tax_due
FROM tax_years JOIN losses USING (account_id, n)
"""

OVERSELL_DETECTION = f"""
WITH {FILLS_CTE},
balances AS (
    SELECT *, sum(shares) OVER w AS balance, row_number() OVER w AS n, lead(submission_time) OVER w AS next_time
    FROM fills WINDOW w AS (PARTITION BY account_id, instrument ORDER BY submission_time, row_id)
),
spells AS (
    SELECT *, n - row_number() OVER (PARTITION BY account_id, instrument ORDER BY n) AS spell
    FROM balances WHERE balance < 0
)
SELECT arg_min(row_id, n) AS first_row_id, account_id, instrument, min(submission_time) AS started_at,
       last(next_time ORDER BY n) AS covered_at, count(*) AS fills, CAST(-min(balance) AS BIGINT) AS deepest_shortfall
FROM spells GROUP BY account_id, instrument, spell
"""
