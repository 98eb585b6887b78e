"""DuckDB SQL for the `portfolios` queries. Money-weighted return is omitted because any IRR root is a valid result."""

from lotwise.queries.common_sql import CLOSES_CTE, FILLS_CTE, TARGETS_CTE

_VALUED = f"""
{FILLS_CTE}, {CLOSES_CTE},
valued AS (
    SELECT account_id, instrument, held_quantity * closing_price AS worth
    FROM positions JOIN latest_closes USING (instrument)
)"""

OPEN_POSITION_VALUATION = f"""
WITH {FILLS_CTE}, {CLOSES_CTE},
held AS (
    SELECT account_id, instrument, CAST(sum(shares) AS BIGINT) AS held_quantity,
           sum(worth + commission) FILTER (buys) / sum(filled_quantity) FILTER (buys) AS average_cost
    FROM priced_fills GROUP BY ALL HAVING sum(shares) > 0
)
SELECT account_id, instrument, held_quantity, average_cost, quote_date, closing_price,
       held_quantity * closing_price AS market_value, market_value - held_quantity * average_cost AS unrealised_gain,
       (unrealised_gain - greatest(market_value * 0.039e0, 5)) * 0.81e0 AS net_if_sold
FROM held LEFT JOIN latest_closes USING (instrument)
"""

PORTFOLIO_CONCENTRATION = f"""
WITH {_VALUED},
weighed AS (
    SELECT *, worth / sum(worth) OVER (PARTITION BY account_id) AS weight,
           row_number() OVER (PARTITION BY account_id ORDER BY worth DESC, instrument) AS place
    FROM valued
)
SELECT account_id, count(*) AS positions, sum(worth) AS market_value, arg_min(instrument, place) AS top_instrument,
       max(weight) AS top_weight, sum(weight) FILTER (place <= 5) AS top5_weight,
       1 / sum(weight * weight) AS effective_positions
FROM weighed GROUP BY account_id
"""

HOLDINGS_UPSIDE = f"""
WITH {FILLS_CTE}, {CLOSES_CTE}, {TARGETS_CTE},
votes AS (SELECT instrument, count(*) AS voters, median(upside) AS consensus FROM current_targets GROUP BY instrument)
SELECT account_id, instrument, held_quantity, coalesce(voters, 0) AS authors, consensus,
       held_quantity * closing_price AS market_value, held_quantity * consensus AS target_value,
       0.81e0 * ((target_value - greatest(target_value * 0.039e0, 5))
               - (market_value - greatest(market_value * 0.039e0, 5))) AS gain_from_waiting
FROM positions LEFT JOIN latest_closes USING (instrument) LEFT JOIN votes USING (instrument)
"""

DAILY_PORTFOLIO_VALUE = f"""
WITH {FILLS_CTE}, {CLOSES_CTE},
held AS (
    SELECT account_id, instrument, session_date, sum(shares) AS held_quantity
    FROM fills JOIN sessions ON fill_date <= session_date GROUP BY ALL HAVING sum(shares) > 0
)
SELECT account_id, session_date, count(*) AS positions, count(*) - count(closing_price) AS unpriced_positions,
       coalesce(sum(held_quantity * closing_price), 0) AS market_value
FROM held h ASOF LEFT JOIN closes c ON c.instrument = h.instrument AND h.session_date >= c.quote_date
GROUP BY account_id, session_date
"""

# Market value and cash flows per account and calendar day, limited to positions that can be valued on every day.
ACCOUNT_DAYS = f"""
WITH {FILLS_CTE}, {CLOSES_CTE},
trades AS (
    SELECT account_id, instrument, fill_date, sum(shares) AS net_shares,
           sum(if(buys, worth + commission, 0)) AS paid_in, sum(if(buys, 0, worth - commission)) AS paid_out
    FROM priced_fills WHERE fill_date <= (SELECT max(quote_date) FROM closes) GROUP BY ALL
),
calendar AS (
    SELECT account_id, instrument,
           CAST(unnest(generate_series(opened, (SELECT max(quote_date) FROM closes), INTERVAL 1 DAY)) AS DATE)
               AS fill_date
    FROM (SELECT account_id, instrument, min(fill_date) AS opened FROM trades GROUP BY ALL)
),
held AS (
    SELECT *, sum(net_shares) OVER (PARTITION BY account_id, instrument ORDER BY fill_date) AS held_quantity
    FROM calendar LEFT JOIN trades USING (account_id, instrument, fill_date)
),
measurable AS (
    SELECT h.*, c.closing_price
    FROM held h ASOF LEFT JOIN closes c ON c.instrument = h.instrument AND h.fill_date >= c.quote_date
    QUALIFY bool_and(held_quantity >= 0 AND closing_price IS NOT NULL) OVER (PARTITION BY account_id, h.instrument)
)
SELECT account_id, fill_date AS value_date, sum(held_quantity * closing_price) AS worth,
       coalesce(sum(paid_in), 0) AS paid_in, coalesce(sum(paid_out), 0) AS paid_out
FROM measurable GROUP BY account_id, fill_date
"""

TIME_WEIGHTED_RETURN = f"""
SELECT account_id, CAST(date_trunc('month', value_date) AS DATE) AS month, count(*) AS invested_days,
       product((worth + paid_out) / invested) AS growth
FROM (
    SELECT *, lag(worth, 1, 0) OVER (PARTITION BY account_id ORDER BY value_date) + paid_in AS invested
    FROM ({ACCOUNT_DAYS})
)
WHERE invested > 0 GROUP BY ALL
"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH {_VALUED},
dates AS (SELECT DISTINCT quote_date FROM moves WHERE daily_return IS NOT NULL),
losses AS (
    SELECT account_id, d.quote_date, sum(worth) AS total, 0 - sum(worth * coalesce(daily_return, 0)) AS loss
    FROM valued v CROSS JOIN dates d LEFT JOIN moves m ON m.instrument = v.instrument AND m.quote_date = d.quote_date
    GROUP BY ALL
),
worst AS (
    SELECT * FROM losses
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) <= (SELECT ceil(count(*) / 20) FROM dates)
)
SELECT account_id, max(total) AS market_value, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM worst GROUP BY account_id
"""
