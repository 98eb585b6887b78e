"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""


def round_cents_sql(amount: str) -> str:
    """Return SQL that rounds a double to cents, half to even."""
    return f"(round_even(({amount}) * 100, 0) / 100 + 0e0)"


def sum_money_sql(amount: str) -> str:
    """Return SQL that sums amounts exactly to 8 decimals and rounds the sum to cents. NaN and infinities propagate."""
    scaled_sum = f"sum(CASE WHEN isfinite({amount}) THEN CAST(round_even(({amount}) * 1e8, 0) AS HUGEINT) END)"
    non_finite_sum = f"sum(CASE WHEN NOT isfinite({amount}) THEN {amount} END)"
    return round_cents_sql(
        f"CAST(coalesce({scaled_sum}, 0) AS DOUBLE) / 1e8 + coalesce({non_finite_sum}, 0)"
    )


EXECUTED_PREDICATE = "status IN ('Filled', 'PartiallyFilled')"

FILLS_CTE = f"""
fills AS (
    SELECT *, order_side = 'Buy' AS buys, price * filled_quantity AS worth,
           CASE order_side WHEN 'Buy' THEN filled_quantity ELSE -filled_quantity END AS shares,
           CAST(submission_time AS DATE) AS fill_date
    FROM trade_orders
    WHERE {EXECUTED_PREDICATE} AND order_side IN ('Buy', 'Sell') AND instrument IS NOT NULL AND filled_quantity > 0
),
priced_fills AS (SELECT * FROM fills WHERE price > 0 AND isfinite(price)),
positions AS (
    SELECT account_id, instrument, CAST(sum(shares) AS BIGINT) AS held_quantity
    FROM fills GROUP BY account_id, instrument HAVING sum(shares) > 0
)"""

CLOSES_CTE = """
closes AS (
    SELECT * FROM quotes
    WHERE instrument IS NOT NULL AND quote_date IS NOT NULL AND closing_price > 0 AND isfinite(closing_price)
    QUALIFY row_number() OVER (PARTITION BY instrument, quote_date ORDER BY quote_id DESC) = 1
),
latest_closes AS (
    SELECT instrument, max(quote_date) AS quote_date, arg_max(closing_price, closes.quote_date) AS closing_price
    FROM closes GROUP BY instrument
),
sessions AS (
    SELECT quote_date AS session_date, row_number() OVER (ORDER BY quote_date) AS session_no
    FROM (SELECT DISTINCT quote_date FROM closes)
),
moves AS (
    SELECT instrument, quote_date, closing_price,
           closing_price / lag(closing_price) OVER (PARTITION BY instrument ORDER BY quote_date) - 1 AS daily_return
    FROM closes
)"""

TARGETS_CTE = """
targets AS (
    SELECT instrument, created_by, created_at, max(upside) AS upside
    FROM price_targets
    WHERE instrument IS NOT NULL AND created_by IS NOT NULL AND created_at IS NOT NULL
      AND upside > 0 AND isfinite(upside)
    GROUP BY instrument, created_by, created_at
),
current_targets AS (
    SELECT * FROM targets QUALIFY row_number() OVER (PARTITION BY instrument, created_by ORDER BY created_at DESC) = 1
)"""

MARKET_TIME_EXPR = "timezone('Europe/Warsaw', timezone('UTC', submission_time))"
