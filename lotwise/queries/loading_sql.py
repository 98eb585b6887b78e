"""DuckDB reference SQL for the queries in `loading` that read feeds rather than files."""

from lotwise.queries.order_fields_sql import (
    VALIDATED_ORDERS_CTE,
    parse_decimal_sql,
    parse_integer_sql,
)

NORMALIZE_ORDERS = f"WITH {VALIDATED_ORDERS_CTE} SELECT * FROM valid_orders"

WRITE_NORMALIZED_CSV = NORMALIZE_ORDERS

VALIDATE_ORDERS = f"""
WITH {VALIDATED_ORDERS_CTE}
SELECT DISTINCT message_id, account_id, split_part(errors, ',', 1) AS first_error, errors, time_problem
FROM checked_orders WHERE errors <> ''
"""

NORMALIZE_QUOTES = rf"""
WITH typed AS (
    SELECT DISTINCT message_id,
           CASE WHEN regexp_full_match(r.quote_date, '\d\d\d\d-\d\d-\d\d')
                THEN TRY_CAST(r.quote_date AS DATE) END AS quote_date,
           nullif(r.instrument, '') AS instrument,
           {parse_decimal_sql("r.opening_price")} AS opening_price,
           {parse_decimal_sql("r.max_price")} AS max_price,
           {parse_decimal_sql("r.min_price")} AS min_price,
           {parse_decimal_sql("r.closing_price")} AS closing_price,
           {parse_decimal_sql("r.price_change")} AS price_change,
           {parse_integer_sql("r.volume")} AS volume,
           {parse_integer_sql("r.transaction_number")} AS transaction_number,
           {parse_decimal_sql("r.turnover")} AS turnover,
           {parse_integer_sql("r.open_position_number")} AS open_position_number,
           {parse_decimal_sql("r.open_positions_value")} AS open_positions_value,
           {parse_decimal_sql("r.nominal_price")} AS nominal_price
    FROM raw_quotes r
),
judged AS (
    SELECT message_id, CASE
        WHEN quote_date IS NULL THEN 'quote_date' WHEN opening_price IS NULL THEN 'opening_price'
        WHEN max_price IS NULL THEN 'max_price' WHEN min_price IS NULL THEN 'min_price'
        WHEN closing_price IS NULL THEN 'closing_price' WHEN price_change IS NULL THEN 'price_change'
        WHEN volume IS NULL THEN 'volume' WHEN transaction_number IS NULL THEN 'transaction_number'
        WHEN turnover IS NULL THEN 'turnover' WHEN open_position_number IS NULL THEN 'open_position_number'
        WHEN open_positions_value IS NULL THEN 'open_positions_value' WHEN nominal_price IS NULL THEN 'nominal_price'
    END AS error
    FROM typed
)
SELECT j.message_id, j.error, quote_date, instrument, opening_price, max_price, min_price, closing_price,
       volume, transaction_number, open_position_number
FROM judged j LEFT JOIN typed t ON t.message_id = j.message_id AND j.error IS NULL
"""
