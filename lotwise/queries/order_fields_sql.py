"""DuckDB SQL for the `order_fields` queries."""

_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _trim_sql(field: str) -> str:
    return rf"regexp_replace({field}, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a 64-bit integer, returning null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, returning null if invalid."""
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


_PRICE_TEXT_EXPR = f"replace({_trim_sql('r.price_limit')}, ',', '.')"
_PRICE_EXPR = f"""
CASE WHEN regexp_full_match({_PRICE_TEXT_EXPR}, '{_DECIMAL_PATTERN}|(?i:[+-]?(inf|infinity|nan))')
     THEN TRY_CAST({_PRICE_TEXT_EXPR} AS DOUBLE) END"""

# Warsaw is UTC+1, or UTC+2 during DST. A local time is valid if it round-trips through UTC with exactly one offset.
VALIDATED_ORDERS_CTE = rf"""
parsed_orders AS (
    SELECT message_id, account_id, r AS raw,
           nullif(instrument_symbol, '') AS instrument, 'Stock' AS instrument_type,
           CASE WHEN activation_limit <> '' THEN 'StopLimit' WHEN price_limit <> '' THEN 'Limit' END AS order_type,
           CASE upper({_trim_sql("side")}) WHEN 'K' THEN 'Buy' WHEN 'S' THEN 'Sell' END AS order_side,
           {parse_integer_sql(_trim_sql("r.quantity"))} AS quantity,
           {parse_integer_sql(_trim_sql("r.filled_quantity"))} AS filled_quantity,
           {_PRICE_EXPR} AS price,
           CASE lower({_trim_sql("r.status")})
               WHEN 'przyjęte' THEN 'Pending' WHEN 'zamknięte' THEN 'Closed' WHEN 'zrealizowane' THEN 'Filled'
               WHEN 'anulowane' THEN 'Cancelled' WHEN 'odrzucone' THEN 'Rejected' END AS status,
           CASE WHEN regexp_full_match(order_date, '\d\d?\.\d\d?\.\d\d\d\d \d\d?:\d\d?:\d\d?')
                THEN try_strptime(order_date, '%d.%m.%Y %H:%M:%S') END AS local_time,
           nullif(r.currency, '') AS currency, nullif(r.exchange, '') AS exchange,
           coalesce(price_limit, '') = '' AS unpriced
    FROM raw_orders r
),
zoned_orders AS (
    SELECT *, timezone('Europe/Warsaw', timezone('UTC', local_time - INTERVAL 1 HOUR)) = local_time AS winter,
              timezone('Europe/Warsaw', timezone('UTC', local_time - INTERVAL 2 HOUR)) = local_time AS summer
    FROM parsed_orders
),
timed_orders AS (
    SELECT *, CASE WHEN winter <> summer THEN local_time - to_hours(if(winter, 1, 2)) END AS submission_time,
           CASE WHEN local_time IS NULL THEN 'unreadable' WHEN winter AND summer THEN 'ambiguous'
                WHEN NOT (winter OR summer) THEN 'skipped' END AS time_problem,
           CASE WHEN price * filled_quantity IS NOT NULL
                THEN greatest(price * filled_quantity * 0.039e0, 5e0) END AS commission
    FROM zoned_orders
),
checked_orders AS (
    SELECT *, concat_ws(',',
        if(order_type IS NULL, 'type', NULL), if(order_side IS NULL, 'side', NULL),
        if(quantity IS NULL, 'quantity', NULL), if(filled_quantity IS NULL, 'filled_quantity', NULL),
        if(price IS NULL AND NOT unpriced, 'price', NULL), if(unpriced, 'commission', NULL),
        if(status IS NULL, 'status', NULL), if(time_problem IS NOT NULL, 'time', NULL)) AS errors
    FROM timed_orders
),
valid_orders AS (
    SELECT message_id, account_id, instrument, instrument_type, order_type, order_side, quantity, filled_quantity,
           price, commission, status, submission_time, currency, exchange
    FROM checked_orders WHERE errors = ''
)"""


def _build_parsed_fields_query(raw_fields: list[str], parsed_columns: str) -> str:
    raw_columns = ", ".join(f"raw.{name} AS raw_{name}" for name in raw_fields)
    return f"WITH {VALIDATED_ORDERS_CTE} SELECT message_id, {raw_columns}, {parsed_columns} FROM checked_orders"


ORDER_QUANTITIES = _build_parsed_fields_query(
    ["quantity", "filled_quantity"], "quantity, filled_quantity"
)
ORDER_STATUS = _build_parsed_fields_query(["status"], "status")
ORDER_LOCAL_TIME = _build_parsed_fields_query(["order_date"], "local_time")
ORDER_TIME_UTC = _build_parsed_fields_query(
    ["order_date"], "submission_time, time_problem"
)
ORDER_SIDE = _build_parsed_fields_query(["side"], "order_side")
ORDER_TYPE = _build_parsed_fields_query(
    ["price_limit", "activation_limit"], "order_type"
)
ORDER_PRICE = _build_parsed_fields_query(["price_limit"], "price")
ORDER_COMMISSION = _build_parsed_fields_query(
    ["price_limit", "filled_quantity"], "commission"
)
