"""Table and file schemas, defined as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

BUY, SELL = "Buy", "Sell"
ORDER_STATUSES = (
    "Pending",
    "PartiallyFilled",
    "Filled",
    "Closed",
    "Cancelled",
    "Rejected",
    "Expired",
)
EXECUTED_STATUSES = ("Filled", "PartiallyFilled")

# Time zone for broker timestamps, exchange sessions and the tax year. Stored timestamps are UTC.
MARKET_TIMEZONE = "Europe/Warsaw"

# The ten string fields of a raw order, in the broker's column order.
RAW_ORDER_FIELDS = (
    "status",
    "instrument_symbol",
    "exchange",
    "side",
    "quantity",
    "filled_quantity",
    "price_limit",
    "currency",
    "activation_limit",
    "order_date",
)

ORDER = {
    "instrument": "string",
    "instrument_type": "string",
    "order_type": "string",
    "order_side": "string",
    "quantity": "bigint",
    "filled_quantity": "bigint",
    "price": "double",
    "commission": "double",
    "status": "string",
    "submission_time": "timestamp_ntz",
    "currency": "string",
    "exchange": "string",
}

# The broker provides no order ID, so ORDER_KEYS is the natural key. ORDER_STATE_COLUMNS change as an order settles.
ORDER_KEYS = (
    "account_id",
    "instrument",
    "order_side",
    "quantity",
    "price",
    "submission_time",
)
ORDER_STATE_COLUMNS = ("status", "filled_quantity", "commission")

POSITION_KEYS = ("account_id", "instrument")

QUOTE_NUMERIC_SCHEMA = {
    "opening_price": "double",
    "max_price": "double",
    "min_price": "double",
    "closing_price": "double",
    "volume": "bigint",
    "transaction_number": "bigint",
    "open_position_number": "bigint",
}
QUOTE_SCHEMA = {"quote_date": "date", "instrument": "string", **QUOTE_NUMERIC_SCHEMA}
QUOTE_KEYS = ("instrument", "quote_date")

# The fifteen columns of the exchange's daily quote sheet and their required types.
SHEET_ROW_SCHEMA = {
    "quote_date": "date",
    "instrument": "string",
    "isin": "string",
    "currency": "string",
    "opening_price": "double",
    "max_price": "double",
    "min_price": "double",
    "closing_price": "double",
    "price_change": "double",
    "volume": "bigint",
    "transaction_number": "bigint",
    "turnover": "double",
    "open_position_number": "bigint",
    "open_positions_value": "double",
    "nominal_price": "double",
}

# `upside` is the analyst's target price, not a gain.
TARGET_SCHEMA = {
    "instrument": "string",
    "upside": "double",
    "created_by": "string",
    "created_at": "date",
}
TARGET_KEYS = ("instrument", "created_by", "created_at")

_RECEIVED_AT_SCHEMA = {"received_at": "timestamp_ntz"}
_FILE_METADATA_SCHEMA = {"file_name": "string", **_RECEIVED_AT_SCHEMA}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "trade_orders": {
        "row_id": "bigint",
        "account_id": "bigint",
        **ORDER,
        "loaded_at": "timestamp_ntz",
    },
    "quotes": {"quote_id": "bigint", **QUOTE_SCHEMA},
    "price_targets": TARGET_SCHEMA,
    "raw_orders": {
        "message_id": "bigint",
        "account_id": "bigint",
        **dict.fromkeys(RAW_ORDER_FIELDS, "string"),
        **_RECEIVED_AT_SCHEMA,
    },
    "raw_quotes": {
        "message_id": "bigint",
        **dict.fromkeys(SHEET_ROW_SCHEMA, "string"),
        **_RECEIVED_AT_SCHEMA,
    },
    "broker_exports": {
        "export_id": "bigint",
        "account_id": "bigint",
        **_FILE_METADATA_SCHEMA,
        "content": "binary",
    },
    "quote_workbooks": {
        "workbook_id": "bigint",
        **_FILE_METADATA_SCHEMA,
        "content": "binary",
    },
    "csv_files": {
        "file_id": "bigint",
        "kind": "string",
        "account_id": "bigint",
        **_FILE_METADATA_SCHEMA,
        "content": "string",
    },
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
