"""Builders for synthetic rows with sensible defaults, so tests specify only the relevant fields."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import TABLE_SCHEMAS, ColumnTypes
from lotwise.sources.exports import HEADER

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULTS = {
    "trade_orders": {
        "account_id": 1,
        "instrument": "ALFA",
        "instrument_type": "Stock",
        "order_type": "Limit",
        "order_side": "Buy",
        "quantity": 10,
        "filled_quantity": 10,
        "price": 10.0,
        "commission": 5.0,
        "status": "Filled",
        "submission_time": datetime(2025, 1, 15, 9),
        "currency": "PLN",
        "exchange": "MAIN",
        "loaded_at": datetime(2025, 1, 16, 2),
    },
    "quotes": {
        "quote_date": date(2025, 1, 15),
        "instrument": "ALFA",
        "opening_price": 10.0,
        "max_price": 11.0,
        "min_price": 9.0,
        "closing_price": 10.0,
        "volume": 1000,
        "transaction_number": 10,
        "open_position_number": 0,
    },
    "price_targets": {
        "instrument": "ALFA",
        "upside": 12.0,
        "created_by": "desk",
        "created_at": date(2025, 1, 10),
    },
    "raw_orders": {
        "account_id": 1,
        "status": "Zrealizowane",
        "instrument_symbol": "ALFA",
        "exchange": "MAIN",
        "side": "K",
        "quantity": "10",
        "filled_quantity": "10",
        "price_limit": "10,00",
        "currency": "PLN",
        "activation_limit": "",
        "order_date": "15.01.2025 10:00:00",
        "received_at": datetime(2025, 1, 15, 10),
    },
    "raw_quotes": {
        **{
            name: "1"
            for name, data_type in TABLE_SCHEMAS["raw_quotes"].items()
            if data_type == "string"
        },
        "quote_date": "2025-01-15",
        "instrument": "ALFA",
        "received_at": datetime(2025, 1, 15, 18),
    },
    "broker_exports": {
        "account_id": 1,
        "file_name": "orders.csv",
        "received_at": datetime(2025, 2, 1),
    },
    "quote_workbooks": {"file_name": "quotes.xls", "received_at": datetime(2025, 2, 1)},
    "csv_files": {
        "kind": "targets",
        "file_name": "file.csv",
        "received_at": datetime(2025, 2, 1),
    },
}


def rows_to_arrow(schema: ColumnTypes, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the given schema."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named table in Arrow, filling in defaults. IDs default to the 1-based row number."""
    id_column = next(iter(TABLE_SCHEMAS[table_name]))
    rows_with_defaults = (
        {id_column: row_number, **_DEFAULTS[table_name], **row}
        for row_number, row in enumerate(rows, 1)
    )
    return rows_to_arrow(TABLE_SCHEMAS[table_name], rows_with_defaults)


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return _create_df(
        spark, make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def column(spark: SparkSession, data_type: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with a single column named `value`."""
    return _create_df(
        spark,
        rows_to_arrow({"value": data_type}, ({"value": value} for value in values)),
        {"value": data_type},
    )


def make_order_line(**overrides: str) -> str:
    """Build one order line of a broker export."""
    fields = {**_DEFAULTS["raw_orders"], **overrides}
    return ";".join(
        fields[name]
        for name, data_type in TABLE_SCHEMAS["raw_orders"].items()
        if data_type == "string"
    )


def make_export(*lines: str) -> bytes:
    """Build a broker export with a two-line preamble, so its first order is on line 4."""
    return "\r\n".join(["Zestawienie zleceń", "", HEADER, *lines, ""]).encode("cp1250")


def write_files(directory: Path, files: Mapping[str, bytes | str]) -> str:
    """Write files to a directory and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_csv_lines(directory: str) -> list[str]:
    """Read the lines of all CSV part files in path order, keeping only the first header."""
    parts = [
        part.read_text("utf-8").splitlines()
        for part in sorted(Path(directory).rglob("part-*"))
    ]
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]


def _create_df(
    spark: SparkSession, arrow_table: pa.Table, schema: ColumnTypes
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table,
        ", ".join(f"{name} {data_type}" for name, data_type in schema.items()),
    )
