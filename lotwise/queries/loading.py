"""Queries that read, parse and validate the stored files and feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.operators import orders
from lotwise.operators.profit import REPORT_INPUT_COLUMNS
from lotwise.operators.quotes import parse_and_validate_quotes
from lotwise.plans.ingest import build_order_history, ingest_order_messages
from lotwise.schemas import ORDER, ORDER_KEYS, ORDER_STATE_COLUMNS, QUOTE_SCHEMA
from lotwise.sinks.delimited import write_and_read_csv
from lotwise.sources import csv_files, exports, workbooks
from lotwise.sources.tables import read_table
from lotwise.storage.scratch import create_scratch_folder


def scan_broker_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker export to text, returning null if the bytes are invalid for the file's encoding."""
    return exports.decode_exports(_read_exports(spark, data_dir))


def strip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines that follow each export's header."""
    return exports.order_lines(_read_exports(spark, data_dir).drop("account_id"))


def export_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line in the exports, split into fields if it has exactly ten."""
    return exports.split_order_lines(strip_preamble(spark, data_dir))


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed (ten-field) export lines into raw orders, with their export and account IDs."""
    lines = exports.split_order_lines(
        exports.order_lines(_read_exports(spark, data_dir))
    )
    return lines.filter(col("well_formed")).drop("well_formed")


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker export's validation result, with the line of the first error that prevents loading."""
    return exports.audit_exports(_read_exports(spark, data_dir))


def export_overlap_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's overlapping exports into a single deduplicated order history."""
    history = build_order_history(
        read_table(spark, data_dir, "broker_exports"),
        create_scratch_folder(spark, "history"),
    )
    return history.select(
        "export_id", "line_no", *ORDER_KEYS, *ORDER_STATE_COLUMNS, "files_seen"
    )


def scan_quote_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exchange workbook row into fifteen typed columns, and report its first unparseable cell."""
    return workbooks.parse_sheet_rows(_read_workbooks(spark, data_dir))


def workbook_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation result, distinguishing file, sheet, header and row errors."""
    return workbooks.audit_workbooks(_read_workbooks(spark, data_dir))


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalised order files into one typed table. Columns the profit report does not need are optional."""
    files = _read_csv_files(spark, data_dir, "orders").select(
        "file_id", "account_id", "content"
    )
    return csv_files.load_csv_files(
        files, csv_files.CsvLayout(ORDER, optional=ORDER.keys() - REPORT_INPUT_COLUMNS)
    ).rows


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order, target and quote CSV file's validation result, with the record and column that failed."""
    layouts = {
        "orders": csv_files.ORDER_LAYOUT,
        "targets": csv_files.TARGET_LAYOUT,
        "quotes": csv_files.QUOTE_LAYOUT,
    }
    audits = (
        csv_files.audit_csv_files(
            _read_csv_files(spark, data_dir, kind).select("file_id", "kind", "content"),
            layout,
        )
        for kind, layout in layouts.items()
    )
    return reduce(DataFrame.unionByName, audits)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file, to help detect schema drift."""
    return csv_files.infer_column_types(read_table(spark, data_dir, "csv_files"))


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order messages as typed orders. Invalid messages are quarantined."""
    typed_orders, _ = ingest_order_messages(
        read_table(spark, data_dir, "raw_orders"),
        create_scratch_folder(spark, "orders"),
    )
    return typed_orders


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined order messages, each with its first error and full list of errors."""
    _, rejects = ingest_order_messages(
        read_table(spark, data_dir, "raw_orders"),
        create_scratch_folder(spark, "orders"),
    )
    return rejects.select("message_id", "account_id", *orders.VALIDATION_COLUMNS)


def write_normalized_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the valid order messages, write them as CSV and read them back."""
    typed_orders = orders.normalize_orders(
        read_table(spark, data_dir, "raw_orders").drop("received_at")
    )
    return write_and_read_csv(
        typed_orders, f"{create_scratch_folder(spark, 'normalized')}/orders"
    )


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quote message with its typed values or the name of its first unparseable field."""
    return (
        parse_and_validate_quotes(read_table(spark, data_dir, "raw_quotes"))
        .select("message_id", "error", *QUOTE_SCHEMA)
        .distinct()
    )


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "broker_exports").select(
        "export_id", "account_id", "content"
    )


def _read_csv_files(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_files").filter(col("kind") == kind)


def _read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_workbooks").select(
        "workbook_id", "content"
    )
