"""Jobs that ingest files and feeds into typed tables and quarantine invalid input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from lotwise.errors import InvalidInputError
from lotwise.operators.orders import (
    parse_and_validate_orders,
    rejected_orders,
    valid_orders,
)
from lotwise.operators.quotes import parse_and_validate_quotes
from lotwise.operators.revisions import merge_overlapping_exports
from lotwise.schemas import ORDER, QUOTE_SCHEMA
from lotwise.sinks.delimited import write_and_read_csv, write_csv
from lotwise.sources.csv_files import (
    QUOTE_LAYOUT,
    TARGET_LAYOUT,
    load_csv_files,
    read_csv_files,
)
from lotwise.sources.exports import load_exports, read_export_files
from lotwise.sources.files import FileLoadResult
from lotwise.sources.workbooks import load_workbooks, read_workbook_files
from lotwise.storage.scratch import checkpoint
from lotwise.storage.tables import replace_table
from lotwise.tariff import STANDARD_TARIFF, Tariff


def write_validation_results(
    load_result: FileLoadResult, output_folder: str, kind: str, strict: bool = False
) -> None:
    """Write the file validation results to the CSV tables `refused_<kind>` and `accepted_<kind>`.

    `refused_<kind>` lists each rejected file with its first error, and `accepted_<kind>` maps each accepted file's ID
    to its path. With `strict`, raise on the first rejected file instead.
    """
    if strict:
        load_result.require_all_accepted()
    write_csv(load_result.refused, f"{output_folder}/refused_{kind}")
    write_csv(load_result.accepted, f"{output_folder}/accepted_{kind}")


def write_orders(
    load_result: FileLoadResult, output_folder: str, strict: bool = False
) -> DataFrame:
    """Write loaded exports to `orders` and `refused_exports`, and return the written orders."""
    write_validation_results(load_result, output_folder, "exports", strict)
    return write_and_read_csv(
        load_result.rows.select("export_id", "account_id", "line_no", *ORDER),
        f"{output_folder}/orders",
    )


def ingest_orders(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
) -> DataFrame:
    """Load a folder of broker exports, all-or-nothing per file, and return the written orders.

    Writes the CSV tables `orders` and `refused_exports`. With `strict`, a rejected file fails the job before anything
    is written.
    """
    return write_orders(
        load_exports(read_export_files(spark, input_folder), tariff),
        output_folder,
        strict,
    )


def ingest_quotes(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Load a folder of exchange workbooks, all-or-nothing per file, and return the quotes with lineage columns.

    Writes the CSV tables `quotes`, whose first column is named `date`, and `refused_workbooks`. With `strict`, a
    rejected workbook fails the job before anything is written.
    """
    load_result = load_workbooks(read_workbook_files(spark, input_folder))
    write_validation_results(load_result, output_folder, "workbooks", strict)
    write_csv(
        load_result.rows.select(*QUOTE_SCHEMA).withColumnRenamed("quote_date", "date"),
        f"{output_folder}/quotes",
    )
    return load_result.rows.select("workbook_id", "row_no", *QUOTE_SCHEMA)


def ingest_target_files(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Load price target CSV files into the Parquet table `targets`, listing rejected files in `refused_targets`."""
    load_result = load_csv_files(read_csv_files(spark, input_folder), TARGET_LAYOUT)
    write_validation_results(load_result, output_folder, "targets", strict)
    return replace_table(load_result.rows.drop("path"), f"{output_folder}/targets")


def ingest_quote_files(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Load quote CSV files in either layout into the Parquet table `quotes_by_date`, and write `refused_quotes`."""
    load_result = load_csv_files(read_csv_files(spark, input_folder), QUOTE_LAYOUT)
    write_validation_results(load_result, output_folder, "quotes", strict)
    return replace_table(
        load_result.rows.drop("path"), f"{output_folder}/quotes_by_date", ["quote_date"]
    )


def split_order_messages(
    raw_orders: DataFrame, tariff: Tariff = STANDARD_TARIFF, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Validate order messages once, and return the typed orders and the deduplicated rejects.

    With `strict`, raise on the rejected message with the lowest `message_id` instead.
    """
    validated = _checkpoint_with_raw_rejects(
        parse_and_validate_orders(raw_orders.drop("received_at"), tariff), "first_error"
    )
    rejects = rejected_orders(validated).distinct()
    if strict and (first_reject := rejects.orderBy("message_id").first()):
        raise InvalidInputError(
            f"Order message {first_reject.message_id} is invalid: {first_reject.first_error}"
        )
    return valid_orders(validated), rejects


def split_quote_messages(raw_quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate quote messages once, and return the typed quotes and the deduplicated rejects."""
    validated = _checkpoint_with_raw_rejects(
        parse_and_validate_quotes(raw_quotes), "error"
    )
    rejects = (
        validated.filter(isnotnull("error"))
        .select("message_id", "error", "raw.*")
        .distinct()
    )
    return (
        validated.filter(isnull("error")).select("message_id", *QUOTE_SCHEMA),
        rejects,
    )


def ingest_order_messages(
    raw_orders: DataFrame,
    output_folder: str,
    tariff: Tariff = STANDARD_TARIFF,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run `split_order_messages` and write the rejects, with their raw fields, to the table `rejected_orders`."""
    orders, rejects = split_order_messages(raw_orders, tariff, strict)
    return orders, replace_table(rejects, f"{output_folder}/rejected_orders")


def build_order_history(
    exports: DataFrame, output_folder: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Merge each account's overlapping exports into the table `order_history`, which the profit report can read.

    `exports` has one row per file, with `export_id`, `account_id`, `received_at` and `content`. Rejected files are
    listed in `refused_exports`.
    """
    load_result = load_exports(
        exports.select("export_id", "account_id", "received_at", "content"), tariff
    )
    write_validation_results(load_result, output_folder, "exports")
    return replace_table(
        merge_overlapping_exports(load_result.rows), f"{output_folder}/order_history"
    )


def _checkpoint_with_raw_rejects(validated: DataFrame, error_column: str) -> DataFrame:
    """Checkpoint validated rows, keeping the raw fields only for rows with an error."""
    return checkpoint(
        validated.withColumn("raw", when(isnotnull(error_column), col("raw")))
    )
