"""Parse the exchange's daily workbooks: one sheet with a header row followed by one row per instrument."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from lotwise.functions.delimited import find_header_index
from lotwise.functions.parsing import first_matching_condition, parse_as
from lotwise.schemas import QUOTE_SCHEMA, SHEET_ROW_SCHEMA
from lotwise.sources.files import (
    ACCEPTED,
    FileLoadResult,
    file_metadata_columns,
    read_files,
)
from lotwise.sources.xls import unpack_sheets
from lotwise.storage.scratch import checkpoint

SHEET_NAME = "Worksheet"

# Polish and English header for each column. All 15 columns are required, under either name.
HEADERS = {
    "quote_date": ("Data", "date"),
    "instrument": ("Nazwa", "instrument"),
    "isin": ("ISIN", "isin"),
    "currency": ("Waluta", "currency"),
    "opening_price": ("Kurs otwarcia", "opening_price"),
    "max_price": ("Kurs max", "max_price"),
    "min_price": ("Kurs min", "min_price"),
    "closing_price": ("Kurs zamknięcia", "closing_price"),
    "price_change": ("Zmiana", "change"),
    "volume": ("Wolumen", "volume"),
    "transaction_number": ("Liczba Transakcji", "transaction_number"),
    "turnover": ("Obrót", "turnover"),
    "open_position_number": ("Liczba otwartych pozycji", "open_position_number"),
    "open_positions_value": ("Wartość otwartych pozycji", "open_positions_value"),
    "nominal_price": ("Cena nominalna", "nominal_price"),
}


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks in a folder, deriving `workbook_id` from each file name."""
    return read_files(spark, folder, "workbook_id")


def parse_sheet_rows(files_df: DataFrame) -> DataFrame:
    """Parse the data rows of every sheet with a complete header into 15 typed columns.

    `row_no` is 1-based and includes the header. Cells that fail to parse are null, and `row_error` holds the English
    header of the first invalid column.
    """
    return _validate_rows(files_df).filter(isnotnull("row_no")).drop("file_error")


def audit_workbooks(files_df: DataFrame) -> DataFrame:
    """Return one row per workbook with its `verdict`, first `error_row` and `error_column`, and `data_rows` count.

    Verdicts in order of precedence: 'unreadable', 'file', 'sheet', 'header', 'row', 'accepted'.
    """
    return _aggregate_verdicts(
        _validate_rows(files_df), file_metadata_columns(files_df)
    )


def load_workbooks(files_df: DataFrame) -> FileLoadResult:
    """Load quotes from workbooks in which every row is valid, along with the `audit_workbooks` verdicts."""
    metadata_cols = file_metadata_columns(files_df)
    validated_df = checkpoint(
        _validate_rows(files_df).select(
            *metadata_cols, "file_error", "row_no", "row_error", *QUOTE_SCHEMA
        )
    )
    quotes_df = validated_df.filter(isnotnull("row_no")).select(
        *metadata_cols, "row_no", *QUOTE_SCHEMA
    )
    return FileLoadResult.of(
        "workbook_id", quotes_df, _aggregate_verdicts(validated_df, metadata_cols)
    )


def _validate_rows(files_df: DataFrame) -> DataFrame:
    """Parse and validate each workbook's rows.

    A workbook without data rows keeps one row with a null `row_no`, so that it still gets a verdict.
    """
    metadata_cols = file_metadata_columns(files_df)
    header = get("texts", 0)
    header_indexes = struct(
        *(
            find_header_index(header, *names).alias(column)
            for column, names in HEADERS.items()
        )
    )
    missing_column = first_matching_condition(
        {column: col("index")[column].isNull() for column in HEADERS}
    )
    data_rows = when(
        isnull("file_error"), F.slice(arrays_zip("texts", "numbers"), 2, size("texts"))
    )
    typed_df = (
        unpack_sheets(files_df, SHEET_NAME)
        .withColumn("index", header_indexes)
        .withColumn(
            "file_error",
            coalesce("file_error", when(missing_column.isNotNull(), "header")),
        )
        .select(
            *metadata_cols,
            "file_error",
            "index",
            posexplode_outer(data_rows).alias("offset", "cells"),
        )
        .select(
            *metadata_cols,
            "file_error",
            (col("offset") + 2).alias("row_no"),
            *(
                _parse_cell(col("index")[column], dtype).alias(column)
                for column, dtype in SHEET_ROW_SCHEMA.items()
            ),
        )
    )
    parse_failures = {
        HEADERS[column][1]: isnull(column)
        for column, dtype in SHEET_ROW_SCHEMA.items()
        if dtype != "string"
    }
    return typed_df.withColumn(
        "row_error", when(isnotnull("row_no"), first_matching_condition(parse_failures))
    )


def _parse_cell(index: Column, dtype: str) -> Column:
    """Parse the cell at `index` as `dtype`.

    Numbers may come from numeric or text cells, and integer types truncate the fraction. Dates must be text.
    """
    parsed_text = parse_as(get("cells.texts", index), dtype)
    number = get("cells.numbers", index)
    if dtype == "date":
        return parsed_text
    if dtype == "string":
        integer = number.try_cast("bigint")
        return coalesce(
            parsed_text,
            when(integer == number, integer.cast("string")),
            number.cast("string"),
        )
    return coalesce(number.try_cast(dtype), parsed_text)


def _aggregate_verdicts(validated_df: DataFrame, metadata_cols: list[str]) -> DataFrame:
    error_location = when(isnotnull("row_error"), struct("row_no", "row_error"))
    return (
        validated_df.groupBy(*metadata_cols, "file_error")
        .agg(F.min(error_location).alias("fault"), count("row_no").alias("data_rows"))
        .select(
            *metadata_cols,
            coalesce(
                "file_error", when(isnotnull("fault"), "row"), lit(ACCEPTED)
            ).alias("verdict"),
            col("fault.row_no").alias("error_row"),
            col("fault.row_error").alias("error_column"),
            when(isnull("file_error"), col("data_rows")).alias("data_rows"),
        )
    )
