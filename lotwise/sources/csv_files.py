"""Load semicolon-delimited UTF-8 files with a header row, where column order may differ between files.

Spark's CSV reader applies one schema to a whole directory and cannot number records or reject individual files.
Instead, records are split with column expressions and columns are resolved from each file's own header. A file may
span several rows, each a block that starts with the header and has the number of preceding records in `rows_before`.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    every,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from lotwise.functions.delimited import find_header_index, split_fields, split_records
from lotwise.functions.parsing import (
    DECIMAL_PATTERN,
    first_matching_condition,
    matches_fully,
    parse_as,
    parse_float,
)
from lotwise.functions.text import decode_utf_8, is_empty
from lotwise.operators.profit import REPORT_INPUT_COLUMNS
from lotwise.schemas import ORDER, QUOTE_SCHEMA, TARGET_SCHEMA, ColumnTypes
from lotwise.sources.csv_blocks import read_blocks
from lotwise.sources.files import (
    ACCEPTED,
    UNREADABLE,
    FileLoadResult,
    assign_file_ids,
    file_metadata_columns,
    repartition_lines,
)
from lotwise.sources.listing import Listing
from lotwise.storage.scratch import checkpoint


@dataclass(frozen=True)
class CsvLayout:
    """The columns to load. `headers` overrides a column's header name with candidates in order of preference."""

    columns: ColumnTypes
    headers: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    optional: Collection[str] = ()
    finite_only: bool = True

    def parse(self, name: str, text: Column) -> Column:
        """Parse `text` as the column's type, or null if invalid. NaN and infinities require `finite_only=False`."""
        dtype = self.columns[name]
        return (
            parse_float(text)
            if dtype == "double" and not self.finite_only
            else parse_as(text, dtype)
        )


ORDER_LAYOUT = CsvLayout({name: ORDER[name] for name in REPORT_INPUT_COLUMNS})
TARGET_LAYOUT = CsvLayout(TARGET_SCHEMA)
QUOTE_LAYOUT = CsvLayout(
    QUOTE_SCHEMA,
    {"quote_date": ("date", "market_data_downloaded_at")},
    ["open_position_number"],
)

# Candidate types for schema inference, narrowest first, mapped to their Spark type names.
_INFERRED_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
}


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder`, of any size, as blocks with a `file_id` derived from the file name."""
    listing = Listing.of(spark, folder)
    return read_blocks(listing, assign_file_ids(listing, "file_id"))


def audit_csv_files(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate files and return one row per file with its `verdict`, `error_row`, `error_column` and `records`.

    The verdict is 'unreadable', 'encoding', 'header' (a column is missing), 'accepted', or the error of the first
    invalid record: 'shape' (its field count differs from the header's) or 'value' (a field cannot be parsed).
    """
    return _aggregate_verdicts(
        _validate_records(files_df, layout), file_metadata_columns(files_df)
    )


def load_csv_files(files_df: DataFrame, layout: CsvLayout) -> FileLoadResult:
    """Load typed records from the files that pass validation, with a 1-based `row_no`. Empty fields are null."""
    metadata_columns = file_metadata_columns(files_df)
    validated_df = checkpoint(_validate_records(files_df, layout))
    records_df = validated_df.filter(col("row_no") > 0).select(
        *metadata_columns, "row_no", *layout.columns
    )
    return FileLoadResult.of(
        "file_id", records_df, _aggregate_verdicts(validated_df, metadata_columns)
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each file and column.

    Records whose field count differs from the header's are skipped.
    """
    is_header = col("row_no") == 0
    value = col("value")
    has_value = ~is_header & (value != "")
    cells_df = (
        _parse_fields(
            _parse_header(files_df.select("file_id", "content")), ["file_id", "width"]
        )
        .filter(array_size("fields") == col("width"))
        .select("file_id", "row_no", posexplode("fields").alias("offset", "value"))
    )
    type_checks = {
        name: parse_as(value, dtype).isNotNull()
        for name, dtype in _INFERRED_TYPES.items()
    }
    type_checks["double"] = matches_fully(value, DECIMAL_PATTERN)
    all_values_match = {
        name: every(when(has_value, check)) for name, check in type_checks.items()
    }
    return cells_df.groupBy("file_id", (col("offset") + 1).alias("column_no")).agg(
        F.max(when(is_header, value)).alias("column_name"),
        coalesce(first_matching_condition(all_values_match), lit("string")).alias(
            "inferred_type"
        ),
        count_if(has_value).alias("filled_values"),
        count_if(~is_header & (value == "")).alias("empty_values"),
    )


def _parse_header(files_df: DataFrame) -> DataFrame:
    return (
        files_df.withColumn("text", decode_utf_8(col("content")))
        .withColumn("records", split_records(col("text")))
        .withColumn("header", split_fields(get("records", 0)))
        .withColumn("width", array_size("header"))
    )


def _parse_fields(files_df: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Split every record into `fields`. The header is record 0, and a file without one keeps a row of nulls.

    Blocks are bounded in size, so each is parsed by the task that read it. Only whole files need repartitioning.
    """
    records_df = files_df.select(
        "*", posexplode_outer("records").alias("row_no", "record")
    )
    if "rows_before" in files_df.columns:
        row_no = col("row_no")
        records_df = records_df.withColumn(
            "row_no", when(row_no > 0, row_no + col("rows_before")).otherwise(row_no)
        )
    else:
        records_df = repartition_lines(
            records_df.select(*passthrough_columns, "row_no", "record"),
            "file_id",
            "row_no",
        )
    return records_df.select(
        *passthrough_columns, "row_no", split_fields(col("record")).alias("fields")
    )


def _validate_records(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    index = col("index")
    header_indexes = struct(
        *(
            find_header_index(col("header"), *layout.headers.get(name, [name])).alias(
                name
            )
            for name in layout.columns
        )
    )
    missing_column = first_matching_condition(
        {
            name: index[name].isNull()
            for name in layout.columns
            if name not in layout.optional
        }
    )
    file_error = first_matching_condition(
        {
            UNREADABLE: isnull("content"),
            "encoding": isnull("records"),
            "header": isnotnull("missing_column"),
        }
    )
    resolved_df = (
        _parse_header(files_df)
        .withColumn("index", header_indexes)
        .withColumn("missing_column", when(isnotnull("records"), missing_column))
        .withColumn("file_error", file_error)
    )

    file_columns = [*file_metadata_columns(files_df), "file_error", "missing_column"]
    raw_values = {name: get("fields", index[name]) for name in layout.columns}
    invalid_column = first_matching_condition(
        {name: ~is_empty(text) & isnull(name) for name, text in raw_values.items()}
    )
    is_malformed = array_size("fields") != col("width")
    return (
        _parse_fields(resolved_df, [*file_columns, "index", "width"])
        .withColumns(
            {name: layout.parse(name, text) for name, text in raw_values.items()}
        )
        .select(
            *file_columns,
            "row_no",
            is_malformed.alias("misshapen"),
            when(~is_malformed, invalid_column).alias("unreadable"),
            *layout.columns,
        )
    )


def _aggregate_verdicts(
    validated_df: DataFrame, metadata_columns: list[str]
) -> DataFrame:
    is_record = col("row_no") > 0
    is_invalid = (
        is_record & isnull("file_error") & (col("misshapen") | isnotnull("unreadable"))
    )
    record_error = when(col("fault.misshapen"), "shape").when(
        isnotnull("fault"), "value"
    )
    file_error_flags = {
        name: bool_or(col("file_error") == name)
        for name in (UNREADABLE, "encoding", "header")
    }
    is_decoded = ~col("verdict").isin(UNREADABLE, "encoding")
    return (
        validated_df.groupBy(*metadata_columns)
        .agg(
            first_matching_condition(file_error_flags).alias("file_error"),
            F.max("missing_column").alias("missing_column"),
            F.min(when(is_invalid, struct("row_no", "misshapen", "unreadable"))).alias(
                "fault"
            ),
            count_if(is_record).alias("records"),
        )
        .withColumn("verdict", coalesce("file_error", record_error, lit(ACCEPTED)))
        .select(
            *metadata_columns,
            "verdict",
            when(is_decoded, col("fault.row_no")).alias("error_row"),
            when(is_decoded, coalesce("missing_column", "fault.unreadable")).alias(
                "error_column"
            ),
            when(is_decoded, col("records")).otherwise(0).alias("records"),
        )
    )
