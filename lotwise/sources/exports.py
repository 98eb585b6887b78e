"""Load broker order history exports: Windows-1250 text with a free-form preamble, a header and one order per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    count,
    exists,
    isnotnull,
    lit,
    posexplode_outer,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from lotwise.functions.delimited import LINE_END, join_quoted_lines, split_fields
from lotwise.functions.text import (
    NO_BREAK_SPACE,
    WHITE_SPACE,
    convert_to_windows_1250,
    decode_by_bom,
    decode_windows_1250,
    empty_as_null,
    has_byte_order_mark,
    strip,
)
from lotwise.operators.orders import parse_and_validate_orders
from lotwise.relational.shaping import with_pushdown_barrier
from lotwise.schemas import ORDER, RAW_ORDER_FIELDS
from lotwise.sources.files import (
    ACCEPTED,
    UNREADABLE,
    FileLoadResult,
    file_metadata_columns,
    read_files,
    repartition_lines,
    stream_files,
)
from lotwise.storage.scratch import checkpoint
from lotwise.tariff import STANDARD_TARIFF, Tariff

# The header line that ends the preamble, exactly as the broker spells it.
HEADER = "Stan;Papier;Giełda;K/S;Liczba zlecona;Liczba zrealizowana;Limit ceny;Walute;Limit aktywacji;Data zlecenia"


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export files in `folder`, with `export_id` and `account_id` derived from their paths."""
    return read_files(spark, folder, "export_id", ["account_id"])


def stream_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new export files from `folder`, with the same schema as `read_export_files`."""
    return stream_files(spark, folder, "export_id", ["account_id"])


def decode_exports(files_df: DataFrame) -> DataFrame:
    """Replace each file's `content` with its decoded `text`, which is null if decoding fails."""
    return files_df.select(
        *file_metadata_columns(files_df),
        decode_windows_1250(col("content")).alias("text"),
    )


def order_lines(files_df: DataFrame) -> DataFrame:
    """Return the cleaned, non-empty lines after each file's header. Quoted fields keep their line breaks.

    `line_no` is the 1-based physical line number in the file at which each `line` starts.
    """
    return (
        with_pushdown_barrier(_explode_lines(files_df))
        .filter(isnotnull("line"))
        .drop("file_error")
    )


def split_order_lines(lines_df: DataFrame) -> DataFrame:
    """Split `line` into the ten raw fields. They are null unless the line is `well_formed` (has exactly ten)."""
    fields = col("fields")
    well_formed = col("well_formed")
    return (
        lines_df.withColumn("fields", split_fields(col("line")))
        .withColumn("well_formed", array_size(fields) == len(RAW_ORDER_FIELDS))
        .withColumns(
            {
                name: when(well_formed, fields[index])
                for index, name in enumerate(RAW_ORDER_FIELDS)
            }
        )
        .drop("line", "fields")
    )


def audit_exports(files_df: DataFrame) -> DataFrame:
    """Validate exports and return one row per file with its `verdict`, `error_line`, `order_lines` and `bad_lines`.

    In order of precedence, the verdict is 'unreadable', 'encoding', 'header', 'shape' (a line without exactly ten
    fields), the first error of the earliest invalid line, or 'accepted'.
    """
    return _aggregate_verdicts(
        _validate_lines(files_df, STANDARD_TARIFF), file_metadata_columns(files_df)
    )


def load_exports(
    files_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> FileLoadResult:
    """Load typed orders from the files in which every line is valid, along with the `audit_exports` verdicts."""
    metadata_columns = file_metadata_columns(files_df)
    validated_df = checkpoint(_validate_lines(files_df, tariff))
    orders_df = validated_df.filter(col("well_formed")).select(
        *metadata_columns, "line_no", *ORDER
    )
    return FileLoadResult.of(
        "export_id", orders_df, _aggregate_verdicts(validated_df, metadata_columns)
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line after the header, null if empty. A file with no lines keeps one row for its verdict.

    The task that reads a file only splits it. The slow charset conversion runs per line, after repartitioning.
    """
    metadata_columns = file_metadata_columns(files_df)
    content, has_bom, lines, header_no = map(
        col, ("content", "marked", "lines", "header_no")
    )
    header = when(has_bom, HEADER).otherwise(HEADER.encode("cp1250").decode("latin-1"))
    file_error = (
        when(content.isNull(), UNREADABLE)
        .when(lines.isNull(), "encoding")
        .when(header_no == 0, "header")
    )
    numbered_df = (
        files_df.withColumns(
            {
                "marked": has_byte_order_mark(content),
                "lines": split(decode_by_bom(content), LINE_END),
            }
        )
        .withColumn("header_no", array_position(lines, header).cast("int"))
        .withColumn("file_error", file_error)
        .withColumn(
            "body", when(header_no > 0, F.slice(lines, header_no + 1, size(lines)))
        )
        .withColumn("body", _merge_multiline_records(col("body"), has_bom))
        .select(
            *metadata_columns,
            "file_error",
            has_bom,
            header_no,
            posexplode_outer("body").alias("offset", "line"),
        )
        .withColumn("line_no", header_no + col("offset") + 1)
    )
    line = col("line")
    return (
        repartition_lines(numbered_df, "export_id", "line_no")
        .withColumn(
            "line",
            replace(
                convert_to_windows_1250(line, has_bom), lit(NO_BREAK_SPACE), lit(" ")
            ),
        )
        .withColumn("line", when(line.contains("\n"), line).otherwise(strip(line)))
        .select(
            *metadata_columns,
            "file_error",
            "line_no",
            empty_as_null(line).alias("line"),
        )
    )


def _merge_multiline_records(lines: Column, has_bom: Column) -> Column:
    """Merge lines spanned by a quoted field. Lines must be trimmed first to tell whether a quote opens a field."""
    # Text without a BOM is still Latin-1 here, where the Windows-1250 ellipsis byte (0x85) counts as whitespace.
    whitespace = when(has_bom, WHITE_SPACE).otherwise(WHITE_SPACE.replace("\x85", ""))
    merged_lines = join_quoted_lines(
        transform(lines, lambda line: btrim(line, whitespace))
    )
    return when(exists(lines, lambda line: line.contains('"')), merged_lines).otherwise(
        lines
    )


def _validate_lines(files_df: DataFrame, tariff: Tariff) -> DataFrame:
    well_formed = col("well_formed")
    line_error = when(well_formed, col("first_error")).when(~well_formed, "shape")
    return parse_and_validate_orders(
        split_order_lines(_explode_lines(files_df)), tariff
    ).select(
        *file_metadata_columns(files_df),
        "file_error",
        "line_no",
        well_formed,
        line_error.alias("line_error"),
        *ORDER,
    )


def _aggregate_verdicts(
    validated_df: DataFrame, metadata_columns: list[str]
) -> DataFrame:
    # False sorts first, so a malformed line takes precedence over an earlier line with an invalid value.
    error_details = when(
        isnotnull("line_error"), struct("well_formed", "line_no", "line_error")
    )
    return (
        validated_df.groupBy(*metadata_columns, "file_error")
        .agg(
            F.min(error_details).alias("fault"),
            count("well_formed").alias("order_lines"),
            count("line_error").alias("bad_lines"),
        )
        .select(
            *metadata_columns,
            coalesce("file_error", "fault.line_error", lit(ACCEPTED)).alias("verdict"),
            col("fault.line_no").alias("error_line"),
            "order_lines",
            "bad_lines",
        )
    )
