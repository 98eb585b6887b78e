"""Per-portfolio text profit reports: a header with the period and totals, followed by the instrument table.

To avoid creating millions of small files, reports are by default grouped into one bucket per shuffle partition.
A bucket is a directory like `volume=3-of-8` with a single file, in which each report is stored contiguously after
a delimiter line like `### {"account_id":7}`. With `file_per_report`, each report gets a directory like
`account_id=7` instead. `find_report` looks up a single report in either layout.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    instr,
    lit,
    ltrim,
    pmod,
    size,
    substr,
    substring_index,
    transform,
    xxhash64,
)

from lotwise.functions.delimited import (
    SEPARATOR,
    quote_field,
    split_fields,
    split_records,
)
from lotwise.functions.times import format_timestamp
from lotwise.operators.profit import REPORT_METRICS, portfolio_totals
from lotwise.session import get_shuffle_partitions
from lotwise.storage.folders import list_child_names, exists

# Template for the report text that precedes the instrument table.
REPORT_HEADER_TEMPLATE = """--- Profit Report ---

        Trade from %s UTC to %s UTC

        Commission: %s

        Tax: %s

        Net Profit: %s


"""
TABLE_HEADER = SEPARATOR.join(["instrument", *REPORT_METRICS])

_REPORT_HEADER_LINES = 5
_VOLUME_COLUMN = "volume"


def write_reports(
    ledger_df: DataFrame, path: str, key: str, file_per_report: bool = False
) -> None:
    """Overwrite `path` with one report per distinct value of the ledger's integer column `key`.

    Reports are never assembled in memory: their lines are rows, which are sorted and streamed to the file.
    """
    report_header = format_string(
        REPORT_HEADER_TEMPLATE + TABLE_HEADER,
        *(format_timestamp(col(name)) for name in ("period_start", "period_end")),
        *(
            _amount_text(col(name))
            for name in ("commission_total", "tax_amount_total", "net_profit_total")
        ),
    )
    if not file_per_report:
        report_header = format_string(
            "%s%s}\n%s", lit(_report_delimiter(key)), key, report_header
        )
    dtypes = dict(ledger_df.dtypes)
    metrics = (
        _amount_text(col(name)) if dtypes[name] == "double" else col(name)
        for name in REPORT_METRICS
    )
    record = concat_ws(SEPARATOR, quote_field(col("instrument")), *metrics)

    headers_df = portfolio_totals(ledger_df, [key]).select(
        key, lit(0).alias("section"), report_header.alias("value")
    )
    records_df = ledger_df.select(
        key, lit(1).alias("section"), "instrument", record.alias("value")
    )
    lines_df = records_df.unionByName(headers_df, allowMissingColumns=True)
    if file_per_report:
        partition_column = key
        lines_df = lines_df.repartition(key)
    else:
        partition_column = _VOLUME_COLUMN
        num_buckets = get_shuffle_partitions(ledger_df.sparkSession)
        lines_df = lines_df.repartitionById(
            num_buckets, _bucket_id(col(key), num_buckets)
        )
        lines_df = lines_df.withColumn(
            _VOLUME_COLUMN, _bucket_name(col(key), num_buckets)
        )
    (
        lines_df.sortWithinPartitions(partition_column, key, "section", "instrument")
        .select(partition_column, "value")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 0)
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
        .text(path)
    )


def read_reports(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Return the `key` and full `text` of every report at `path`."""
    if _get_bucket_count(spark, path) is None:
        files_df = spark.read.schema(f"value string, {key} bigint").text(
            path, wholetext=True
        )
        return files_df.select(key, col("value").alias("text"))
    return _read_report_buckets(spark, path, key).drop(_VOLUME_COLUMN)


def find_report(spark: SparkSession, path: str, key: str, value: int) -> str | None:
    """Return one portfolio's report text, or None if not found. Only the file containing it is read."""
    if exists(spark, f"{path}/{key}={value}"):
        return spark.read.text(f"{path}/{key}={value}", wholetext=True).first().value
    num_buckets = _get_bucket_count(spark, path)
    if num_buckets is None:
        return None
    bucket_df = _read_report_buckets(spark, path, key).filter(
        col(_VOLUME_COLUMN) == _bucket_name(lit(value), num_buckets)
    )
    report = bucket_df.filter(col(key) == value).first()
    return None if report is None else report.text


def describe_reports(reports_df: DataFrame, key: str) -> DataFrame:
    """Parse each report from `read_reports` into its period, totals, table header and ordered instruments."""
    lines = col("lines")
    table_rows = F.slice(lines, _REPORT_HEADER_LINES + 2, size(lines))

    def parse_amount(line_index: int) -> Column:
        return substring_index(lines[line_index], ": ", -1).cast("double")

    return reports_df.withColumn("lines", split_records(col("text"))).select(
        key,
        ltrim(lines[1]).alias("period_line"),
        parse_amount(2).alias("commission"),
        parse_amount(3).alias("tax"),
        parse_amount(4).alias("net_profit"),
        lines[_REPORT_HEADER_LINES].alias("table_header"),
        array_join(
            transform(table_rows, lambda record: split_fields(record)[0]), "|"
        ).alias("instruments"),
    )


def _amount_text(amount: Column) -> Column:
    """Format an amount with two decimals and no exponent. NaN and infinities are written by name."""
    return coalesce(
        amount.try_cast("decimal(38, 2)").cast("string"), amount.cast("string")
    )


def _report_delimiter(key: str) -> str:
    """Return the report delimiter. It cannot occur in a table row, because quotes in fields are always doubled."""
    return f'### {{"{key}":'


def _bucket_id(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key.cast("bigint")), lit(num_buckets)).cast("int")


def _bucket_name(key: Column, num_buckets: int) -> Column:
    return concat(
        _bucket_id(key, num_buckets).cast("string"), lit(f"-of-{num_buckets}")
    )


def _get_bucket_count(spark: SparkSession, path: str) -> int | None:
    bucket_dirs = (
        name
        for name in list_child_names(spark, path)
        if name.startswith(f"{_VOLUME_COLUMN}=")
    )
    return next((int(name.rpartition("-")[2]) for name in bucket_dirs), None)


def _read_report_buckets(spark: SparkSession, path: str, key: str) -> DataFrame:
    entry = col("value")
    return (
        spark.read.text(path, lineSep=_report_delimiter(key))
        .filter(entry != "")
        .select(
            _VOLUME_COLUMN,
            substring_index(entry, "}", 1).try_cast("bigint").alias(key),
            substr(entry, instr(entry, "\n") + 1).alias("text"),
        )
    )
