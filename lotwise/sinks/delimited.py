"""Lossless storage of tables as directories of semicolon-delimited UTF-8 files with a header row."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotwise.functions.delimited import SEPARATOR
from lotwise.functions.times import iso_text
from lotwise.schemas import ColumnTypes, to_ddl

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields may contain line breaks, so files are not splittable. Keep each file small enough for a single task.
_MAX_RECORDS_PER_FILE = 2_000_000

_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
    # Unquoted empty fields are always null. A random sentinel stops quoted empty strings from becoming null too.
    "nullValue": uuid.uuid4().hex,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    records_per_file: int = _MAX_RECORDS_PER_FILE,
    header: bool = True,
) -> None:
    """Overwrite the table at `path`. Sort order is preserved within each file and across files in name order."""
    iso_timestamps = {
        name: iso_text(col(name))
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        rebalanced_df.withColumns(iso_timestamps)
        .write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(**_CSV_OPTIONS)
    )
    writer.options(
        header=header,
        maxRecordsPerFile=records_per_file,
        partitionOverwriteMode="static",
    ).csv(path)


def read_csv(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read the given columns of a table, resolving them by header name or partition column name.

    Other columns are ignored. All files must have the same header; a mismatch fails the scan. For directories
    with mixed layouts, see `lotwise.sources.csv_files`.
    """
    sample = spark.read.text(path).select("_metadata.file_path").first()
    header = (
        spark.read.options(**_CSV_OPTIONS).csv(unquote(sample.file_path)).columns
        if sample
        else []
    )
    file_schema = {**dict.fromkeys(header, "string"), **columns}
    return _scan(spark, path, file_schema).select(*columns)


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a table with `write_csv` and read it back from the written files."""
    write_csv(df, path)
    return _scan(df.sparkSession, path, dict(df.dtypes))


def _scan(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).options(**_READ_OPTIONS).csv(path)
