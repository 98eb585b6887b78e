"""Read directories of input files and represent the results of loading them.

Loaders take one row per file, with its bytes in `content`. All other columns are source metadata and are passed
through. These rows come from `read_files` or from a table that stores the files. A null `content` means the file
could not be read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    regexp_extract,
    substring_index,
    xxhash64,
)

from lotwise.errors import InvalidInputError
from lotwise.sources.listing import Listing, read_bytes
from lotwise.storage.scratch import checkpoint

ACCEPTED, UNREADABLE = "accepted", "unreadable"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LINES_PER_BLOCK = 1024
# Broadcast up to this many rejected file IDs (8 MB). Larger sets use a shuffle join.
_MAX_BROADCAST_IDS = 1_000_000


def assign_file_ids(
    listing: Listing, id_column: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Return the listed files with `id_column` and the `labels` columns added.

    The ID is parsed from a file name segment like `export_id=12`, falling back to a hash of the path. Labels such
    as `account_id=7` may appear in the file name or in parent directory names, and are null if absent.
    """
    files_df = _add_path_columns(listing.files, id_column, labels)
    _require_distinct_ids(files_df, id_column)
    return files_df


def read_files(
    spark: SparkSession, folder: str, id_column: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Read `folder` recursively into one row per file, with `id_column`, `labels`, `path` and the full `content`."""
    listing = Listing.of(spark, folder)
    files_df = assign_file_ids(listing, id_column, labels)
    contents_df = listing.read(
        files_df,
        "content",
        pa.binary(),
        lambda file, row: read_bytes(file, 0, row["length"]),
    )
    return contents_df.drop("length")


def stream_files(
    spark: SparkSession,
    folder: str,
    id_column: str,
    labels: Sequence[str] = (),
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream new files from `folder`, with the same schema as `read_files`.

    Spark's file source skips empty files and names starting with `_` or `.`, which uploads use to hide incomplete
    files. A batch job over the same directory does report a verdict for those files.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(folder)
    return _add_path_columns(stream_df.select("path", "content"), id_column, labels)


def file_metadata_columns(files_df: DataFrame) -> list[str]:
    """Return the names of the file-level metadata columns."""
    return [name for name in files_df.columns if name not in ("content", "rows_before")]


def repartition_lines(
    lines_df: DataFrame, id_column: str, line_no_column: str
) -> DataFrame:
    """Repartition by file and block of lines, so that a single large file is parsed in parallel."""
    return lines_df.repartition(
        id_column, floor(col(line_no_column) / _LINES_PER_BLOCK)
    )


@dataclass(frozen=True)
class FileLoadResult:
    """The `rows` of accepted files and the `verdicts` for all files. Each file is accepted or rejected as a whole."""

    id_column: str
    rows: DataFrame
    verdicts: DataFrame

    @classmethod
    def of(
        cls, id_column: str, rows_df: DataFrame, verdicts_df: DataFrame
    ) -> FileLoadResult:
        """Build a result that keeps only the rows from accepted files."""
        verdicts_df = checkpoint(verdicts_df)
        rejected_ids_df = verdicts_df.filter(col("verdict") != ACCEPTED).select(
            id_column
        )
        if rejected_ids_df.count() <= _MAX_BROADCAST_IDS:
            rejected_ids_df = broadcast(rejected_ids_df)
        return cls(
            id_column,
            rows_df.join(rejected_ids_df, id_column, "left_anti"),
            verdicts_df,
        )

    @property
    def accepted(self) -> DataFrame:
        """The verdicts for files that were loaded."""
        return self.verdicts.filter(col("verdict") == ACCEPTED)

    @property
    def refused(self) -> DataFrame:
        """The verdicts for files that were rejected."""
        return self.verdicts.filter(col("verdict") != ACCEPTED)

    def require_all_accepted(self) -> None:
        """Raise `InvalidInputError` for the rejected file with the lowest ID, if any."""
        first_rejected = self.refused.orderBy(self.id_column).first()
        if first_rejected is not None:
            details = ", ".join(
                f"{name}={value}"
                for name, value in first_rejected.asDict().items()
                if value is not None
            )
            raise InvalidInputError(f"File refused: {details}")


def _add_path_columns(
    files_df: DataFrame, id_column: str, labels: Sequence[str]
) -> DataFrame:
    path = col("path")
    file_id = coalesce(
        _extract_path_label(substring_index(path, "/", -1), id_column), xxhash64(path)
    )
    return files_df.select(
        file_id.alias(id_column),
        *(_extract_path_label(path, name).alias(name) for name in labels),
        "*",
    )


def _extract_path_label(path: Column, name: str) -> Column:
    return regexp_extract(path, rf".*\b{name}=(-?\d+)", 1).try_cast("bigint")


def _require_distinct_ids(files_df: DataFrame, id_column: str) -> None:
    path_bounds_df = files_df.groupBy(id_column).agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    duplicate = path_bounds_df.filter(col("one") != col("other")).first()
    if duplicate is not None:
        raise InvalidInputError(
            f"{duplicate.one} and {duplicate.other} have the same {id_column}"
        )
