"""Distributed directory listing and file reading on the executors.

Spark's built-in file scan keeps every path on the driver, silently skips hidden and empty files, and fails entirely
if one file cannot be opened. Here the listing is a DataFrame, and unreadable files are reported as rows.
"""

import math
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from lotwise.errors import InvalidInputError
from lotwise.session import get_max_partition_bytes, get_shuffle_partitions
from lotwise.storage.folders import exists, qualify_path
from lotwise.storage.scratch import checkpoint
from lotwise.storage.task_files import resolve_filesystem

# Marker, metadata and checksum entries written by Spark and Hadoop. Nothing else is skipped.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "is_folder": pa.bool_()}
)
_BATCH_BYTES = 16 << 20
# Spark limits a single value to 2 GB, and decoding can triple the size.
_MAX_VALUE_BYTES = 1 << 29

_Reader = Callable[[pa.NativeFile, dict], Any]


@dataclass(frozen=True)
class Listing:
    """A recursive listing of `root`. `files` has each file's `path` and `length`, which is null if unreadable."""

    root: str
    files: DataFrame
    longest: int
    total_bytes: int

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> "Listing":
        """List a file or directory recursively, running one job per directory level."""
        if not exists(spark, location):
            raise InvalidInputError(f"{location} does not exist")
        root = qualify_path(spark, location)
        folders_df = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
        level_dfs, max_file_bytes, total_bytes = [], 0, 0
        while True:
            level_dfs.append(checkpoint(_list_entries(folders_df, root)))
            has_subfolders, level_max_bytes, level_bytes = (
                level_dfs[-1]
                .agg(F.max("is_folder"), F.max("length"), F.sum("length"))
                .first()
            )
            max_file_bytes = max(max_file_bytes, level_max_bytes or 0)
            total_bytes = total_bytes + (level_bytes or 0)
            if not has_subfolders:
                files_df = (
                    reduce(DataFrame.union, level_dfs)
                    .where(~col("is_folder"))
                    .drop("is_folder")
                )
                return cls(root, files_df, max_file_bytes, total_bytes)
            folders_df = _repartition_listing(
                level_dfs[-1].where("is_folder").select("path")
            )

    def read(
        self, df: DataFrame, output_column: str, dtype: pa.DataType, read_fn: _Reader
    ) -> DataFrame:
        """Add a column with `read_fn(file, row)` for each row, null on I/O errors. `df` needs `path` and `length`."""
        root = self.root

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root_path = resolve_filesystem(root)
            for batch in batches:
                values, buffered_bytes = [], 0
                for rows_read, row in enumerate(batch.to_pylist(), 1):
                    values.append(
                        _try_read_file(
                            filesystem,
                            root_path + row["path"][len(root) :],
                            row,
                            read_fn,
                        )
                    )
                    buffered_bytes += sys.getsizeof(values[-1])
                    if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                        yield batch[rows_read - len(values) : rows_read].append_column(
                            output_column, pa.array(values, dtype)
                        )
                        values, buffered_bytes = [], 0

        repartitioned_df = _repartition_listing(
            df, math.ceil(self.total_bytes / get_max_partition_bytes(df.sparkSession))
        )
        return repartitioned_df.mapInArrow(
            read_partition,
            StructType(list(df.schema)).add(output_column, from_arrow_type(dtype)),
        )


def read_bytes(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read a byte range from a file. Raise `OSError` if it is too large for a single Spark value."""
    if end - start > _MAX_VALUE_BYTES:
        raise OSError("too large for one value")
    return file.read_at(end - start, start)


def _repartition_listing(df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Set the partition count explicitly, because AQE would coalesce these small but expensive-to-process rows."""
    spark = df.sparkSession
    return df.repartition(
        max(
            min_partitions,
            get_shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism,
        )
    )


def _try_read_file(
    filesystem: fs.FileSystem, path: str, row: dict, read_fn: _Reader
) -> Any:
    if row["length"] is None:
        return None
    try:
        with filesystem.open_input_file(path) as file:
            return read_fn(file, row)
    except OSError:
        return None


def _list_entries(folders_df: DataFrame, root: str) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_filesystem(root)
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            entries = _list_children(
                filesystem, root_path + folder[len(root) :], folder
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )

    return folders_df.mapInArrow(
        list_partition, "path string, length bigint, is_folder boolean"
    )


def _list_children(filesystem: fs.FileSystem, path: str, location: str) -> list[tuple]:
    """List a directory's entries. For a file, or a directory that cannot be listed, return the path itself."""
    try:
        file_info = filesystem.get_file_info(path)
        if file_info.type != fs.FileType.Directory:
            return [(location, file_info.size, False)]
        children = filesystem.get_file_info(fs.FileSelector(path))
    except OSError:
        return [(location, None, False)]
    return [
        (f"{location}/{name}", child.size, child.type == fs.FileType.Directory)
        for child in children
        if not _MARKER_FILE_PATTERN.fullmatch(name := _decode_entry_name(child))
    ]


def _decode_entry_name(entry: fs.FileInfo) -> str:
    """Return the base name, backslash-escaping invalid UTF-8. Such files are listed but cannot be opened."""
    try:
        return entry.base_name
    except UnicodeDecodeError as error:
        return error.object.decode(errors="backslashreplace")
