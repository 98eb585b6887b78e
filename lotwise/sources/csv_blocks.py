"""Split CSV files of any size into record-aligned blocks that can be read in parallel.

Quoted fields may contain line breaks, so a record boundary depends on all preceding bytes. However, a line can
start in only two states: inside or outside quotes. Each byte range is therefore probed in parallel for both states,
and a short pass over the results selects the correct one. Files that fit in a single range are not probed.
"""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from lotwise.functions.delimited import RECORD_PATTERN
from lotwise.sources.listing import Listing, read_bytes

# Session config key for the number of bytes of a CSV file that a task reads at a time.
BLOCK_BYTES_SETTING = "spark.lotwise.csvBlockBytes"
_DEFAULT_BLOCK_BYTES = str(16 << 20)

_RECORD_PATTERN = re.compile(rf"{RECORD_PATTERN}\n".encode())
_EMPTY_LINES = (b"\n", b"\r\n")
_LINE_PATTERN = re.compile(rb"[^\n]*+\n")
_HEADER_PATTERN = re.compile(
    rb"(?:%b)?+(?:\r?\n)*+%b" % (codecs.BOM_UTF8, _RECORD_PATTERN.pattern)
)
_INITIAL_READ_BYTES = 4096

# The number of records ending in a range, the end offset of the last one, and whether the range ends inside quotes.
_SCAN_RESULT_TYPE = pa.struct(
    {"records": pa.int64(), "last_end": pa.int64(), "open": pa.bool_()}
)
_PROBE_RESULT_TYPE = pa.struct(
    {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE}
)


def read_blocks(listing: Listing, files_df: DataFrame) -> DataFrame:
    """Return one row per block of the listed files, with their metadata columns, `rows_before` and `content`.

    Every block starts with its file's header, and `rows_before` counts the records in the preceding blocks.
    """
    block_bytes = int(
        files_df.sparkSession.conf.get(BLOCK_BYTES_SETTING, _DEFAULT_BLOCK_BYTES)
    )
    zero = lit(0).cast("bigint")
    blocks_df = files_df.withColumns(
        {"start": zero, "rows_before": zero, "end": col("length")}
    )
    if listing.longest > block_bytes:
        next_start = lead("start").over(Window.partitionBy("path").orderBy("start"))
        blocks_df = blocks_df.drop("end").unionByName(
            _find_block_boundaries(listing, files_df, block_bytes)
        )
        blocks_df = blocks_df.withColumn("end", coalesce(next_start, "length"))
    return listing.read(blocks_df, "content", pa.binary(), _read_block).drop(
        "length", "start", "end"
    )


def _find_block_boundaries(
    listing: Listing, files_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Return `start` and `rows_before` for each block after a file's first. A failed probe yields a null `start`."""
    start_offsets = sequence(
        lit(0), col("length") - block_bytes - 1, lit(block_bytes).cast("bigint")
    )
    ranges_df = files_df.filter(col("length") > block_bytes).withColumn(
        "start", explode(start_offsets)
    )
    probed_df = listing.read(
        ranges_df.withColumn("end", col("start") + block_bytes),
        "probe",
        _PROBE_RESULT_TYPE,
        _probe_block,
    )

    # Each range resets, preserves or flips the quote state, so the flips since the last reset determine the state.
    file_window = Window.partitionBy("path").orderBy("start")
    preceding_window, running_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    outside = col("probe.outside")
    inside = col("probe.inside")

    def count_preceding(flag: Column) -> Column:
        return coalesce(F.sum(flag.cast("int")).over(preceding_window), lit(0))

    flips_at_last_reset = F.max(when(outside.open == inside.open, col("flips"))).over(
        preceding_window
    )
    in_quotes = (col("flips") - coalesce(flips_at_last_reset, lit(0))) % 2 == 1
    return (
        probed_df.withColumn("flips", count_preceding(outside.open))
        .withColumn("finding", when(in_quotes, inside).otherwise(outside))
        .withColumn("rows_before", F.sum("finding.records").over(running_window) - 1)
        .filter(isnull("probe") | (col("finding.records") > 0))
        .select(
            *files_df.columns, col("finding.last_end").alias("start"), "rows_before"
        )
    )


def _probe_block(file: pa.NativeFile, row: dict) -> tuple:
    start = _find_line_start(file, row["start"])
    end = _find_line_start(file, row["end"])
    data = read_bytes(file, start, end)
    if start == 0:
        data = data.removeprefix(codecs.BOM_UTF8)
    return _scan_records(data, end), _scan_records(b'"' + data, end)


def _scan_records(data: bytes, end: int) -> tuple:
    record_count, offset = 0, 0
    for record in _iter_complete_records(data):
        record_count = record_count + (record[0] not in _EMPTY_LINES)
        offset = record.end()
    return record_count, end - len(data) + offset, offset < len(data)


def _iter_complete_records(data: bytes) -> Iterator[re.Match]:
    offset = 0
    while record := _RECORD_PATTERN.match(data, offset):
        offset = record.end()
        yield record


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    return offset and offset - 1 + len(
        _read_until_match(file, offset - 1, _LINE_PATTERN)
    )


def _read_until_match(file: pa.NativeFile, start: int, pattern: re.Pattern) -> bytes:
    """Return the bytes matching `pattern` at `start`, reading incrementally, or the rest of the file if no match."""
    size = _INITIAL_READ_BYTES
    while (
        not (match := pattern.match(data := read_bytes(file, start, start + size)))
        and len(data) == size
    ):
        size *= 2
    return match[0] if match else data


def _read_block(file: pa.NativeFile, row: dict) -> bytes | None:
    if row["start"] is None:
        return None
    header = _read_until_match(file, 0, _HEADER_PATTERN) if row["start"] else b""
    return header + read_bytes(file, row["start"], row["end"])
