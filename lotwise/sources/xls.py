"""Read cell values from one sheet of an Excel 97 workbook, a format for which Spark has no reader.

This module only decodes the binary format, following the public [MS-CFB] and [MS-XLS] specifications. Header
matching, type casting and validation are done in Spark.
"""

import struct
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from lotwise.sources.files import UNREADABLE

_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_MAX_REGULAR_SECTOR = 0xFFFFFFFA
_SMALL_STREAM, _SMALL_SECTOR = 4096, 64

# Supported BIFF8 record types.
_BOF = 0x0809
_EOF = 0x000A
_CONTINUE = 0x003C
_PASSWORD = 0x002F
_SHEET = 0x0085
_SHARED_STRINGS = 0x00FC
_NUMBER = 0x0203
_RK = 0x027E
_MULRK = 0x00BD
_LABEL = 0x0204
_RICH_LABEL = 0x00D6
_SHARED_LABEL = 0x00FD
_FORMULA, _FORMULA_TEXT = 0x0006, 0x0207
_MAX_COLUMNS = 256

Cell = str | float | None


def unpack_sheets(files_df: DataFrame, sheet_name: str) -> DataFrame:
    """Replace each workbook's `content` with two 2D arrays of the sheet's cell values, `texts` and `numbers`.

    `file_error` is 'file' for a malformed workbook and 'sheet' if the named sheet is missing. The format limits
    a sheet to 65,536 rows, which bounds the work per file.
    """
    schema = (
        StructType(list(files_df.drop("content").schema))
        .add("file_error", StringType())
        .add("texts", ArrayType(ArrayType(StringType())))
        .add("numbers", ArrayType(ArrayType(DoubleType())))
    )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets = [
                read_sheet(content.as_py(), sheet_name)
                for content in batch.column("content")
            ]
            errors = pa.array([error for error, _ in sheets], pa.string())
            result = batch.drop_columns(["content"]).append_column("file_error", errors)
            for name, py_type, arrow_type in (
                ("texts", str, pa.string()),
                ("numbers", float, pa.float64()),
            ):
                grids = [
                    [[c if type(c) is py_type else None for c in row] for row in rows]
                    for _, rows in sheets
                ]
                result = result.append_column(
                    name, pa.array(grids, pa.list_(pa.list_(arrow_type)))
                )
            yield result

    return files_df.mapInArrow(unpack_batches, schema)


def read_sheet(
    content: bytes | None, sheet_name: str
) -> tuple[str | None, list[list[Cell]]]:
    """Return an error code (None on success) and the sheet's rows, without leading or trailing empty rows."""
    if content is None:
        return UNREADABLE, []
    try:
        stream = _read_workbook_stream(content)
        sheet_offsets, shared_strings = _parse_workbook_globals(stream)
        if sheet_name not in sheet_offsets:
            return "sheet", []
        rows: dict[int, list[Cell]] = {}
        for row, column, value in _iter_cells(
            stream, sheet_offsets[sheet_name], shared_strings
        ):
            if column >= _MAX_COLUMNS:
                raise ValueError("cell outside the sheet")
            cells = rows.setdefault(row, [])
            cells.extend([None] * (column + 1 - len(cells)))
            cells[column] = value
    except (ValueError, IndexError, struct.error):
        return "file", []
    return None, [
        rows.get(row, [])
        for row in range(min(rows, default=0), max(rows, default=-1) + 1)
    ]


def _unpack_uint32s(data: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(data) // 4}I", data)


def _read_sector_chain(
    data: bytes, sector_size: int, fat: Sequence[int], sector: int
) -> bytes:
    """Read the sector chain starting at `sector`, stopping after the first truncated sector."""
    chunks = []
    while sector < _MAX_REGULAR_SECTOR:
        chunks.append(data[sector * sector_size : (sector + 1) * sector_size])
        if len(chunks) > len(fat):
            raise ValueError("sectors linked in a circle")
        if len(chunks[-1]) < sector_size:
            break
        sector = fat[sector]
    return b"".join(chunks)


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the Workbook stream from a compound file."""
    sector_shift, num_fat_sectors, directory_start, mini_fat_start, difat_sector = (
        struct.unpack_from("<H12xII8xI4xI", content, 30)
    )
    if (
        not content.startswith(_SIGNATURE)
        or sector_shift not in (9, 12)
        or num_fat_sectors << sector_shift > len(content)
    ):
        raise ValueError("not a compound file")
    sector_size = 1 << sector_shift
    body = content[sector_size:]

    def unpack_sector(sector: int) -> tuple[int, ...]:
        return struct.unpack_from(f"<{sector_size // 4}I", body, sector * sector_size)

    fat_sectors = list(_unpack_uint32s(content[76:512]))
    while len(fat_sectors) < num_fat_sectors:
        *difat_entries, difat_sector = unpack_sector(difat_sector)
        fat_sectors += difat_entries
    fat = [
        entry
        for sector in fat_sectors[:num_fat_sectors]
        for entry in unpack_sector(sector)
    ]

    dir_entries = list(
        struct.iter_unpack(
            "<64sH50xII4x", _read_sector_chain(body, sector_size, fat, directory_start)
        )
    )
    for name, name_size, start_sector, stream_size in dir_entries:
        if name[:name_size].decode("utf-16-le", "replace").lower() == "workbook\0":
            if stream_size < _SMALL_STREAM:
                mini_stream = _read_sector_chain(
                    body, sector_size, fat, dir_entries[0][2]
                )
                stream = _read_sector_chain(
                    mini_stream,
                    _SMALL_SECTOR,
                    _unpack_uint32s(
                        _read_sector_chain(body, sector_size, fat, mini_fat_start)
                    ),
                    start_sector,
                )
            else:
                stream = _read_sector_chain(body, sector_size, fat, start_sector)
            if len(stream) >= stream_size:
                return stream[:stream_size]
    raise ValueError("no complete workbook stream")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record of the substream at `offset` with its CONTINUE payloads, skipping embedded charts."""
    if struct.unpack_from("<H2xH", stream, offset) != (_BOF, 0x0600):
        raise ValueError("not BIFF8")
    depth, record = 0, None
    while True:
        record_type, length = struct.unpack_from("<HH", stream, offset)
        data = stream[offset + 4 : offset + 4 + length]
        offset += 4 + length
        if record_type == _CONTINUE:
            record[1].append(data)
            continue
        if depth == 1:
            yield record
        record = (record_type, [data])
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth == 0:
            return


class _StringReader:
    """Reads strings from a record. Each CONTINUE record may switch between one and two bytes per character."""

    def __init__(self, parts: list[bytes], offset: int):
        self.parts, self.offset = deque(parts), offset

    def take(self, count: int) -> bytes:
        data = b""
        while len(data) < count:
            if self.offset >= len(self.parts[0]):
                self.parts.popleft()
                self.offset = 0
            chunk = self.parts[0][self.offset : self.offset + count - len(data)]
            self.offset += len(chunk)
            data += chunk
        return data

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "little")

    def read(self, length_size: int = 2) -> str:
        remaining_chars = self.number(length_size)
        flags = self.number(1)
        formatting_size = (4 * self.number(2) if flags & 8 else 0) + (
            self.number(4) if flags & 4 else 0
        )
        utf16_bytes = b""
        while remaining_chars:
            if self.offset >= len(self.parts[0]):
                flags = self.number(1)
            char_width = 1 + (flags & 1)
            char_count = min(
                remaining_chars,
                max(1, (len(self.parts[0]) - self.offset) // char_width),
            )
            chunk = self.take(char_count * char_width)
            utf16_bytes += (
                chunk
                if char_width == 2
                else chunk.decode("latin-1").encode("utf-16-le")
            )
            remaining_chars -= char_count
        self.take(formatting_size)
        return utf16_bytes.decode("utf-16-le", "replace")


def _parse_workbook_globals(stream: bytes) -> tuple[dict[str, int], list[str]]:
    """Return the stream offset of each sheet and the shared string table."""
    sheet_offsets, shared_strings = {}, []
    for record_type, parts in _iter_records(stream, 0):
        if record_type == _PASSWORD:
            raise ValueError("encrypted workbook")
        if record_type == _SHEET:
            sheet_offsets.setdefault(
                _StringReader(parts, 6).read(1), struct.unpack_from("<I", parts[0])[0]
            )
        elif record_type == _SHARED_STRINGS:
            reader = _StringReader(parts, 4)
            shared_strings = [reader.read() for _ in range(reader.number(4))]
    return sheet_offsets, shared_strings


def _iter_cells(
    stream: bytes, offset: int, shared_strings: list[str]
) -> Iterator[tuple[int, int, Cell]]:
    formula_position = None
    for record_type, parts in _iter_records(stream, offset):
        data = parts[0]
        if record_type == _NUMBER or (
            record_type == _FORMULA and data[12:14] != b"\xff\xff"
        ):
            yield struct.unpack_from("<HH2xd", data)
        elif record_type in (_RK, _MULRK):
            row, first_column = struct.unpack_from("<HH", data)
            for index in range((len(data) - 4) // 6):
                yield row, first_column + index, _decode_rk_number(
                    *struct.unpack_from("<i", data, 6 + 6 * index)
                )
        elif record_type == _SHARED_LABEL:
            row, column, index = struct.unpack_from("<HH2xI", data)
            yield row, column, shared_strings[index]
        elif record_type in (_LABEL, _RICH_LABEL):
            yield *struct.unpack_from("<HH", data), _StringReader(parts, 6).read()
        elif record_type == _FORMULA:
            formula_position = struct.unpack_from("<HH", data)
        elif record_type == _FORMULA_TEXT and formula_position:
            yield *formula_position, _StringReader(parts, 0).read()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or the top 30 bits of a double, optionally scaled by 100."""
    number = (
        float(bits >> 2)
        if bits & 2
        else struct.unpack("<d", struct.pack("<4xi", bits & ~3))[0]
    )
    return number / 100 if bits & 1 else number
