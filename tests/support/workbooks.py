"""A minimal Excel 97 (BIFF8) workbook writer for synthetic quote sheets."""

import struct
from collections.abc import Mapping, Sequence

from lotwise.sources.workbooks import HEADERS

POLISH_HEADER = [polish for polish, _ in HEADERS.values()]
ENGLISH_HEADER = [english for _, english in HEADERS.values()]

_FREE = 0xFFFFFFFF
_END = 0xFFFFFFFE
_TABLE = 0xFFFFFFFD


def make_sheet_row(**overrides) -> list:
    """Return the fifteen cells of a valid row, with any overrides applied."""
    defaults = [
        "2025-10-17",
        "ALFA",
        "PL0000000001",
        "PLN",
        8.802,
        9.02,
        8.74,
        8.974,
        -1.25,
        701712,
        2298,
        63.5,
        0,
        0,
        3,
    ]
    return list({**dict(zip(HEADERS, defaults, strict=True)), **overrides}.values())


def make_workbook(*rows: Sequence, **options) -> bytes:
    """Build a single-sheet workbook with the Polish header and the given rows."""
    return make_workbook_from_sheets({"Worksheet": [POLISH_HEADER, *rows]}, **options)


def make_workbook_from_sheets(
    sheets: Mapping[str, Sequence[Sequence]],
    shared_strings: bool = True,
    packed: bool = False,
) -> bytes:
    """Build a workbook from the given sheets. None is written as a blank cell."""
    string_cells = [
        cell
        for rows in sheets.values()
        for row in rows
        for cell in row
        if isinstance(cell, str)
    ]
    string_indexes = (
        {text: index for index, text in enumerate(dict.fromkeys(string_cells))}
        if shared_strings
        else {}
    )
    substreams = [
        _encode_sheet(rows, string_indexes, packed) for rows in sheets.values()
    ]

    def encode_globals(sheet_offset: int) -> bytes:
        boundsheet_records = b""
        for name, substream in zip(sheets, substreams, strict=True):
            boundsheet_records += _encode_record(
                0x0085,
                struct.pack("<IHBB", sheet_offset, 0, len(name), 1)
                + name.encode("utf-16-le"),
            )
            sheet_offset += len(substream)
        return _encode_substream(
            0x0005, boundsheet_records + _encode_shared_strings(list(string_indexes))
        )

    return _build_compound_file(
        encode_globals(len(encode_globals(0))) + b"".join(substreams)
    )


def _encode_record(record_type: int, data: bytes) -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def _encode_substream(substream_type: int, records: bytes) -> bytes:
    return (
        _encode_record(0x0809, struct.pack("<HH12x", 0x0600, substream_type))
        + records
        + _encode_record(0x000A, b"")
    )


def _encode_characters(text: str) -> bytes:
    return (
        b"\x00" + text.encode("ascii")
        if text.isascii()
        else b"\x01" + text.encode("utf-16-le")
    )


def _encode_length(text: str) -> bytes:
    return struct.pack("<H", len(text.encode("utf-16-le")) // 2)


def _encode_shared_strings(strings: list[str]) -> bytes:
    """Encode the shared string table. Text past the fourth character goes in a CONTINUE record, which may switch encoding."""
    payloads = [struct.pack("<II", len(strings), len(strings))]
    for text in strings:
        payloads[-1] += _encode_length(text) + _encode_characters(text[:4])
        if text[4:]:
            payloads.append(_encode_characters(text[4:]))
    return _encode_record(0x00FC, payloads[0]) + b"".join(
        _encode_record(0x003C, payload) for payload in payloads[1:]
    )


def _encode_sheet(
    rows: Sequence[Sequence], string_indexes: Mapping[str, int], packed: bool
) -> bytes:
    records = []
    for row_index, row in enumerate(rows):
        for column_index, cell in enumerate(row):
            cell_header = struct.pack("<HHH", row_index, column_index, 0)
            if cell is None:
                records.append(_encode_record(0x0201, cell_header))
            elif cell in string_indexes:
                records.append(
                    _encode_record(
                        0x00FD, cell_header + struct.pack("<I", string_indexes[cell])
                    )
                )
            elif isinstance(cell, str):
                records.append(
                    _encode_record(
                        0x0204,
                        cell_header + _encode_length(cell) + _encode_characters(cell),
                    )
                )
            elif packed and isinstance(cell, int):
                records.append(
                    _encode_record(
                        0x00BD,
                        cell_header + struct.pack("<iH", cell << 2 | 2, column_index),
                    )
                )
            elif packed and round(cell * 100) / 100 == cell:
                records.append(
                    _encode_record(
                        0x027E,
                        cell_header + struct.pack("<i", round(cell * 100) << 2 | 3),
                    )
                )
            else:
                records.append(
                    _encode_record(0x0203, cell_header + struct.pack("<d", cell))
                )
    return _encode_substream(0x0010, b"".join(records))


def _split_into_sectors(data: bytes, sector_size: int) -> list[bytes]:
    return [
        data[start : start + sector_size].ljust(sector_size, b"\0")
        for start in range(0, len(data), sector_size)
    ]


def _encode_allocation_table(sector_ids: list[int], entry_count: int) -> bytes:
    return struct.pack(
        f"<{entry_count}I", *sector_ids, *[_FREE] * (entry_count - len(sector_ids))
    )


def _entry(
    name: str, entry_type: int, child_id: int, start_sector: int, size: int
) -> bytes:
    encoded_name = f"{name}\0".encode("utf-16-le")
    return struct.pack(
        "<64sHBxIII36xIQ",
        encoded_name,
        len(encoded_name),
        entry_type,
        _FREE,
        _FREE,
        child_id,
        start_sector,
        size,
    )


def _build_compound_file(stream: bytes) -> bytes:
    """Build an OLE2 compound file: directory in sector 0, mini FAT in sector 1, data sectors in reverse, then the FAT."""
    data_sectors = _split_into_sectors(stream, 512)[::-1]
    start_sector = len(data_sectors) + 1
    if len(stream) < 4096:
        mini_fat_chain = [*range(1, len(_split_into_sectors(stream, 64))), _END]
        entries = _entry(
            "Root Entry", 5, 1, start_sector, 512 * len(data_sectors)
        ) + _entry("Workbook", 2, _FREE, 0, len(stream))
    else:
        mini_fat_chain = []
        entries = _entry("Root Entry", 5, 1, _END, 0) + _entry(
            "Workbook", 2, _FREE, start_sector, len(stream)
        )
    fat_sector_count = (len(data_sectors) + 2) // 127 + 1
    fat = _encode_allocation_table(
        [_END, _END, _END, *range(2, start_sector), *[_TABLE] * fat_sector_count],
        128 * fat_sector_count,
    )
    header = bytes.fromhex("d0cf11e0a1b11ae1") + struct.pack(
        "<16xHHHHH10xII4xIIIII",
        0x3E,
        3,
        0xFFFE,
        9,
        6,
        fat_sector_count,
        0,
        4096,
        1,
        1,
        _END,
        0,
    )
    difat = _encode_allocation_table(
        list(range(start_sector + 1, start_sector + 1 + fat_sector_count)), 109
    )
    return (
        header
        + difat
        + entries.ljust(512, b"\0")
        + _encode_allocation_table(mini_fat_chain, 128)
        + b"".join(data_sectors)
        + fat
    )
