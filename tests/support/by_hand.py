"""Row-by-row reference implementations of the file loaders and FIFO lot matching, using only stdlib parsers."""

import codecs
import csv
import io
import math
import re
from collections import defaultdict, deque
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo

from lotwise.operators.orders import SIDE_MAPPING, STATUS_MAPPING
from lotwise.sources.exports import HEADER

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}

_TYPE_PARSERS = {
    "string": (r"(?s).+", str),
    "boolean": (r"(?i)true|false", str),
    "bigint": (
        r"[+-]?[0-9]+",
        lambda text: int(text) if -(2**63) <= int(text) < 2**63 else None,
    ),
    "double": (
        r"[-+.eE0-9]+",
        lambda text: float(text) if math.isfinite(float(text)) else None,
    ),
    "price": (r"(?i)[-+.e0-9]+|[-+]?(inf|infinity|nan)", float),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "timestamp_ntz": (
        r".{10}T.{8}(\.\d+)?Z",
        lambda text: datetime.fromisoformat(text[:-1]),
    ),
}
_INFERRED_TYPE_NAMES = {
    "boolean": "boolean",
    "bigint": "integer",
    "double": "double",
    "date": "date",
    "timestamp_ntz": "timestamp",
}


def read_value(text: str, kind: str):
    """Parse text as the given Spark type, returning None if it is invalid."""
    pattern, convert = _TYPE_PARSERS[kind]
    try:
        return convert(text) if re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def decode(content: bytes) -> str | None:
    """Decode a broker export using its BOM, defaulting to cp1250. Return None if decoding fails."""
    for bom, encoding in _BOM_ENCODINGS.items():
        if content.startswith(bom):
            try:
                return content[len(bom) :].decode(encoding)
            except UnicodeDecodeError:
                return None
    escaped = content.decode("cp1250", "surrogateescape")
    return re.sub("[\udc80-\udcff]", lambda match: chr(ord(match[0]) - 0xDC00), escaped)


def parse_export_lines(
    content: bytes,
) -> tuple[str | None, list[tuple[int, list[str]]]]:
    """Return an export's file-level error, if any, and the line number and fields of each order line."""
    text = decode(content)
    if text is None:
        return "encoding", []
    lines = text.replace("\r\n", "\n").split("\n")
    if HEADER not in lines:
        return "header", []
    body_start = lines.index(HEADER) + 1
    body = "\n".join(line.replace("\xa0", " ").strip() for line in lines[body_start:])
    reader = csv.reader(io.StringIO(body, newline="\n"), delimiter=";")
    records = []
    lines_read = 0
    for fields in reader:
        if fields:
            records.append((body_start + lines_read + 1, fields))
        lines_read = reader.line_num
    return None, records


def parse_order(fields: list[str]) -> tuple[str | None, tuple]:
    """Parse an order line, returning its first validation error or its twelve column values."""
    (
        status,
        instrument,
        exchange,
        side,
        quantity,
        filled,
        limit,
        currency,
        stop,
        time,
    ) = fields
    price = read_value(limit.strip().replace(",", "."), "price")
    values = {
        "type": "StopLimit" if stop else "Limit" if limit else None,
        "side": SIDE_MAPPING.get(side.strip().upper()),
        "quantity": read_value(quantity.strip(), "bigint"),
        "filled_quantity": read_value(filled.strip(), "bigint"),
        "price" if limit else "commission": price,
        "status": STATUS_MAPPING.get(status.strip().lower()),
        "time": _parse_utc_timestamp(time),
    }
    error = next((name for name, value in values.items() if value is None), None)
    if error:
        return error, ()
    *leading_values, status, time = values.values()
    commission = max(price * values["filled_quantity"] * 0.039, 5.0)
    return None, (
        instrument or None,
        "Stock",
        *leading_values,
        commission,
        status,
        time,
        currency or None,
        exchange or None,
    )


def load_export(content: bytes) -> tuple[tuple, list[tuple]]:
    """Return an export's (status, error line, order line count, invalid line count) and its orders with line numbers."""
    file_error, lines = parse_export_lines(content)
    field_count_errors = [
        ("shape", line_number) for line_number, fields in lines if len(fields) != 10
    ]
    parsed = [
        (line_number, *parse_order(fields))
        for line_number, fields in lines
        if len(fields) == 10
    ]
    errors = field_count_errors + [
        (error, line_number) for line_number, error, _ in parsed if error
    ]
    outcome = errors[0] if errors else (file_error or "accepted", None)
    return (*outcome, len(lines), len(errors)), (
        [] if errors else [(line_number, *order) for line_number, _, order in parsed]
    )


def csv_records(text: str) -> list[list[str]]:
    """Return the header and records of a CSV file, skipping blank lines."""
    reader = csv.reader(
        io.StringIO(text.removeprefix("\ufeff"), newline=""), delimiter=";"
    )
    return [record for record in reader if record]


def load_csv(text: str, layout) -> list[tuple]:
    """Return the numbered, typed records of a CSV file, or an empty list if it has any validation error."""
    header, *records = csv_records(text) or [[]]
    source_columns = {
        c: next((name for name in layout.headers.get(c, [c]) if name in header), None)
        for c in layout.columns
    }
    if any(
        source is None and name not in layout.optional
        for name, source in source_columns.items()
    ):
        return []
    rows = []
    for record_number, record in enumerate(records, 1):
        raw_values = [
            dict(zip(header, record, strict=False)).get(source, "")
            for source in source_columns.values()
        ]
        values = list(map(read_value, raw_values, layout.columns.values()))
        if len(record) != len(header) or values.count(None) != raw_values.count(""):
            return []
        rows.append((record_number, *values))
    return rows


def infer_columns(text: str) -> list[tuple]:
    """Return the position, name, inferred type, non-empty count and empty count of each CSV column."""
    header, *records = csv_records(text) or [[]]
    columns = []
    for index, name in enumerate(header):
        values = [record[index] for record in records if len(record) == len(header)]
        non_empty = [value for value in values if value]
        matching_types = (
            _INFERRED_TYPE_NAMES[kind]
            for kind in _INFERRED_TYPE_NAMES
            if non_empty and all(read_value(v, kind) is not None for v in non_empty)
        )
        columns.append(
            (
                index + 1,
                name,
                next(matching_types, "string"),
                len(non_empty),
                len(values) - len(non_empty),
            )
        )
    return columns


def fifo_matches(orders: list[dict]) -> list[tuple]:
    """Match sells to buys using a FIFO queue of open lots per position."""
    open_lots, matches = defaultdict(deque), []
    for order in sorted(
        filter(_is_priced_fill, orders),
        key=lambda o: (o["submission_time"], o["row_id"]),
    ):
        position = (order["account_id"], order["instrument"])
        remaining = order["filled_quantity"]
        lots = open_lots[position]
        unit_fee = order["commission"] / remaining
        if order["order_side"] == "Buy":
            lots.append(
                {**order, "left": remaining, "unit_cost": order["price"] + unit_fee}
            )
            continue
        while remaining and lots:
            lot = lots[0]
            matched_quantity = min(remaining, lots[0]["left"])
            amounts = (
                matched_quantity,
                matched_quantity * lot["unit_cost"],
                matched_quantity * (order["price"] - unit_fee),
            )
            holding_period = order["submission_time"] - lot["submission_time"]
            matches.append(
                (
                    order["row_id"],
                    lot["row_id"],
                    *position,
                    *amounts,
                    holding_period.days,
                )
            )
            remaining, lot["left"] = (
                remaining - matched_quantity,
                lot["left"] - matched_quantity,
            )
            if not lot["left"]:
                lots.popleft()
        if remaining:
            matches.append(
                (
                    order["row_id"],
                    None,
                    *position,
                    remaining,
                    None,
                    remaining * (order["price"] - unit_fee),
                    None,
                )
            )
    return matches


def _is_priced_fill(order: dict) -> bool:
    is_executed = order["status"] in ("Filled", "PartiallyFilled") and order[
        "order_side"
    ] in ("Buy", "Sell")
    has_valid_price = order["price"] is not None and 0 < order["price"] < math.inf
    return (
        is_executed
        and has_valid_price
        and order["instrument"] is not None
        and order["filled_quantity"] > 0
    )


def _parse_utc_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(r"\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?:\d\d?", text, re.ASCII):
        return None
    try:
        local_time = datetime.strptime(text, "%d.%m.%Y %H:%M:%S").replace(
            tzinfo=ZoneInfo("Europe/Warsaw")
        )
    except ValueError:
        return None
    is_unambiguous = local_time.utcoffset() == local_time.replace(fold=1).utcoffset()
    return (
        local_time.astimezone(timezone.utc).replace(tzinfo=None)
        if is_unambiguous
        else None
    )
