"""Tests for parsing and validating exchange workbooks. All files built here are synthetic, some intentionally malformed."""

from collections import Counter
from datetime import date
from random import Random

import pytest

from lotwise.queries import loading
from lotwise.schemas import QUOTE_SCHEMA
from lotwise.sources.workbooks import load_workbooks
from lotwise.sources.xls import read_sheet
from tests.support.comparison import assert_same_rows
from tests.support.rows import table
from tests.support.workbooks import (
    ENGLISH_HEADER,
    POLISH_HEADER,
    make_sheet_row,
    make_workbook,
    make_workbook_from_sheets,
)

DEFAULT_QUOTE = (date(2025, 10, 17), "ALFA", 8.802, 9.02, 8.74, 8.974, 701712, 2298, 0)


def load(spark, contents):
    return load_workbooks(
        table(spark, "quote_workbooks", ({"content": content} for content in contents))
    )


@pytest.mark.parametrize("rows", [1, 900])
@pytest.mark.parametrize("shared_strings", [True, False])
@pytest.mark.parametrize("packed", [True, False])
def test_cell_values_round_trip(rows, shared_strings, packed):
    cells = [
        [f"NAMEż{n}", f"ŁĄKA \U0001f4c8{n}", None, n - 5, n / 4 - 3, n / 7, "", "last"]
        for n in range(rows)
    ]
    content = make_workbook_from_sheets(
        {"Notes": [["ignore me"]], "Worksheet": cells}, shared_strings, packed
    )
    assert read_sheet(content, "Worksheet") == (None, cells)


def test_read_sheet_rejects_truncated_files_and_never_raises_on_corrupt_bytes():
    content = make_workbook(make_sheet_row(), make_sheet_row())
    rng = Random(3)
    assert {
        read_sheet(content[:size], "Worksheet")[0]
        for size in range(0, len(content), 37)
    } == {"file"}
    for _ in range(3000):
        corrupted = bytearray(content)
        for _ in range(3):
            corrupted[rng.randrange(len(content))] = rng.choice(
                [0, 1, 2, 255, rng.randrange(256)]
            )
        assert read_sheet(bytes(corrupted), "Worksheet")[0] in (None, "file", "sheet")


def test_parsing_is_independent_of_column_order_header_language_and_cell_encoding(
    spark,
):
    contents = [
        make_workbook(make_sheet_row()),
        make_workbook(make_sheet_row(), shared_strings=False, packed=True),
        make_workbook(
            make_sheet_row(
                closing_price="8.974",
                volume="701712",
                transaction_number=2298.9,
                isin=None,
            )
        ),
        make_workbook_from_sheets(
            {
                "Worksheet": [
                    ["extra", *ENGLISH_HEADER[::-1]],
                    ["x", *make_sheet_row()[::-1]],
                ]
            }
        ),
    ]
    assert_same_rows(
        load(spark, contents).rows.select("row_no", *QUOTE_SCHEMA),
        [(2, *DEFAULT_QUOTE)] * len(contents),
    )


def test_validation_classifies_errors_and_rejects_only_invalid_workbooks(spark):
    reversed_sheet = [
        POLISH_HEADER[::-1],
        make_sheet_row(nominal_price="-", price_change="1,5")[::-1],
    ]
    cases = [
        (
            make_workbook(
                *(make_sheet_row(instrument=name) for name in (None, " A ", 11))
            ),
            ("accepted", None, None, 3),
        ),
        (make_workbook(), ("accepted", None, None, 0)),
        (b"", ("file", None, None, None)),
        (b"<html>" * 200, ("file", None, None, None)),
        (
            make_workbook_from_sheets({"worksheet": [POLISH_HEADER]}),
            ("sheet", None, None, None),
        ),
        (make_workbook_from_sheets({"Worksheet": []}), ("header", None, None, None)),
        (
            make_workbook_from_sheets(
                {"Worksheet": [["Data ", *POLISH_HEADER[1:]], make_sheet_row()]}
            ),
            ("header", None, None, None),
        ),
        (
            make_workbook_from_sheets({"Worksheet": reversed_sheet}),
            ("row", 2, "change", 1),
        ),
        (
            make_workbook(
                make_sheet_row(),
                make_sheet_row(turnover=None),
                make_sheet_row(volume="1.0"),
            ),
            ("row", 3, "turnover", 3),
        ),
        (make_workbook(make_sheet_row(quote_date=45947)), ("row", 2, "date", 1)),
        (make_workbook(make_sheet_row(), [], make_sheet_row()), ("row", 3, "date", 3)),
    ]
    result = load(spark, [content for content, _ in cases])
    assert_same_rows(
        result.verdicts.select(
            "workbook_id", "verdict", "error_row", "error_column", "data_rows"
        ),
        [
            (workbook_id, *expected)
            for workbook_id, (_, expected) in enumerate(cases, 1)
        ],
    )
    assert_same_rows(
        result.rows.select("workbook_id", "instrument"),
        [(1, None), (1, " A "), (1, "11")],
    )


def test_stored_workbooks_contain_consistent_quotes(spark, medium_dir):
    audit_rows = loading.workbook_load_audit(spark, medium_dir).collect()
    quote_rows = loading.scan_quote_workbooks(spark, medium_dir).collect()
    assert Counter(row.verdict for row in audit_rows) == {
        "accepted": 41,
        "file": 2,
        "sheet": 2,
        "header": 2,
        "row": 3,
    }
    assert sum(row.data_rows or 0 for row in audit_rows) == len(quote_rows) == 955
    traded_rows = [
        row for row in quote_rows if row.row_error is None and row.volume > 0
    ]
    assert (
        sum(row.min_price <= row.opening_price <= row.max_price for row in traded_rows)
        > 0.95 * len(traded_rows)
        > 0
    )
