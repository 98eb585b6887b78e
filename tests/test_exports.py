"""Tests for loading broker exports. All test files are synthetic; some are intentionally malformed."""

import codecs
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lotwise import InvalidInputError, Tariff
from lotwise.functions.delimited import split_fields
from lotwise.operators.orders import normalize_orders
from lotwise.operators.profit import profit_report
from lotwise.plans.ingest import build_order_history, ingest_order_messages
from lotwise.queries import loading
from lotwise.schemas import ORDER
from lotwise.sources.exports import HEADER, load_exports, order_lines
from tests.support import by_hand
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_export, make_order_line, table

VALID_LINE = make_order_line()

VERDICT_CASES = [
    (make_export(), ("accepted", None, 0, 0)),
    (make_export(VALID_LINE, " \xa0", f"\t{VALID_LINE}\xa0"), ("accepted", None, 2, 0)),
    (b"", ("header", None, 0, 0)),
    (f"{HEADER} \n{VALID_LINE}".encode("cp1250"), ("header", None, 0, 0)),
    (f"{HEADER}\n{VALID_LINE}".encode(), ("header", None, 0, 0)),
    (codecs.BOM_UTF8 + make_export(VALID_LINE), ("encoding", None, 0, 0)),
    (
        make_export(make_order_line(side="B"), VALID_LINE + ";", VALID_LINE[:20]),
        ("shape", 5, 3, 3),
    ),
    (make_export(VALID_LINE, HEADER), ("side", 5, 2, 1)),
    (make_export(make_order_line(price_limit="", side="B")), ("type", 4, 1, 1)),
    (make_export(make_order_line(quantity="1\xa0000")), ("quantity", 4, 1, 1)),
    (make_export(make_order_line(filled_quantity="1.5")), ("filled_quantity", 4, 1, 1)),
    (make_export(make_order_line(price_limit="1 234,50")), ("price", 4, 1, 1)),
    (
        make_export(make_order_line(price_limit="", activation_limit="9")),
        ("commission", 4, 1, 1),
    ),
    (
        make_export(make_order_line(status="Wygasłe"), make_order_line(side="B")),
        ("status", 4, 2, 2),
    ),
    (make_export(make_order_line(order_date="26.10.2025 02:30:00")), ("time", 4, 1, 1)),
]


def files(spark, contents):
    return table(
        spark, "broker_exports", ({"content": content} for content in contents)
    )


@pytest.fixture(scope="module")
def stored(medium_dir):
    return pq.read_table(f"{medium_dir}/broker_exports.parquet").to_pylist()


def test_validation_error_sets_verdict_and_rejects_only_affected_file(spark):
    result = load_exports(files(spark, [content for content, _ in VERDICT_CASES]))
    assert_same_rows(
        result.verdicts.select(
            "export_id", "verdict", "error_line", "order_lines", "bad_lines"
        ),
        [
            (export_id, *verdict)
            for export_id, (_, verdict) in enumerate(VERDICT_CASES, 1)
        ],
    )
    assert_same_rows(result.rows.select("export_id", "line_no"), [(2, 4), (2, 6)])


def test_timestamp_one_day_before_dst_gap_is_valid(spark):
    result = load_exports(
        files(spark, [make_export(make_order_line(order_date="29.03.2025 02:30:00"))])
    )
    assert_same_rows(
        result.rows.select("submission_time"), [(datetime(2025, 3, 29, 1, 30),)]
    )


def test_parses_multiline_quoted_fields(spark):
    rng = Random(3)
    tokens = ['"', '"', ";", "\r\n", "\n", " ", "\xa0", "…", "ż"]
    contents = [
        make_export("".join(rng.choices(tokens, k=rng.randrange(16))))
        for _ in range(1500)
    ]
    lines_df = order_lines(files(spark, contents)).select(
        "export_id", "line_no", split_fields(col("line"))
    )
    expected = [
        (n, *line)
        for n, data in enumerate(contents, 1)
        for line in by_hand.parse_export_lines(data)[1]
    ]
    assert_same_rows(lines_df, expected)

    result = load_exports(
        files(
            spark,
            [
                make_export(
                    make_order_line(instrument_symbol='"A \r\n\r\n B"'), VALID_LINE
                )
            ],
        )
    )
    assert_same_rows(
        result.rows.select("line_no", "instrument"), [(4, "A\n\nB"), (7, "ALFA")]
    )


def test_parsed_orders_are_independent_of_encoding_line_endings_and_preamble(spark):
    lines = [
        HEADER,
        'Przyjęte;"ŻUBR;""A""";MAIN;K;10;0;8,15;PLN;;14.10.2025 15:07:19',
        "ZREALIZOWANE;ALFA;; s ;100;100;12,00;PLN;12,50;01.04.2025 15:09:10",
    ]
    contents = [
        "\r\n".join(lines).encode("cp1250"),
        b'\x81\x98 "unclosed\n' + "\n".join([*lines, ""]).encode("cp1250"),
        *(
            ("\ufeff" + "\n".join(lines)).encode(encoding)
            for encoding in ("utf-8", "utf-16-le", "utf-16-be")
        ),
    ]
    buy_time = datetime(2025, 10, 14, 13, 7, 19)
    sell_time = datetime(2025, 4, 1, 13, 9, 10)
    orders = [
        (
            'ŻUBR;"A"',
            "Stock",
            "Limit",
            "Buy",
            10,
            0,
            8.15,
            5.0,
            "Pending",
            buy_time,
            "PLN",
            "MAIN",
        ),
        (
            "ALFA",
            "Stock",
            "StopLimit",
            "Sell",
            100,
            100,
            12.0,
            46.8,
            "Filled",
            sell_time,
            "PLN",
            None,
        ),
    ]
    assert_same_rows(
        load_exports(files(spark, contents)).rows.select(*ORDER), orders * len(contents)
    )


def test_decoding_and_splitting_stored_exports_matches_reference(
    spark, medium_dir, stored
):
    assert_same_rows(
        loading.scan_broker_exports(spark, medium_dir),
        [
            (file["export_id"], file["account_id"], by_hand.decode(file["content"]))
            for file in stored
        ],
    )
    lines = [
        (file, *line)
        for file in stored
        for line in by_hand.parse_export_lines(file["content"])[1]
    ]
    assert_same_rows(
        loading.export_order_lines(spark, medium_dir),
        [
            (file["export_id"], n, True, *fields)
            for file, n, fields in lines
            if len(fields) == 10
        ]
        + [
            (file["export_id"], n, False, *[None] * 10)
            for file, n, fields in lines
            if len(fields) != 10
        ],
    )
    assert_same_rows(
        loading.parse_order_lines(spark, medium_dir),
        [
            (file["export_id"], file["account_id"], n, *fields)
            for file, n, fields in lines
            if len(fields) == 10
        ],
    )


def test_load_audit_of_stored_exports_matches_reference(spark, medium_dir, stored):
    expected = [
        (
            file["export_id"],
            file["account_id"],
            *by_hand.load_export(file["content"])[0],
        )
        for file in stored
    ]
    assert_same_rows(loading.export_load_audit(spark, medium_dir), expected)


def test_merging_stored_exports_matches_reference(spark, medium_dir, stored):
    lines_by_key = {}
    for file in sorted(
        stored, key=lambda file: (file["received_at"], file["export_id"])
    ):
        _, orders = by_hand.load_export(file["content"])
        for (
            line_no,
            symbol,
            _,
            _,
            side,
            quantity,
            filled,
            price,
            fee,
            status,
            time,
            *_,
        ) in orders:
            order_key = (file["account_id"], symbol, side, quantity, price, time)
            line = (file["export_id"], line_no, *order_key, status, filled, fee)
            lines_by_key.setdefault(order_key, {}).setdefault(
                file["export_id"], []
            ).append(line)
    expected = [
        (*line, len(by_export))
        for by_export in lines_by_key.values()
        for line in list(by_export.values())[-1]
    ]
    assert_same_rows(loading.export_overlap_merge(spark, medium_dir), expected)


def test_merge_uses_latest_received_export_and_preserves_its_duplicates(spark, out):
    pending = make_order_line(status="Przyjęte", filled_quantity="0")
    no_symbol = make_order_line(instrument_symbol="")
    exports = [
        {
            "content": make_export(VALID_LINE, VALID_LINE, no_symbol),
            "received_at": datetime(2025, 3, 1),
        },
        {
            "content": make_export(pending, no_symbol, make_order_line(quantity="11")),
            "received_at": datetime(2025, 2, 1),
        },
        {
            "content": make_export(pending, "footer"),
            "received_at": datetime(2025, 4, 1),
        },
    ]
    history = build_order_history(table(spark, "broker_exports", exports), out)
    assert_same_rows(
        history.select("export_id", "line_no", "files_seen"),
        [(1, 4, 2), (1, 5, 2), (1, 6, 2), (2, 6, 1)],
    )
    assert_same_rows(
        profit_report(history).select("instrument", "buy_quantity"),
        [("ALFA", 30), (None, 10)],
    )


def test_commission_uses_tariff_for_filled_and_unfilled_orders(spark):
    raw_df = table(
        spark,
        "raw_orders",
        [{"filled_quantity": "1000"}, {"filled_quantity": "0", "status": "Anulowane"}],
    )
    normalized_df = normalize_orders(
        raw_df, Tariff(commission_rate=0.001, minimum_commission=2)
    )
    assert_same_rows(normalized_df.select("commission"), [(10.0,), (2.0,)])


def test_invalid_messages_are_quarantined_once_or_raise_in_strict_mode(spark, out):
    invalid_message = {
        "message_id": 7,
        "side": "B",
        "price_limit": None,
        "activation_limit": " ",
        "order_date": "x",
    }
    raw_df = table(
        spark,
        "raw_orders",
        [{}, {"message_id": 9, "status": "?"}, invalid_message, invalid_message],
    )
    with pytest.raises(InvalidInputError, match="7 is invalid: side"):
        ingest_order_messages(raw_df, out, strict=True)
    orders, rejects = ingest_order_messages(raw_df, out)
    assert orders.count() == 1
    assert_same_rows(
        rejects.select("message_id", "errors", "time_problem", "side"),
        [(7, "side,commission,time", "unreadable", "B"), (9, "status", None, "K")],
    )
