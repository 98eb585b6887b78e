"""Tests for loading CSV files with a header row. All test files are synthetic; some are intentionally malformed."""

from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lotwise.operators.profit import REPORT_INPUT_COLUMNS
from lotwise.queries import loading
from lotwise.schemas import ORDER, QUOTE_SCHEMA, TARGET_SCHEMA
from lotwise.sources.csv_blocks import BLOCK_BYTES_SETTING
from lotwise.sources.csv_files import (
    ORDER_LAYOUT,
    QUOTE_LAYOUT,
    TARGET_LAYOUT,
    CsvLayout,
    infer_column_types,
    load_csv_files,
    read_csv_files,
)
from tests.support import by_hand
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.rows import table, write_files

HEADER = "instrument;upside;created_by;created_at\n"


def files(spark, contents):
    return table(spark, "csv_files", ({"content": content} for content in contents))


@pytest.fixture(scope="module")
def stored(medium_dir):
    return pq.read_table(f"{medium_dir}/csv_files.parquet").to_pylist()


def test_columns_are_resolved_from_each_file_header(spark):
    contents = [
        HEADER + "ALFA;10.8;desk;2025-04-24",
        '\ufeff\r\ncreated_at;note;"upside";created_by;instrument\r\n\r\n;"a\r\nb";-7;"x;""y""";"" \r\n;;;;\r\n',
    ]
    assert_same_rows(
        load_csv_files(files(spark, contents), TARGET_LAYOUT).rows.select(
            "file_id", "row_no", *TARGET_SCHEMA
        ),
        [
            (1, 1, "ALFA", 10.8, "desk", date(2025, 4, 24)),
            (2, 1, " ", -7.0, 'x;"y"', None),
            (2, 2, *[None] * 4),
        ],
    )


def test_validation_error_sets_verdict_and_rejects_whole_file(spark):
    valid_line = "ALFA;1;desk;2025-04-24\n"
    cases = [
        (HEADER, ("accepted", None, None, 0)),
        ("", ("header", None, "instrument", 0)),
        (
            HEADER.replace("upside", "Upside") + valid_line,
            ("header", None, "upside", 1),
        ),
        (HEADER + valid_line + "ALFA;1;desk\n", ("shape", 2, None, 2)),
        (HEADER + valid_line + "ALFA;1,5;desk;2025-02-30\n", ("value", 2, "upside", 2)),
    ]
    result = load_csv_files(
        files(spark, [content for content, _ in cases]), TARGET_LAYOUT
    )
    assert_same_rows(
        result.verdicts.select(
            "file_id", "verdict", "error_row", "error_column", "records"
        ),
        [(file_id, *verdict) for file_id, (_, verdict) in enumerate(cases, 1)],
    )
    assert result.rows.isEmpty()


def test_both_quote_layouts_load_into_one_table(spark):
    common_columns = "instrument;opening_price;max_price;min_price;closing_price;volume;transaction_number"
    contents = [
        f"market_data_downloaded_at;{common_columns}\n2025-10-17;A;1;2;3;4;5;6",
        f"market_data_downloaded_at;{common_columns};open_position_number;date\nyesterday;A;1;2;3;4;5;6;7;2025-10-18",
    ]
    common_values = ("A", 1.0, 2.0, 3.0, 4.0, 5, 6)
    assert_same_rows(
        load_csv_files(files(spark, contents), QUOTE_LAYOUT).rows.select(*QUOTE_SCHEMA),
        [
            (date(2025, 10, 17), *common_values, None),
            (date(2025, 10, 18), *common_values, 7),
        ],
    )


def test_schema_inference_picks_narrowest_compatible_type(spark):
    content = (
        "a;b;c;d;e;f;f\n"
        "TRUE;1;1;2025-01-31;2025-01-31T09:00:00Z;;1\n"
        "false;;9223372036854775808;2024-02-29;2025-01-31T09:00:01Z;; 2\n"
        "skipped;record\n"
    )
    types = ["boolean", "integer", "double", "date", "timestamp", "string", "string"]
    non_null_counts = [2, 1, 2, 2, 2, 0, 2]
    assert_same_rows(
        infer_column_types(files(spark, [content, ""])),
        [
            (
                1,
                n + 1,
                "abcdeff"[n],
                types[n],
                non_null_counts[n],
                2 - non_null_counts[n],
            )
            for n in range(7)
        ],
    )


def test_out_of_range_number_is_inferred_as_double(spark):
    assert (
        infer_column_types(files(spark, ["a\n1e999\n2.5"])).first().inferred_type
        == "double"
    )


@pytest.mark.parametrize("block_bytes", [3, 50])
def test_block_read_matches_whole_file_read(spark, configure, tmp_path, block_bytes):
    rng = Random(4)
    fields = [
        "ż",
        "",
        '"a\nb"',
        '"\n\n;""\r\n"',
        'stray"quote',
        '""',
        '"\n"',
        '"' + "x\n" * 40 + '"',
    ]
    records = [
        f"{first};{second}{eol}"
        for first in fields
        for second in fields
        for eol in ("\n", "\r\n", "\n\n")
    ]
    headers = ["a;b\n", '\ufeff\r\n\n"b";a\r\n', '\ufeff"a";b\n']
    bodies = (
        "".join(rng.choices(records, k=count)) + rng.choice(["", "y;z"])
        for count in range(30)
    )
    texts = [rng.choice(headers) + body for body in bodies]
    texts += [
        texts[9] + "\nshort\n",
        texts[9] + '\nx;"never closed\n' + "x;y\n" * 30,
        "a;c\n" + "x;y\n" * 30,
    ]
    contents = [*(text.encode() for text in texts), texts[20].encode() + b"\xff", b""]
    layout = CsvLayout({"a": "string", "b": "string"})

    configure(BLOCK_BYTES_SETTING, block_bytes)
    blocks = read_csv_files(
        spark,
        write_files(
            tmp_path, {f"file_id={n}": data for n, data in enumerate(contents)}
        ),
    )
    assert blocks.count() > 5 * len(contents)
    block_result = load_csv_files(blocks.drop("path"), layout)
    assert_same_rows(
        block_result.rows,
        [
            (n, *row)
            for n, text in enumerate(texts)
            for row in by_hand.load_csv(text, layout)
        ],
    )
    file_result = load_csv_files(
        spark.createDataFrame(enumerate(contents), "file_id bigint, content binary"),
        layout,
    )
    assert_same_rows(block_result.verdicts, collect_rows(file_result.verdicts))


@pytest.mark.parametrize("records", [1000, 4000])
def test_partition_size_does_not_grow_with_file_size(
    spark, configure, tmp_path, records
):
    content = "a;b\n" + "".join(f"{i:07};x\n" for i in range(records))
    configure(BLOCK_BYTES_SETTING, 500)
    configure("spark.sql.files.maxPartitionBytes", 1000)
    blocks = read_csv_files(
        spark, write_files(tmp_path, {"rows.csv": content.encode()})
    )
    df = load_csv_files(blocks, CsvLayout({"a": "bigint"})).rows
    assert_same_rows(df.select("row_no", "a"), [(i + 1, i) for i in range(records)])
    assert (
        max(
            partition["count"]
            for partition in df.groupBy(spark_partition_id()).count().collect()
        )
        == 100
    )


def test_schema_inference_on_stored_files_matches_reference(spark, medium_dir, stored):
    expected = [
        (file["file_id"], *column)
        for file in stored
        for column in by_hand.infer_columns(file["content"])
    ]
    assert_same_rows(loading.csv_schema_inference(spark, medium_dir), expected)


def test_load_audit_of_stored_files_matches_reference(spark, medium_dir, stored):
    layouts = {"orders": ORDER_LAYOUT, "targets": TARGET_LAYOUT, "quotes": QUOTE_LAYOUT}
    row_counts = {
        file["file_id"]: len(by_hand.load_csv(file["content"], layouts[file["kind"]]))
        for file in stored
    }
    verdicts = loading.csv_load_audit(spark, medium_dir).collect()
    assert {
        row.file_id: row.records if row.verdict == "accepted" else 0 for row in verdicts
    } == row_counts


def test_loading_stored_order_files_matches_reference(spark, medium_dir, stored):
    layout = CsvLayout(ORDER, optional=ORDER.keys() - REPORT_INPUT_COLUMNS)
    expected = [
        (file["file_id"], file["account_id"], *row)
        for file in stored
        if file["kind"] == "orders"
        for row in by_hand.load_csv(file["content"], layout)
    ]
    assert_same_rows(loading.scan_delimited(spark, medium_dir), expected)
