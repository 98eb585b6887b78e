"""Tests for decontamination against a brute-force n-gram SQL reference and hand-written cases."""

import pytest

from lotwise.llm import queries_sql
from lotwise.llm.decontamination import (
    find_benchmark_overlaps,
    build_contamination_report,
)
from lotwise.llm.queries import benchmark_contamination
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    to_arrow_table,
)
from tests.support.comparison import assert_same_rows, assert_same_table

# Synthetic items: a long item, a near-duplicate under another id, short items, and items with no words or no id.
BENCHMARK_ITEMS = [
    (9, "a b c d e f g h i j k l"),
    (10, "A, b; c d e f g h i J"),
    (10, "solo"),
    (11, "three short words"),
    (12, "q r s t u v w"),
    (13, None),
    (14, "?!"),
    (None, "nameless item"),
]
CASES = [
    ((1, "x A-b_c d\ne f g h i j k, y"), (13, 11, ["10", "9"])),
    ((2, "a b c d e f g h i x j k l"), (13, 0, [])),
    ((3, "c d e f g h i j k l"), (10, 10, ["9"])),
    ((4, "Solo solos three short words solo"), (6, 5, ["10", "11"])),
    ((5, "short words q r s t u v"), (8, 0, [])),
    ((6, "q r s t u v w a nameless item"), (10, 9, ["12"])),
    ((None, "solo"), (1, 1, ["10"])),
    ((None, "solo"), (1, 1, ["10"])),
    ((7, None), (0, 0, [])),
    ((8, "é " * 50_000 + "solo"), (50_001, 1, ["10"])),
]


def test_report_matches_reference_sql(spark, small_dir, tmp_path):
    items = [
        *read_stored_rows(small_dir, "benchmark", ["item_id", "text"]),
        *BENCHMARK_ITEMS,
        (15, generate_prose(903, 100)[90:300]),
    ]
    rows = [
        *read_stored_rows(small_dir),
        *(row for row in edge_case_rows() if row[0] != 9004),
        *(row for row, _ in CASES[:-1]),
    ]
    data_dir = corpus.write_tables(
        tmp_path,
        documents=corpus.table(rows),
        benchmark=to_arrow_table(items, BENCHMARK_SCHEMA),
    )
    report = benchmark_contamination(spark, data_dir)
    corpus.assert_native_plan(report)
    assert_same_table(
        report,
        corpus.run_sql(
            data_dir, queries_sql.BENCHMARK_CONTAMINATION, "documents", "benchmark"
        ),
    )


@pytest.mark.parametrize("settings", [{}, {"broadcast_bytes": 0, "shingle_words": 2}])
def test_finds_expected_overlaps_with_and_without_broadcast(spark, configure, settings):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = make_documents_df(spark, [row for row, _ in CASES])
    overlaps = find_benchmark_overlaps(
        docs,
        spark.createDataFrame(to_arrow_table(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)),
        **settings,
    )
    assert_same_rows(
        build_contamination_report(docs, overlaps),
        [(row[0], *expected, expected[1] > 0) for row, expected in CASES],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, "solo")], [])]
)
def test_empty_input_returns_no_overlaps(spark, rows, items):
    assert (
        find_benchmark_overlaps(
            make_documents_df(spark, rows),
            spark.createDataFrame(to_arrow_table(items, BENCHMARK_SCHEMA)),
        ).count()
        == 0
    )
