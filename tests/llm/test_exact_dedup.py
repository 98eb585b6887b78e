"""Tests for exact deduplication against reference SQL and a Python group-by on the full text."""

import pytest

from lotwise.llm import queries_sql
from lotwise.llm.exact_dedup import find_exact_duplicates
from lotwise.llm.queries import exact_copies
from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    ascii_lower,
    edge_case_rows,
    generate_prose,
    run_sql,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support.comparison import assert_same_rows, assert_same_table

ROWS = [
    *edge_case_rows(),
    (1, "Same Text. Twice."),
    (2, "sAME tEXT. tWICE."),
    (3, "Same Text. Twice. "),
    (4, "É"),
    (5, "é"),
    (6, "first.second."),
    (7, "second.first."),
    (None, "second.first."),
    (8, generate_prose(902, 30_000) + "!"),
    *((n, generate_prose(1, 300)) for n in range(100, 500)),
    *((n, f"Text {n}.") for n in range(500, 540)),
]


def test_report_matches_reference_sql(spark, medium_dir, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=table([*read_stored_rows(medium_dir), *ROWS])
    )
    report = exact_copies(spark, data_dir)
    assert_native_plan(report)
    assert_same_table(report, run_sql(data_dir, queries_sql.EXACT_COPIES, "documents"))


@pytest.mark.parametrize("bits", [2, 64])
def test_fingerprint_collisions_do_not_affect_result(spark, bits):
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(ascii_lower(text), []).append(doc_id)
    expected = [
        (
            doc_id,
            keep_id := max(set(ids) - {None}, default=None),
            len(ids),
            doc_id == keep_id,
        )
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    result = find_exact_duplicates(
        make_documents_df(spark, ROWS), sentences_per_chunk=2, fingerprint_bits=bits
    )
    assert_same_rows(result.select("doc_id", "keep_id", "group_size", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
