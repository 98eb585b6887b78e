"""Compare suffix deduplication with a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.arrays import to_bytes_and_offsets
from lotwise.llm.queries import repeated_passages
from lotwise.llm.suffix_dedup import remove_repeated_spans
from lotwise.llm.suffix_sort import find_anchor_runs, find_repeated_suffixes
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support.comparison import assert_same_rows


def reference_suffix_dedup(rows, depth):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + depth]
        for _, data in texts
        for start in range(len(data) - depth + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if counts[data[start : start + depth]] > 1:
                duplicate_mask[start : start + depth] = b"\x01" * depth
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", duplicate_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )


@settings(deadline=None)
@given(st.text("ab", min_size=20, max_size=300), st.integers(2, 20))
def test_radix_sort_returns_exactly_the_repeated_windows(text, depth):
    starts = np.arange(len(text) - depth + 1)
    counts = Counter(text[start : start + depth] for start in starts)
    repeated_starts = find_repeated_suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, depth
    )
    assert sorted(repeated_starts) == [
        start for start in starts if counts[text[start : start + depth]] > 1
    ]


@pytest.mark.parametrize("gram", [1, 7, 8, 21, 40])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(gram):
    texts = [
        text.encode()
        for text in (
            generate_prose(1, 6000),
            "",
            "ab" * 900,
            "short",
            generate_prose(1, 6000)[77:],
            "z" * 40,
        )
    ]
    anchor_by_window, covered = {}, []
    for runs in find_anchor_runs(*to_bytes_and_offsets(pa.array(texts)), 40, gram):
        for row, start, count, anchor, may_repeat in zip(*runs, strict=True):
            windows = [
                texts[row][offset : offset + 40]
                for offset in range(start, start + count)
            ]
            assert all(
                anchor_by_window.setdefault(window, anchor) == anchor
                for window in windows
            )
            assert may_repeat or len(set(windows)) == count
            covered += [(row, offset) for offset in range(start, start + count)]
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


def test_report_matches_reference_on_stored_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    passage = "".join(random.Random(1).choices("abcdefgh", k=1200))
    rows = [
        *read_stored_rows(small_dir),
        *edge_case_rows(),
        (8001, f"<{passage[:400]}>"),
        (8002, f"[{passage[:400]}]"),
        (8003, f"<{passage[400:799]}>"),
        (8004, f"[{passage[400:799]}]"),
        (8005, passage[800:]),
        (8006, passage[800:1000]),
        (8007, passage[1000:]),
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_suffix_dedup(rows, 400)
    ]
    assert [row[2] for row in expected[-7:]] == [400, 400, 0, 0, 0, 0, 0]
    assert_same_rows(
        repeated_passages(spark, write_tables(tmp_path, documents=table(rows))),
        expected,
    )


def test_salting_preserves_every_copy_of_a_heavily_duplicated_row(spark):
    rows = [
        *[(None, generate_prose(1, 20))] * 1500,
        (1, f"{generate_prose(2, 20)} {generate_prose(1, 15)}"),
        (2, generate_prose(3, 20)),
    ]
    assert_same_rows(
        remove_repeated_spans(make_documents_df(spark, rows), depth=40).drop("key"),
        reference_suffix_dedup(rows, 40),
    )


def test_repartitioning_skewed_anchors_does_not_change_result(spark):
    shared_passage = generate_prose(2, 14)
    rows = [
        *(
            (
                n,
                f"{generate_prose(n, 12)} {shared_passage} {generate_prose(n + 100, 12)}",
            )
            for n in range(10, 60)
        ),
        *((n, generate_prose(3, 40)) for n in range(60, 80)),
        *((n, "ab" * n + "q" * n) for n in range(80, 95)),
    ]
    result_df = remove_repeated_spans(
        make_documents_df(spark, rows), depth=50, group_runs=3
    )
    assert_same_rows(result_df.drop("key"), reference_suffix_dedup(rows, 50))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).count() == 0
