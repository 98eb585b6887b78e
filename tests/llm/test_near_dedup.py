"""Tests for near-duplicate detection against a brute-force, all-pairs Jaccard comparison."""

import random
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, when

from lotwise.llm.near_dedup import SimilarityConfig, find_near_duplicates
from lotwise.llm.queries import near_copies
from lotwise.llm.shingle_sets import build_shingle_sets
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    table,
    words,
    write_tables,
)
from tests.support.comparison import assert_same_rows


def shingles(text, shingle_size):
    tokens = words(text)
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(1, len(tokens) - shingle_size + 1))
        if tokens
    }


def brute_force_dedup(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        ):
            for index in (merged := components[left] | components[right]):
                components[index] = merged
    min_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(shingle_sets[index]), min_ids[index], doc_id == min_ids[index])
        for index, (doc_id, _) in enumerate(rows)
    ]


def make_numbered_tokens(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "É", " ", "\n", "\x00", "\x1c", "abcdefgh" * 4])
        ).map("".join)
    )
)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    hashed_sets = [
        set(hashes) for hashes in build_shingle_sets(pa.array(texts, pa.string()), 3)
    ]
    reference_sets = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_report_matches_brute_force_on_stored_edge_case_and_borderline_documents(
    spark, small_dir, tmp_path
):
    at_threshold = [
        (5000 + n, make_numbered_tokens(f"p{n // 2}_", 0, 43 + n % 2 * 10))
        for n in range(200)
    ]
    below_threshold = [
        (6000 + n, make_numbered_tokens(f"q{n // 2}_", 0, 43 + n % 2 * 11))
        for n in range(40)
    ]
    transitive_chain = [
        (7000 - n, make_numbered_tokens("c", 8 * n, 8 * n + 100)) for n in range(12)
    ]
    short_docs = [
        (7100, "ONE"),
        (7101, "two words"),
        (7102, "Two\twords "),
        (7103, "two words more"),
    ]
    rows = [
        *read_stored_rows(small_dir),
        *edge_case_rows(),
        *at_threshold,
        *below_threshold,
        *transitive_chain,
        *short_docs,
        (1, generate_prose(902, 29_000)),
    ]
    assert_same_rows(
        near_copies(spark, write_tables(tmp_path, documents=table(rows))),
        brute_force_dedup(rows, 4),
    )


def test_group_much_larger_than_block_size_loses_no_matches(spark):
    rng = random.Random(1)

    def make_edited_text(num_edits):
        tokens = make_numbered_tokens("w", 0, 150).split()
        for _ in range(num_edits):
            tokens[rng.randrange(150)] = str(rng.random())
        return " ".join(tokens)

    rows = [(n, make_edited_text(n % 6)) for n in range(180)]
    result = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_sets=4)
    )
    assert_same_rows(result.drop("key", "keeper"), brute_force_dedup(rows, 5))


def test_identical_rows_exceeding_block_size_are_compared_once(spark):
    row_id = col("id")
    text = when(row_id == 0, make_numbered_tokens("w", 0, 41)).when(
        row_id < 200, make_numbered_tokens("w", 0, 42)
    )
    docs = spark.range(100_200).select(
        when(row_id < 200, least(row_id, lit(1))).alias("doc_id"),
        text.otherwise(make_numbered_tokens("w", 0, 40)).alias("text"),
    )
    result_counts = (
        find_near_duplicates(docs).groupBy("doc_id", "component_id", "kept").count()
    )
    assert_same_rows(
        result_counts, [(0, 0, True, 1), (1, 0, False, 199), (None, 0, False, 100_000)]
    )


def test_tree_count_increases_with_depth_and_recall():
    assert (
        SimilarityConfig(recall=0.9).trees(4)
        < SimilarityConfig().trees(4)
        < SimilarityConfig().trees(16)
    )
    assert SimilarityConfig(percent=100).trees(16) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
