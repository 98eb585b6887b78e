"""Tests for the line-level CRF against brute-force enumeration, and for the quality classifier on held-out data."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotwise.llm.chain_crf import ChainCrf
from lotwise.llm.documents import read_documents, read_labels
from lotwise.llm.quality import train_quality_model
from lotwise.llm.queries import quality_scores
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    table,
    to_arrow_table,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_rows


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    offsets = [0, 1, 6, 9]
    marginals = []
    transitions = np.zeros((2, 2))
    log_partition = 0
    for start, end in itertools.pairwise(offsets):
        label_sequences = np.array(list(itertools.product([0, 1], repeat=end - start)))
        label_pairs = label_sequences[:, :-1], label_sequences[:, 1:]
        weights = np.exp(
            label_sequences @ features[start:end] @ crf.weights
            + crf.transitions[label_pairs].sum(axis=1)
        )
        marginals.extend(weights @ label_sequences / weights.sum())
        np.add.at(transitions, label_pairs, weights[:, None] / weights.sum())
        log_partition += np.log(weights.sum())
    posterior = crf.posterior(features, np.array(offsets))
    assert all(map(np.allclose, posterior, (marginals, transitions, log_partition)))


def test_fit_learns_emission_and_transition_weights():
    rng = np.random.default_rng(2)
    labels = np.cumsum(rng.random(4000) < 0.05) % 2
    features = np.column_stack([2 * labels - 1 + rng.normal(size=4000), np.ones(4000)])
    offsets = np.arange(0, 4001, 40)
    crf = ChainCrf.fit(features, labels, offsets, penalty=1.0, iterations=100)
    assert np.mean((features[:, 0] > 0) == labels) < 0.87
    assert np.mean((crf.posterior(features, offsets).marginals > 0.5) == labels) > 0.94


def test_classifier_meets_minimum_recall_on_held_out_documents(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", ["doc_id", "quality"]))
    report = quality_scores(spark, medium_dir).collect()
    assert len(report) == len(read_stored_rows(medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )
    for label, min_recall in [(1, 0.97), (0, 0.7)]:
        held_out_rows = [
            row for row in report if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = read_stored_rows(small_dir, "labels", ["doc_id", "quality"])
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    data_dir = write_tables(
        tmp_path,
        documents=table(read_stored_rows(small_dir)),
        labels=to_arrow_table(flipped_labels, LABELS_SCHEMA),
    )
    assert flipped_labels != labels
    assert_same_rows(
        quality_scores(spark, data_dir), collect_rows(quality_scores(spark, small_dir))
    )


def test_score_tracks_fraction_of_high_quality_bytes_in_full_text(spark, medium_dir):
    model = train_quality_model(
        read_documents(spark, medium_dir), read_labels(spark, medium_dir)
    )
    texts = [text for _, text in read_stored_rows(medium_dir)]
    scores = model.scores(pa.array(texts))
    good_text, bad_text = (
        "\n".join(itertools.compress(texts, mask))[:60_000]
        for mask in (scores > 0.9, scores < 0.1)
    )
    mixed_scores = model.scores(
        pa.array(
            [f"{good_text}\n{bad_text[:20_000]}", f"{good_text[:20_000]}\n{bad_text}"]
        )
    )
    assert mixed_scores == pytest.approx([0.75, 0.25], abs=0.1)
    assert model.scores(pa.array(texts[5:6])) == pytest.approx(scores[5:6])


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = make_documents_df(
        spark,
        [
            *edge_case_rows(),
            *(
                (n, generate_prose(n, 80) if n % 2 else "BUY!! " * n)
                for n in range(1, 40)
            ),
        ],
    )
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 1),
        (9005, 0),
        (9005, 1),
        (1, 1),
    ]
    labels = spark.createDataFrame(
        to_arrow_table(
            [*edge_case_labels, *((n, n % 2) for n in range(1, 30))], LABELS_SCHEMA
        )
    )
    scores = collect_rows(
        docs.select(
            "doc_id",
            train_quality_model(docs, labels, sample_size=25).score(col("text")),
        )
    )
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[9001] == dict(scores)[9002]
    assert all((dict(scores)[n] > 0.5) == n % 2 for n in range(30, 40))


def test_score_defaults_to_one_half_without_labels(spark):
    empty_docs = make_documents_df(spark, [])
    score = train_quality_model(
        empty_docs, spark.createDataFrame(to_arrow_table([], LABELS_SCHEMA))
    ).score(col("text"))
    assert collect_rows(empty_docs.select(score)) == []
    assert set(
        collect_rows(make_documents_df(spark, edge_case_rows()).select(score))
    ) == {(0.5,)}


def test_training_at_sample_size_limit_uses_all_parts_of_documents(spark):
    # Synthetic test data: pages with an identical header followed by either prose or spam.
    def make_page(doc_id):
        body = "\n".join(
            generate_prose(100 * doc_id + line, 20).replace("\n", " ")
            for line in range(48)
        )
        return "the same opening on every page.\n" * 16 + (
            body if doc_id % 2 else body.upper().replace(" ", "!! $$ ")
        )

    labels = spark.createDataFrame(
        to_arrow_table([(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    )
    model = train_quality_model(
        make_documents_df(spark, [(n, make_page(n)) for n in range(40)]),
        labels,
        sample_size=40,
    )
    assert (
        list(model.scores(pa.array([make_page(n) for n in range(40, 50)])) >= 0.3)
        == [False, True] * 5
    )
