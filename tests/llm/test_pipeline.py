"""Tests for the corpus pipeline stages, run individually and in sequence."""

from collections import Counter

import pytest

import corpus_pipeline
from lotwise.llm.frames import materialize
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    table,
    to_arrow_table,
    words,
    write_tables,
)

CLEAN_DOCS = [(n, generate_prose(n, 150)) for n in range(60)]
# Synthetic test data: spam, duplicates and a leaked benchmark item.
LOW_QUALITY_DOCS = [
    (n, generate_prose(n, 150).upper().replace(" ", "!! $$ ")) for n in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, generate_prose(3, 150)),
    (201, generate_prose(4, 148)),
    CLEAN_DOCS[5],
    (None, generate_prose(6, 150)),
]
BENCHMARK_ITEM = "kaka lolo mimi tutu nono veve zizi kalo lomi mitu tuno nove"
CONTAMINATED_DOCS = [
    (300, f"{generate_prose(300, 90)} {BENCHMARK_ITEM}. {generate_prose(301, 60)}")
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labels = [
        *((n, 1) for n, _ in CLEAN_DOCS[:40]),
        *((n, 0) for n, _ in LOW_QUALITY_DOCS[:12]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=table(
            [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
        ),
        labels=to_arrow_table(labels, LABELS_SCHEMA),
        benchmark=to_arrow_table([(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA),
    )


def count_documents(docs):
    return Counter((row.doc_id, row.text) for row in docs.collect())


def test_every_stage_takes_effect_and_filters_preserve_clean_documents(spark, data_dir):
    docs = make_documents_df(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    )
    outputs = {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = count_documents(docs)
        assert docs.columns == input_columns + ["slot"] * (name == "sharding")
    assert outputs["quality"] == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS]
    )
    assert outputs["near_dedup"] == Counter([*CLEAN_DOCS, *CONTAMINATED_DOCS])
    assert outputs["decontamination"] == Counter(CLEAN_DOCS)
    assert outputs["sharding"] == outputs["mixing"] and set(outputs["mixing"]) < set(
        CLEAN_DOCS
    )
    assert dict(docs.groupBy("source").count().collect()) == {
        "books": 23,
        "web": 9,
        "ünï": 5,
        None: 23,
    }
    assert docs.select("shard").distinct().count() == 40


def test_each_stage_handles_edge_case_rows(spark, data_dir):
    input_counts = Counter(edge_case_rows())
    outputs = {
        name: count_documents(
            stage(spark, make_documents_df(spark, edge_case_rows()), data_dir)
        )
        for name, stage in corpus_pipeline.STAGES
    }
    assert (
        outputs["quality"] <= input_counts
        and outputs["quality"][9005, generate_prose(903, 100)] == 2
    )
    assert outputs["quality"][9001, None] == outputs["quality"][9002, ""]
    assert outputs["near_dedup"] == Counter(set(input_counts))
    assert outputs["decontamination"] == outputs["sharding"] == input_counts
    assert outputs["mixing"] and all(
        words(row[1]) and count <= 3 * input_counts[row]
        for row, count in outputs["mixing"].items()
    )


def test_empty_input_returns_no_rows_with_expected_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=table([]),
        labels=to_arrow_table([], LABELS_SCHEMA),
        benchmark=to_arrow_table([], BENCHMARK_SCHEMA),
    )
    result = corpus_pipeline.run_pipeline(spark, data_dir)
    assert (
        result.columns == [*DOCUMENTS_SCHEMA.names, "shard", "slot"]
        and result.count() == 0
    )
