"""Tests for source mixing against a reference allocation that iteratively caps and redistributes targets."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from lotwise.llm.mixing import assign_cyclic_weights, mix_sources
from lotwise.llm.queries import source_mix
from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    table,
    words,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_rows


def reference_allocation(sizes, weights):
    targets, remaining_budget, uncapped_weights = {}, sum(sizes.values()), dict(weights)
    while over_cap := [
        name
        for name in uncapped_weights
        if remaining_budget * uncapped_weights[name] / sum(uncapped_weights.values())
        > 3 * sizes[name]
    ]:
        for name in over_cap:
            targets[name] = 3.0 * sizes[name]
            remaining_budget -= targets[name]
            del uncapped_weights[name]
    return targets | {
        name: remaining_budget * weight / sum(uncapped_weights.values())
        for name, weight in uncapped_weights.items()
    }


def test_report_meets_capped_targets_on_edge_case_documents(spark, tmp_path):
    sources = ["Z", "a", "a", "a", "b", "é", "😀", "￮", None]
    documents = table(
        [
            *edge_case_rows(),
            (1, None, "mute"),
            *((n, generate_prose(n, n * 9), sources[n % 9]) for n in range(2, 90)),
        ]
    )
    rows, sizes = documents.to_pylist(), Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    targets = reference_allocation(
        sizes,
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1])),
    )
    assert (
        1
        < sum(targets[name] == 3 * size for name, size in sizes.items())
        < len(sizes) - 1
    )

    report = source_mix(spark, write_tables(tmp_path, documents=documents))
    assert_native_plan(report)
    assert_same_rows(
        report.drop("taken"),
        [
            (
                row["doc_id"],
                len(words(row["text"])),
                sizes[name := row["source"]],
                targets[name],
                name,
            )
            for row in rows
        ],
    )
    sampled_words = Counter()
    for row in report.collect():
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )


@pytest.fixture(scope="module")
def planned(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_prose(n, 20 + n % 50), "hot" if n % 3 else f"s{n % 4}")
            for n in [*range(300), 1, 1]
        ],
    )
    weights = spark.createDataFrame(
        [("hot", 4), ("s0", 2), ("s1", 2), ("s2", 1), ("absent", 9)],
        ["source", "weight"],
    )
    return docs, weights, mix_sources(docs, weights, block_words=16)


def test_every_schedule_prefix_approximates_source_weights(planned):
    segments_by_slot = defaultdict(list)
    for segment in planned[2].schedule.orderBy("slot", "place").collect():
        assert segment.place == sum(
            previous.words for previous in segments_by_slot[segment.slot]
        )
        segments_by_slot[segment.slot].append(segment)
    assert (
        sum(
            sum(segment.words for segment in segments) != 16
            for segments in segments_by_slot.values()
        )
        <= 4
    )
    slots_per_source = Counter()
    for num_slots, segments in enumerate(segments_by_slot.values(), 1):
        slots_per_source.update({segment.source for segment in segments})
        assert all(
            abs(slots_per_source[name] - num_slots * weight / 9) < 5
            for name, weight in [("hot", 4), ("s0", 2), ("s2", 1)]
        )
    assert (
        slots_per_source.total() == len(segments_by_slot)
        and "s3" not in slots_per_source
    )


def test_schedule_is_independent_of_partitioning(planned, configure):
    docs, weights, mix = planned
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_mix = mix_sources(docs.repartition(5), weights, block_words=16)
    assert_same_rows(repartitioned_mix.schedule, collect_rows(mix.schedule))


def test_apply_upsamples_and_downsamples_whole_rows(planned):
    docs, _, mix = planned
    mixed_docs = mix.apply(docs)
    assert mixed_docs.columns == docs.columns
    sampled_words = Counter()
    for row in mixed_docs.collect():
        sampled_words[row.source] += len(words(row.text))
    assert all(
        abs(sampled_words[name] - target) <= 35
        for name, target in collect_rows(mix.documents.select("source", "target"))
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents_df(spark, [])
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]))
    assert mix.documents.count() == mix.schedule.count() == 0
