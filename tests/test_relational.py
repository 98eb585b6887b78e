"""Tests for the skew-safe relational operators against plain Python reference implementations."""

import math
import statistics
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import avg, col, lit

from lotwise.relational import clustering
from lotwise.relational.joins import as_of_join, interval_join, salted_join
from lotwise.relational.ordered import (
    MAX_GROUP_ROWS_CONF,
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from lotwise.relational.pairs import generate_candidate_pairs
from lotwise.relational.ranking import mark_median, with_global_rank
from tests.support.comparison import assert_same_rows


@pytest.fixture
def skewed():
    """Return (key, step, value, factor) rows skewed towards two hot keys, one of which is null."""
    rng = Random(4)
    hot_keys = ["hot"] * 8 + [None] * 3
    return [
        (
            rng.choice([*hot_keys, f"small {step % 9}"]),
            step,
            rng.choice([None, *range(-5, 6)]),
            rng.choice([0.0, *[0.999, 1.0, 0.9] * 40]),
        )
        for step in range(900)
    ]


@pytest.mark.parametrize("group_rows", [20, 10_000])
def test_running_aggregates_match_with_and_without_slicing(
    spark, configure, skewed, group_rows
):
    configure(MAX_GROUP_ROWS_CONF, group_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    expected, values_by_key, levels = [], {}, {}
    for key, step, value, factor in skewed:
        non_null = values_by_key[key] = [
            v for v in [*values_by_key.get(key, []), value] if v is not None
        ]
        levels[key] = factor * levels.get(key, 0.0) + step
        aggregates = (
            (sum(non_null), min(non_null), max(non_null))
            if non_null
            else (None, None, None)
        )
        expected.append(
            (
                key,
                step,
                value,
                factor,
                *aggregates,
                levels[key],
                sum(row[0] == key for row in skewed),
            )
        )

    value = col("value")
    df = spark.createDataFrame(skewed, "key string, step int, value int, factor double")
    groups = (
        OrderedGroups.of(df, ["key"], ["step"])
        .with_running(
            total=running_sum(value), least=running_min(value), most=running_max(value)
        )
        .with_recurrence("level", col("factor"), col("step"))
        .with_group_size("size")
    )
    assert (groups.sliced is None) == (group_rows == 10_000)
    assert_same_rows(groups.rows(), expected)


def test_hot_group_slices_stay_small_when_timestamps_are_tied(spark, tiny_slices):
    df = spark.range(8000).withColumns({"key": lit("hot"), "time": lit(0)})
    slice_sizes = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .sliced.groupBy("_slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) < 2000


def test_recurrence_does_not_propagate_nan_across_groups(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    terms = [("a", 1, math.nan), ("a", 2, 1.0), ("b", 1, 2.0), ("b", 2, 3.0)]
    df = spark.createDataFrame(terms, ["key", "step", "term"])
    groups = OrderedGroups.bounded(df, ["key"], ["step"]).with_recurrence(
        "level", lit(0.5), col("term")
    )
    assert_same_rows(
        groups.rows().select("key", "level"),
        [("a", math.nan), ("a", math.nan), ("b", 2.0), ("b", 4.0)],
    )


def test_medians_and_ranks_of_sliced_groups(spark, tiny_slices, skewed):
    scores = [(key, step, step * 37 % 101) for key, step, *_ in skewed]
    df = spark.createDataFrame(scores, "key string, step int, score int")
    medians = (
        mark_median(df, ["key"], "score", ["step"], "middle")
        .groupBy("key")
        .agg(avg("middle"))
    )
    keys = {key for key, *_ in scores}
    assert_same_rows(
        medians,
        [
            (key, float(statistics.median(s for k, _, s in scores if k == key)))
            for key in keys
        ],
    )
    expected_ranks = [
        (*row, 1 + sum(other[2] > row[2] for other in scores)) for row in scores
    ]
    assert_same_rows(with_global_rank(df, "score", ["step"]), expected_ranks)


def test_salted_join_does_not_drop_or_duplicate_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (["hot", "hot", "other", None][row_id % 4], row_id) for row_id in range(200)
    ]
    lookup = spark.createDataFrame([("hot", 1), (None, 2)], "key string, fact int")
    joined = salted_join(
        spark.createDataFrame(rows, "key string, id int"),
        lookup,
        ["key"],
        ["id"],
        "left",
    )
    assert_same_rows(
        joined, [(key, row_id, 1 if key == "hot" else None) for key, row_id in rows]
    )


def test_as_of_and_interval_joins(spark):
    days = [date(1969, 12, 1) + timedelta(days=offset) for offset in range(70)]
    events = [("a", day, day.day) for day in days[5::7]]
    intervals = [
        (key, day, day + timedelta(days=day.day - 3))
        for key in ("a", "b", None)
        for day in days
    ]
    events_df = spark.createDataFrame(events, "key string, day date, value int")
    intervals_df = spark.createDataFrame(intervals, "key string, first date, last date")

    def lookup_as_of(key, day):
        return max(
            (event[1:] for event in events if event[0] == key and event[1] <= day),
            default=(None, None),
        )

    assert_same_rows(
        as_of_join(intervals_df, events_df, "key", col("first"), "day"),
        [(*row, *lookup_as_of(*row[:2])) for row in intervals],
    )
    assert_same_rows(
        interval_join(intervals_df, events_df, "key", "first", "last", "day"),
        [
            (key, start, end, day, value)
            for key, start, end in intervals
            for event_key, day, value in events
            if event_key == key and start <= day <= end
        ],
    )


def test_skewed_signature_yields_each_candidate_pair_once_across_tiles(spark):
    rows = [
        (item, signature, item % 3)
        for signature, size in enumerate([40, 5, 1])
        for item in range(size)
    ]
    df = spark.createDataFrame(rows, "item int, signature int, summary int")
    pairs = generate_candidate_pairs(df, lambda left, right: left == right, tile_rows=6)
    assert_same_rows(
        pairs,
        [
            (left, right)
            for left, right in combinations(range(40), 2)
            if left % 3 == right % 3
        ],
    )


def test_clustering_scales_partitions_with_row_count_and_skips_duplicated_or_skewed_input(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "_ROWS_PER_TASK", 100)
    uniform_rows = [(key or None, day) for key in range(100) for day in range(10)]
    clustered = clustering.cluster_by_keys(
        spark.createDataFrame(uniform_rows, "key int, day int"), ["key"], "day"
    )
    assert clustered.rdd.getNumPartitions() == 10
    assert_same_rows(clustered, uniform_rows)
    for edge_case_rows in (
        [],
        uniform_rows[:100] * 4,
        uniform_rows + [(None, 1)] * 500,
    ):
        df = spark.createDataFrame(edge_case_rows, "key int, day int")
        assert clustering.cluster_by_keys(df, ["key"], "day") is df
