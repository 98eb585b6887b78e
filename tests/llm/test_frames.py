"""Tests for the DataFrame utilities shared by the corpus operators."""

import random
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from lotwise.llm.components import connected_components
from lotwise.llm.frames import (
    salted_join,
    range_partition,
    with_prefix_sums,
    with_global_index,
)
from tests.support.comparison import assert_same_rows, collect_rows


def test_salted_join_spreads_hot_key_without_losing_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id"))
    )
    joined_df = salted_join(df, df.groupBy("key").count(), "key", "count", ["id"])
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000


def test_identical_rows_are_joined_and_ordered_without_skew(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000, numPartitions=30).select((col("id") < 0).alias("key"))
    for partitioned_df in (
        salted_join(df, df.groupBy("key").count(), "key", "count", []),
        range_partition(df, ["key"]),
    ):
        partition_sizes = [
            count
            for _, count in collect_rows(
                partitioned_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 15_000
    assert_same_rows(
        with_global_index(df, ["key"], "rank")[0],
        [(False, rank) for rank in range(30_000)],
    )
    assert_same_rows(
        with_prefix_sums(df, ["key"], before=lit(2)),
        [(False, 2 * rank) for rank in range(30_000)],
    )


def test_global_index_and_prefix_sums_span_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(500).select((col("id") * 7 % 500).alias("value"))
    ranked_df, row_count = with_global_index(df, [desc("value")], "rank")
    assert row_count == 500
    assert_same_rows(ranked_df, [(value, 499 - value) for value in range(500)])
    assert_same_rows(
        with_prefix_sums(df, ["value"], before=col("value")),
        enumerate(accumulate(range(499), initial=0)),
    )


def test_connected_components_handles_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(100, 700)),
        (2000, 2000),
        (51, 50),
        (50, 51),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "id long, label long")
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 700), 999]),
        (51, 50),
    ]
    assert_same_rows(components, expected)
