"""Skew-tolerant deduplication, sorting and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from lotwise.relational.joins import salted_join
from lotwise.relational.ordered import OrderedGroups, running_sum
from lotwise.storage.scratch import checkpoint


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` per key. Rows with the same key and version must be identical.

    Uses an aggregation so that each key's rows are reduced before the shuffle.
    """
    latest_values = (
        max_by(name, version_col).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def sort_with_tiebreaker(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort a DataFrame in which many rows may tie on `order_by`.

    A plain sort sends all tied rows to one task. A unique row ID lets the range partitioner split them, and the
    checkpoint keeps the IDs stable so that a retried task sends each row to the same partition.
    """
    return (
        checkpoint(df.withColumn("_tie", monotonically_increasing_id()))
        .orderBy(*order_by, "_tie")
        .drop("_tie")
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based row number in `place`.

    Spark applies this limit in each task before the shuffle when `n` is at most
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def mark_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, set to `value_col` on the middle one or two rows of each group and null elsewhere.

    Its average is the exact median. Spark's built-in `median` holds all of a group's values in one task's memory.
    """
    return (
        OrderedGroups.of(df, keys, [value_col, *tie_breakers])
        .with_group_size("_size")
        .with_running(_number=running_sum(lit(1)))
        .rows()
        .withColumn(
            output_col,
            when(F.abs(2 * col("_number") - col("_size") - 1) <= 1, col(value_col)),
        )
        .drop("_size", "_number")
    )


def with_global_rank(
    df: DataFrame, score_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add the global rank as `place`: 1 plus the number of rows with a strictly higher, non-null `score_col`."""
    score_counts_df = df.groupBy(score_col).agg(count("*").alias("_tied"))
    ranks_df = (
        OrderedGroups.of(
            score_counts_df.withColumns(
                {"_known": isnotnull(score_col), "_by": -col(score_col)}
            ),
            ["_known"],
            ["_by"],
        )
        .with_running(_so_far=running_sum(col("_tied")))
        .rows()
        .select(score_col, (col("_so_far") - col("_tied") + 1).alias("place"))
    )
    return salted_join(df, ranks_df, [score_col], id_cols).select(*df.columns, "place")
