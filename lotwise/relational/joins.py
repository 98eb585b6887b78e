"""Joins with no built-in Spark operator. None forces a broadcast; Spark decides that from size estimates."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    last,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
)

from lotwise.session import get_shuffle_partitions

_MIN_SALT_BUCKETS = 8
_BUCKET_DAYS = 16


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left_df`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()),
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a much smaller lookup table, salting the join key with a hash of `salt_cols`.

    Adaptive query execution cannot split a skewed join whose other side was just aggregated on the join key. Salting
    spreads a hot key across tasks and also gives each side its own shuffle, which Spark can split further. The lookup
    is replicated once per salt value, so the salt count grows with the square root of the shuffle partition count.
    """
    num_salts = max(
        math.isqrt(get_shuffle_partitions(df.sparkSession)), _MIN_SALT_BUCKETS
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    df: DataFrame,
    series_df: DataFrame,
    key: str,
    as_of_date: Column,
    series_date_col: str,
) -> DataFrame:
    """Left join each row to the latest `series_df` row with the same key dated on or before `as_of_date`.

    `series_df` must have one row per key and date. Only the distinct dates in `df` are looked up, so each window
    partition is bounded by the number of dates, regardless of how many rows the key has.
    """
    value_cols = [name for name in series_df.columns if name != key]
    dated_df = df.withColumn("_day", as_of_date)
    entries_df = series_df.select(
        key, col(series_date_col).alias("_day"), struct(*value_cols).alias("_entry")
    )
    lookup_keys_df = dated_df.select(key, "_day").distinct()
    forward_fill_window = (
        Window.partitionBy(key)
        .orderBy("_day", col("_entry").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_df = (
        entries_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn(
            "_latest", last("_entry", ignorenulls=True).over(forward_fill_window)
        )
        .filter(col("_entry").isNull())
        .select(key, "_day", "_latest.*")
    )
    return dated_df.join(as_of_df, [key, "_day"], "left").drop("_day")


def interval_join(
    intervals_df: DataFrame,
    events_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    date_col: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each interval to the events with the same key and a `date_col` from `start_col` to `end_col`, inclusive.

    Both sides are bucketed by date. An interval is compared only with events in the buckets it overlaps, and a hot
    key is spread across its buckets. With `keep_unmatched`, each bucket without a match yields a row with null event
    columns, so a later aggregation by interval does not lose any intervals.

    A sort-merge join is forced because Spark estimates the size of the intervals as if each overlapped one bucket,
    and would broadcast far more data than it expects.
    """

    def date_bucket(col_name: str) -> Column:
        return floor(unix_date(col_name) / _BUCKET_DAYS)

    bucketed_df = intervals_df.filter(col(start_col) <= col(end_col)).withColumn(
        "_bucket", explode(sequence(date_bucket(start_col), date_bucket(end_col)))
    )
    condition = (
        (col(key) == col("_key"))
        & (col("_bucket") == date_bucket(date_col))
        & col(date_col).between(col(start_col), col(end_col))
    )
    how = "left" if keep_unmatched else "inner"
    return (
        bucketed_df.hint("merge")
        .join(events_df.withColumnRenamed(key, "_key"), condition, how)
        .drop("_key", "_bucket")
    )
