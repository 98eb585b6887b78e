"""Skew-tolerant running aggregates over ordered groups.

A window function sorts an entire group in one task, so group sizes are counted first. Normal groups use a plain
window. Oversized groups are range-partitioned into consecutive slices, each with its own window, and a small table
of per-slice totals carries state from one slice to the next. Both paths produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    least,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lotwise.relational.joins import null_safe_join
from lotwise.relational.recurrence import solve_recurrences
from lotwise.session import get_shuffle_partitions
from lotwise.storage.scratch import checkpoint

# Session config: groups with at most this many rows are never sliced.
MAX_GROUP_ROWS_CONF = "spark.lotwise.unslicedGroupRows"
_DEFAULT_MAX_GROUP_ROWS = "250000"

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the current and all preceding rows, with a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Return the running sum of `value`."""
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of `value`, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of `value`, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique within each group.

    With P shuffle partitions, at most P groups are sliced, into at most 2P slices in total. This bounds the size of
    every table broadcast here. A group outside the P largest is no larger than an average partition.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` and slice groups too large for one task. Eagerly runs one aggregation to count group sizes."""
        spark = df.sparkSession
        oversized_keys_df = (
            df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .filter(
                col("_rows")
                > int(spark.conf.get(MAX_GROUP_ROWS_CONF, _DEFAULT_MAX_GROUP_ROWS))
            )
            .orderBy(desc("_rows"))
            .limit(get_shuffle_partitions(spark))
            .select(*keys)
        )
        hot_keys_table = oversized_keys_df.toArrow()
        hot_keys_df = (
            broadcast(spark.createDataFrame(hot_keys_table, oversized_keys_df.schema))
            if hot_keys_table.num_rows
            else None
        )
        return cls(keys, order_by, df, hot=hot_keys_df).regrouped(df, order_by)

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group `df` without skew detection, for groups known to be small, such as those with one row per day."""
        return cls(keys, order_by, df)

    def regrouped(self, df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
        """Group `df` by the same keys, reusing the detected hot keys. Its groups must be no larger than these."""
        if self.hot is None:
            return OrderedGroups(self.keys, order_by, df)
        sliced_df = (
            null_safe_join(df, self.hot, self.keys, "left_semi")
            .repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *self.keys, *order_by
            )
            .withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        unsliced_df = null_safe_join(df, self.hot, self.keys, "left_anti")
        # Range boundaries are sampled, so checkpoint the slices to keep them stable across reads.
        return OrderedGroups(
            self.keys, order_by, unsliced_df, checkpoint(sliced_df), self.hot
        )

    def rows(self) -> DataFrame:
        """Return all rows, including any added columns."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return self._apply(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def with_running(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add running aggregates."""

        def add_aggregates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            running_window = self._window(keys).rowsBetween(
                Window.unboundedPreceding, 0
            )
            return df.withColumns(
                {
                    name: agg.aggregate(agg.value).over(running_window)
                    for name, agg in aggregates.items()
                }
            )

        def transform_sliced(df: DataFrame) -> DataFrame:
            preceding_window = self._slice_window().rowsBetween(
                Window.unboundedPreceding, -1
            )
            slice_totals_df = df.groupBy(*self._slice_keys).agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            carry = struct(
                *(
                    agg.aggregate(col(name)).over(preceding_window).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            return (
                self._join_carry(
                    add_aggregates(df, self._slice_keys), slice_totals_df, carry
                )
                .withColumns(
                    {
                        name: agg.combine(col("_carry")[name], col(name))
                        for name, agg in aggregates.items()
                    }
                )
                .drop("_carry")
            )

        return self._apply(lambda df: add_aggregates(df, self.keys), transform_sliced)

    def with_group_size(self, output_col: str) -> OrderedGroups:
        """Add the row count of each row's group as `output_col`."""

        def transform_sliced(df: DataFrame) -> DataFrame:
            slice_counts_df = df.groupBy(*self._slice_keys).agg(
                count("*").alias(output_col)
            )
            group_size = F.sum(output_col).over(Window.partitionBy(*self.keys))
            return self._join_carry(df, slice_counts_df, group_size).withColumnRenamed(
                "_carry", output_col
            )

        group_window = self._window(self.keys).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._apply(
            lambda df: df.withColumn(output_col, count("*").over(group_window)),
            transform_sliced,
        )

    def with_recurrence(
        self, output_col: str, factor: Column, term: Column
    ) -> OrderedGroups:
        """Add the recurrence `x[i] = factor * x[i - 1] + term` as `output_col`, starting from 0 in each group."""

        def transform_sliced(df: DataFrame) -> DataFrame:
            # Solve each slice from 0. `_weight` is the coefficient of the slice's true initial value at each row.
            is_slice_start = _is_first_in_group(self._slice_keys, self.order)
            terms = {
                output_col: term,
                "_weight": when(is_slice_start, factor).otherwise(0.0),
            }
            local_df = checkpoint(
                _solve_recurrences_by_group(
                    df, self._slice_keys, self.order, factor, terms
                )
            )
            local_ends_df = local_df.groupBy(*self._slice_keys).agg(
                *(max_by(column, struct(*self.order)).alias(column) for column in terms)
            )
            global_ends_df = _solve_recurrences_by_group(
                local_ends_df,
                self.keys,
                [_SLICE_COLUMN],
                col("_weight"),
                {output_col: col(output_col)},
            )
            weighted_carry = when(
                col("_weight") != 0, col("_weight") * col("_carry")
            ).otherwise(0.0)
            return (
                self._join_carry(
                    local_df,
                    global_ends_df,
                    lag(output_col, 1, 0.0).over(self._slice_window()),
                )
                .withColumn(output_col, col(output_col) + weighted_carry)
                .drop("_weight", "_carry")
            )

        return self._apply(
            lambda df: _solve_recurrences_by_group(
                df, self.keys, self.order, factor, {output_col: term}
            ),
            transform_sliced,
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN]

    def _window(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _join_carry(
        self, df: DataFrame, per_slice_df: DataFrame, carry: Column
    ) -> DataFrame:
        carry_df = checkpoint(
            per_slice_df.select(*self._slice_keys, carry.alias("_carry"))
        )
        return null_safe_join(df, broadcast(carry_df), self._slice_keys)

    def _apply(
        self,
        transform_unsliced: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        return replace(
            self,
            whole=transform_unsliced(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )


def _is_first_in_group(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1


def _solve_recurrences_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    factor: Column,
    terms: dict[str, Column],
) -> DataFrame:
    factor_with_reset = when(_is_first_in_group(keys, order_by), 0.0).otherwise(factor)
    sorted_df = (
        df.withColumns(
            {
                "_factor": factor_with_reset,
                **{name: term.cast("double") for name, term in terms.items()},
            }
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return solve_recurrences(sorted_df, "_factor", list(terms)).drop("_factor")
