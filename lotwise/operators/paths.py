"""Aggregate an account's positions at every time step, e.g. to compute its portfolio value for each session.

Joining each position to each day's price would shuffle one row per position and day, twice. Instead, the grid of
accounts and steps is partitioned into tiles, one per task. Each tile receives its positions and a single copy of the
prices they need, and aggregates them in blocks of consecutive steps. Tiling mitigates skew by splitting hot instruments
by account and hot accounts by time.
"""

import itertools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint

# A block fits any calendar month. Three aggregates per step must stay below Spark's 100-field codegen limit.
BLOCK_STEPS = 31
# The aggregates take about 25 bytes per step, so this caps them at roughly 300 MB per task.
_BLOCKS_PER_TASK = 12_000_000 // BLOCK_STEPS


def collect_series_arrays(points: DataFrame) -> DataFrame:
    """Collect each instrument's series into a `path` array, along with the count of input `points`.

    Each point holds the `value` of an `instrument` from `first_step` to `last_step`. Steps are zero-based day or
    session indices, which bounds the array size. Steps not covered by any point are null, and the array ends at the
    last point.
    """
    first_step = col("first_step")
    last_step = col("last_step")
    gap = (
        first_step
        - lag(last_step, 1, -1).over(
            Window.partitionBy("instrument").orderBy(first_step)
        )
        - 1
    )
    segment = concat(
        array_repeat(lit(None).cast("double"), gap),
        array_repeat("value", last_step - first_step + 1),
    )
    series = flatten(sort_array(collect_list(struct(first_step, "stretch")))["stretch"])
    segments = points.withColumn("stretch", segment)
    return segments.groupBy("instrument").agg(
        series.alias("path"), count("*").alias("points")
    )


def sum_series_by_block(
    intervals: DataFrame, series: DataFrame, payment_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `account_id` and `block_start`, with three arrays holding one entry per step of the block.

    Each interval records that an account holds an `instrument` with a `weight` from `first_step` to `last_step`.
    `held` counts the intervals active at a step, `valued` counts those whose series has a value at that step, and
    `totals` is the weighted sum of those values, or null if there are none. The output is partitioned by `tile`, so
    grouping within a tile needs no shuffle.

    `payment_cols` names amounts that apply at an interval's first step; a payment-only interval ends one step before
    it starts. Each column adds an array of sums. The output then also includes `carried`, the total for the step
    before the block, so every change in a row's totals can be derived from that row alone.

    Values are summed in instrument order, as produced by the sort-merge join, so floating-point results do not depend
    on partitioning. `intervals` is read multiple times.
    """
    first_step = col("first_step")
    last_step = col("last_step")
    block_start = col("block_start")
    period_start = col("period_start")
    period_end = col("period_end")
    slice_start = col("part_start")
    # With payments, intervals extend one step past their end, and the extra aggregates require smaller tiles.
    effective_end, blocks_per_tile = (
        (last_step + 1, _BLOCKS_PER_TASK // 2)
        if payment_cols
        else (last_step, _BLOCKS_PER_TASK)
    )
    tiled_intervals, num_tiles = _explode_to_tiles(
        intervals, effective_end, blocks_per_tile
    )
    clipped_intervals = tiled_intervals.withColumns(
        {
            "first_step": greatest(first_step, period_start - 1),
            "last_step": least(last_step, period_end),
            **{
                name: when(first_step >= period_start, col(name))
                for name in payment_cols
            },
        }
    )
    # The join output is much larger than its input, so repartition explicitly to stop Spark sizing tasks by input.
    series_slices = (
        clipped_intervals.groupBy("tile", "instrument")
        .agg(F.min(first_step).alias("part_start"), F.max(last_step).alias("part_end"))
        .repartition(num_tiles, "instrument")
        .join(series.repartition(num_tiles, "instrument").hint("merge"), "instrument")
        .withColumn(
            "part", F.slice("path", slice_start + 1, col("part_end") - slice_start + 1)
        )
        .select("tile", "instrument", slice_start, "part")
    )

    total_template = "sum(if({within}, weight * {value}, NULL))"
    agg_exprs = [
        _build_step_agg_array("count_if({within})").alias("held"),
        _build_step_agg_array("count(if({within}, {value}, NULL))").alias("valued"),
        _build_step_agg_array(total_template).alias("totals"),
    ]
    if payment_cols:
        agg_exprs += [
            _build_step_agg_array(f"sum(if({{starts}}, {name}, NULL))").alias(name)
            for name in payment_cols
        ]
        agg_exprs += [expr(_format_step_agg_sql(total_template, -1)).alias("carried")]
    priced_intervals = clipped_intervals.repartitionById(num_tiles, "tile").join(
        series_slices.repartitionById(num_tiles, "tile").hint("merge"),
        ["tile", "instrument"],
        "left",
    )
    return (
        _explode_to_blocks(
            priced_intervals,
            greatest(first_step, period_start),
            least(effective_end, period_end),
        )
        .withColumns(
            {
                "low": first_step - block_start,
                "high": last_step - block_start,
                "skipped": block_start - slice_start,
            }
        )
        .groupBy("tile", "account_id", block_start)
        .agg(*agg_exprs)
    )


def compute_value_by_step(
    trades: DataFrame,
    closes: DataFrame,
    num_steps: int,
    payment_cols: Sequence[str] = (),
) -> DataFrame:
    """Value the shares held at the end of each step at the latest close as of that step, using `sum_series_by_block`.

    `trades` has one row per account, instrument and `step`, with the net `shares` bought and any `payment_cols`.
    `closes` has one `closing_price` per instrument and `step`.
    """

    def build_interval_cols(*keys: str) -> list[Column]:
        next_step = lead("step", 1, num_steps).over(
            Window.partitionBy(*keys).orderBy("step")
        )
        return [
            *map(col, keys),
            col("step").alias("first_step"),
            (next_step - 1).alias("last_step"),
        ]

    held_qty = F.sum("shares").over(Window.partitionBy(*POSITION_KEYS).orderBy("step"))
    intervals = trades.select(
        *build_interval_cols(*POSITION_KEYS), held_qty.alias("weight"), *payment_cols
    )
    is_held = col("weight") > 0
    if payment_cols:
        intervals = intervals.withColumn(
            "last_step",
            when(is_held, col("last_step")).otherwise(col("first_step") - 1),
        )
    else:
        intervals = intervals.filter(is_held)
    prices = closes.select(
        *build_interval_cols("instrument"), col("closing_price").alias("value")
    )
    return sum_series_by_block(
        checkpoint(intervals), collect_series_arrays(prices), payment_cols
    ).drop("tile")


def get_block_start(step: Column) -> Column:
    """Return the first step of the block containing `step`."""
    return step - pmod(step, lit(BLOCK_STEPS))


def _explode_to_tiles(
    intervals: DataFrame, effective_end: Column, blocks_per_tile: int
) -> tuple[DataFrame, int]:
    """Return one row per interval and overlapping period up to `effective_end`, with its `tile`, and the tile count.

    A few shuffled bytes expand into a wide row of aggregates, so blocks are counted eagerly to size the tiles. Blocks
    are ordered by period and account hash, then split into equal-sized tiles.
    """
    block_counts = dict(
        _explode_to_blocks(intervals, col("first_step"), effective_end)
        .groupBy("block_start")
        .count()
        .collect()
    )
    total_blocks = sum(block_counts.values())
    num_tiles = _get_task_count(intervals.sparkSession, total_blocks, blocks_per_tile)
    tile_size = max(math.ceil(total_blocks / num_tiles), 1)
    # Intervals may be replicated per period, and prices per tile within a period. A square grid minimises replication.
    periods = intervals.sparkSession.createDataFrame(
        _build_balanced_periods(block_counts, math.ceil(math.sqrt(num_tiles)))
    )
    overlaps_period = (col("first_step") <= col("period_end")) & (
        effective_end >= col("period_start")
    )
    block_offset = col("blocks_before") + pmod(xxhash64("account_id"), col("blocks"))
    tiled_intervals = intervals.join(broadcast(periods), overlaps_period).withColumn(
        "tile", (block_offset / tile_size).cast("int")
    )
    return tiled_intervals.drop("blocks_before", "blocks"), num_tiles


def _build_balanced_periods(block_counts: dict[int, int], most: int) -> pa.Table:
    """Group consecutive blocks into up to `most` periods with roughly equal row counts.

    `block_counts` maps each `block_start` to its row count, so its size is bounded by the calendar.
    """
    starts = sorted(block_counts)
    offsets = dict(
        zip(
            starts,
            itertools.accumulate((block_counts[start] for start in starts), initial=0),
            strict=False,
        )
    )
    total = sum(block_counts.values())
    periods = [
        list(period)
        for _, period in itertools.groupby(
            starts, lambda start: offsets[start] * most // total
        )
    ]
    return pa.table(
        {
            "period_start": pa.array([period[0] for period in periods], pa.int32()),
            "period_end": pa.array(
                [period[-1] + BLOCK_STEPS - 1 for period in periods], pa.int32()
            ),
            "blocks_before": pa.array(
                [offsets[period[0]] for period in periods], pa.int64()
            ),
            "blocks": pa.array(
                [sum(block_counts[start] for start in period) for period in periods],
                pa.int64(),
            ),
        }
    )


def _get_task_count(spark: SparkSession, blocks: int, per_task: int) -> int:
    return max(math.ceil(blocks / per_task), spark.sparkContext.defaultParallelism)


def _explode_to_blocks(
    rows: DataFrame, first_step: Column, last_step: Column
) -> DataFrame:
    block_starts = sequence(get_block_start(first_step), last_step, lit(BLOCK_STEPS))
    return rows.withColumn("block_start", explode(block_starts))


def _build_step_agg_array(agg_template: str) -> Column:
    return expr(
        f"array({', '.join(_format_step_agg_sql(agg_template, offset) for offset in range(BLOCK_STEPS))})"
    )


def _format_step_agg_sql(agg_template: str, offset: int) -> str:
    return agg_template.format(
        starts=f"low = {offset}",
        within=f"low <= {offset} AND high >= {offset}",
        value=f"get(part, skipped + {offset})",
    )
