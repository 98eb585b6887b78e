"""Hilbert curve sharding, which enables data skipping for filters on any of several metadata columns.

Each dimension is quantised into cells of roughly equal row count. The curve visits adjacent cells consecutively,
so a contiguous range of rows in curve order has a small bounding box across all dimensions.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from lotwise.llm.documents import text_or_empty, unique_column_name
from lotwise.llm.frames import integer_divide, with_prefix_sums, with_global_index


def assign_hilbert_shards(
    docs: DataFrame, dimensions: Sequence[Column], shards: int, bits: int = 8
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position in its shard. Shard sizes differ by at most one row.

    `dimensions` are sortable expressions, each quantised into 2^bits cells. Rows within a cell are ordered by doc_id,
    so skewed values do not unbalance the shards and the result is deterministic.

    Nulls map to a dimension's lowest cell. Duplicate rows get distinct, adjacent slots. Shards are balanced by row
    count, not text length. With fewer rows than shards some shards are empty, and empty input returns no rows.
    All input columns are preserved, except that existing `shard` or `slot` columns are overwritten.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("The curve index needs from 1 to 63 bits")
    cell_cols = [unique_column_name(docs, f"cell{i}") for i in range(len(dimensions))]
    index_col = unique_column_name(docs, "index")
    rank_col = unique_column_name(docs, "rank")
    total_rows = max(docs.count(), 1)

    @arrow_udf("long")
    def hilbert_index_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([column.to_numpy() for column in columns]), bits)
        )

    cells_df = docs
    for cell_col, dimension in zip(cell_cols, dimensions, strict=True):
        cells_df = _with_cell(
            cells_df,
            cell_col,
            dimension,
            _compute_cell_bounds(docs, dimension, total_rows, bits),
        )
    tiebreakers = (
        ["doc_id", xxhash64(text_or_empty())] if "text" in docs.columns else ["doc_id"]
    )
    ranked_df, _ = with_global_index(
        cells_df.withColumn(index_col, hilbert_index_udf(*cell_cols)).drop(*cell_cols),
        [index_col, *tiebreakers],
        rank_col,
    )
    shard = integer_divide(col(rank_col) * shards, total_rows)
    slot = col(rank_col) - integer_divide(shard * total_rows + shards - 1, shards)
    return ranked_df.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        index_col, rank_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to `path`, which must not already exist.

    Rows are range-partitioned by shard and slot, so one shard can span many tasks. Reading a shard's files in
    part-number order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_shard_stats(
    sharded_df: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Return each shard's row count and per-dimension min (`low`) and max (`high`), for shard pruning."""
    min_max_cols = (
        struct(F.min(dimension).alias("low"), F.max(dimension).alias("high")).alias(
            name
        )
        for name, dimension in dimensions.items()
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *min_max_cols)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `cells`, using the transform from Skilling (2004)."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_invert = (axis >> bit) & 1 == 1
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits gives the Gray-coded index, which is decoded in the same loop.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index


def _compute_cell_bounds(
    docs: DataFrame, dimension: Column, total_rows: int, bits: int
) -> list[tuple]:
    """Return (cell, lower bound) for each non-empty cell, using exact counts. Collects at most 2^bits rows."""
    counts_df = (
        docs.select(dimension.alias("value"))
        .groupBy("value")
        .agg(count("*").alias("rows"))
    )
    midpoint_cell = integer_divide(
        (2 * col("before") + col("rows")) * 2 ** (bits - 1), total_rows
    )
    cumulative_df = with_prefix_sums(counts_df, ["value"], before=col("rows")).filter(
        col("value").isNotNull()
    )
    return sorted(
        map(tuple, cumulative_df.groupBy(midpoint_cell).agg(F.min("value")).collect())
    )


def _with_cell(
    df: DataFrame, cell_col: str, value: Column, bounds: Sequence[tuple]
) -> DataFrame:
    """Add each value's cell as `cell_col`, using binary search to count the lower bounds <= the value."""
    position = col(cell_col)
    lower_bounds = lit([lower_bound for _, lower_bound in bounds])
    df = df.withColumn(cell_col, lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        candidate = position + 2**power
        df = df.withColumn(
            cell_col,
            when(get(lower_bounds, candidate - 1) <= value, candidate).otherwise(
                position
            ),
        )
    return df.withColumn(
        cell_col, get(lit([0, *(cell for cell, _ in bounds)]), position)
    )
