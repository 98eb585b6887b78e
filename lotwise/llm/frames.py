"""Shared DataFrame utilities: materialization, salted joins for skewed keys, global row indexes and prefix sums."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
)

from lotwise.session import get_shuffle_partitions
from lotwise.storage.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_SALT = 256
_HOT_KEYS_PER_PARTITION = 4


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in shared scratch storage and read it back, so the result survives executor loss.

    Upstream shuffle files are not needed after the write, so Spark is configured to clean them up immediately. A job's
    peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'corpus')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def find_hot_keys(key_counts: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Return the rows for the most frequent keys: at most 4P for P shuffle partitions, few enough to broadcast.

    Every other key has either few rows or at most a quarter of the rows of an average partition.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    return (
        key_counts.filter(col(count_col) >= _ROWS_PER_SALT)
        .orderBy(desc(count_col), key_col)
        .limit(max_hot_keys)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    count_col: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join `df` to `lookup`, which must have one row per key with that key's row count in `df` as `count_col`.

    Keys from `find_hot_keys` are salted in proportion to their row counts, and only that list is broadcast. The salt
    hashes `salt_cols` and the source partition id, so even identical rows are spread out. `hint` applies to `lookup`.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_salts = least(
        floor(col(count_col) / _ROWS_PER_SALT) + 1, lit(num_partitions)
    ).cast("int")
    hot_keys = find_hot_keys(lookup, on, count_col).select(
        on, num_salts.alias("_salts")
    )
    salt = pmod(F.hash(*salt_cols, spark_partition_id()), coalesce("_salts", lit(1)))
    salted = (
        df.join(broadcast(hot_keys), on, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(
        replicated_lookup.hint(hint) if hint else replicated_lookup, [on, "_salt"], how
    ).drop("_salt")


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` on `order_by`, breaking ties by source partition id."""
    return df.repartitionByRange(*order_by, spark_partition_id())


def with_global_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row index in the given order, using one range shuffle. Also return the row count."""
    ordered = range_partition(df, order_by).sortWithinPartitions(*order_by)
    indexed = materialize(ordered.withColumn(index_col, monotonically_increasing_id()))
    # monotonically_increasing_id stores the row's index within its partition in the low 33 bits, the partition id above.
    partition_id = shiftright(index_col, 33).cast("int")
    local_index = col(index_col).bitwiseAND(2**33 - 1)
    partition_offsets = _collect_partition_offsets(
        indexed, partition_id, {index_col: lit(1)}
    )[index_col]
    return (
        indexed.withColumn(
            index_col, get(lit(partition_offsets), partition_id) + local_index
        ),
        partition_offsets[-1],
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each amount: its total over all preceding rows in the given order.

    Rows are range-partitioned on the full ordering, so a skewed leading key is still spread across partitions.
    """
    partitioned = materialize(
        range_partition(df, order_by).withColumn("_part", spark_partition_id())
    )
    partition_offsets = _collect_partition_offsets(partitioned, col("_part"), amounts)
    preceding_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: get(lit(partition_offsets[name]), col("_part"))
        + coalesce(F.sum(amount).over(preceding_window), lit(0))
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(prefix_sums).drop("_part")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact where double division would lose precision."""
    return call_function("div", dividend, lit(divisor))


def _collect_partition_offsets(
    df: DataFrame, partition_id: Column, amounts: dict[str, Column]
) -> dict[str, list]:
    """Return each amount's cumulative total before each partition, then its grand total. Collects a row per partition."""
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = {row[0]: row for row in df.groupBy(partition_id).agg(*sums).collect()}
    partition_ids = range(max(totals, default=-1) + 1)
    return {
        name: [
            0,
            *accumulate(totals[p][name] if p in totals else 0 for p in partition_ids),
        ]
        for name in amounts
    }
