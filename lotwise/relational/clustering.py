"""Pre-partitioning so that an aggregation and its downstream window functions share one shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod, xxhash64

from lotwise.session import get_shuffle_partitions

# The same task both aggregates and sorts, so limit its row count regardless of the number of shuffle partitions.
_ROWS_PER_TASK = 250_000


def cluster_by_keys(rows: DataFrame, keys: Sequence[str], within: str) -> DataFrame:
    """Repartition by `keys` ahead of a group-by on `keys` and `within` followed by windows partitioned by `keys`.

    Repartitioning shuffles every row once, whereas Spark's default plan partially aggregates the rows and shuffles
    every group twice. To compare the two, this eagerly runs one aggregation to count rows and groups. The input is
    returned unchanged if the default plan shuffles less data or a hot key would overload a task. The result is the
    same either way.
    """
    spark = rows.sparkSession
    partition_stats = (
        rows.groupBy(pmod(F.hash(*keys), lit(get_shuffle_partitions(spark))))
        .agg(
            count("*").alias("rows"),
            approx_count_distinct(xxhash64(*keys, within), 0.1).alias("groups"),
        )
        .collect()
    )
    extra_shuffle_rows = [stats.rows - 2 * stats.groups for stats in partition_stats]
    if sum(extra_shuffle_rows) >= 0 or max(extra_shuffle_rows) > _ROWS_PER_TASK:
        return rows
    num_partitions = math.ceil(
        sum(stats.rows for stats in partition_stats) / _ROWS_PER_TASK
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
