"""Deduplication and upsert logic for resolving multiple versions of an order or quote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from lotwise.relational.joins import null_safe_join
from lotwise.relational.ranking import get_latest_per_key
from lotwise.schemas import ORDER_KEYS
from lotwise.storage.scratch import checkpoint


def build_initial_snapshot(
    df: DataFrame, keys: Sequence[str], load_id_col: str
) -> DataFrame:
    """Return the most recently loaded row per key, with `action` set to 'kept' and a null `message_id`."""
    return (
        get_latest_per_key(df, keys, load_id_col)
        .drop(load_id_col)
        .withColumns({"message_id": lit(None).cast("bigint"), "action": lit("kept")})
    )


def get_rows_to_upsert(
    target_df: DataFrame, messages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows to upsert into `target_df`: the latest message per key, if it is newer than the target row.

    Each target row stores its last applied `message_id`, so duplicate and stale messages are ignored. `action` is
    'updated' for keys in the initial snapshot and 'inserted' for all others, regardless of how messages are batched.
    """
    applied_state = target_df.select(
        *keys, col("message_id").alias("applied_id"), col("action").alias("last_action")
    )
    action = when(col("last_action") != "inserted", "updated").otherwise("inserted")
    return (
        null_safe_join(
            get_latest_per_key(messages, keys, "message_id"),
            applied_state,
            keys,
            "left",
        )
        .filter(isnull("applied_id") | (col("message_id") > col("applied_id")))
        .withColumn("action", action)
        .select(*target_df.columns)
    )


def merge_overlapping_exports(orders: DataFrame) -> DataFrame:
    """Keep each order's rows from the most recently received export that contains it, and add a `files_seen` count.

    `orders` must include `export_id` and `received_at`. Duplicate rows within the selected export are preserved.
    """
    latest_export_id = F.max(struct("received_at", "export_id"))["export_id"]
    # Checkpoint to separate the aggregation from the join, so Spark can split partitions skewed by heavily duplicated orders.
    latest_exports = checkpoint(
        orders.select(*ORDER_KEYS, "received_at", "export_id")
        .distinct()
        .groupBy(*ORDER_KEYS)
        .agg(latest_export_id.alias("export_id"), count("*").alias("files_seen"))
    )
    return null_safe_join(orders, latest_exports, ["export_id", *ORDER_KEYS])
