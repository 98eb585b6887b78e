"""Similarity search joins: generating candidate pairs by signature and expanding matches to their duplicates.

Both split oversized groups into tiles of bounded size and join tile by tile, so no task processes a whole hot group.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    to_json,
    unhex,
    xxhash64,
)

from lotwise.relational.joins import salted_join
from lotwise.storage.scratch import checkpoint

TILE_ROWS = 1000
# Broadcast up to this many oversized groups. Above that, fall back to a salted shuffle join.
_MAX_BROADCAST_GROUPS = 500_000


def generate_candidate_pairs(
    signatures_df: DataFrame,
    prefilter: Callable[[Column, Column], Column],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return distinct pairs `item_a` < `item_b` that share a `signature` and whose `summary` values pass `prefilter`.

    The predicate is part of the join condition, so pairs that fail it are never materialized. `signatures_df` is
    scanned several times, so it should be cheap to recompute.
    """
    tiled_df = _assign_tiles(signatures_df, "signature", "item", tile_rows)
    tile = col("tile")

    def build_join_side(side: str, other_side: str, other_tiles: Column) -> DataFrame:
        return tiled_df.select(
            "signature",
            col("item").alias(side),
            col("summary").alias(f"{side}_summary"),
            tile.alias(f"{side}_tile"),
            explode(other_tiles).alias(f"{other_side}_tile"),
        )

    low_df = build_join_side("low", "high", sequence(tile, col("tiles") - 1))
    high_df = build_join_side("high", "low", sequence(lit(0), tile))
    is_canonical_pair = (col("low_tile") < col("high_tile")) | (
        col("low") < col("high")
    )
    return (
        low_df.hint("merge")
        .join(high_df, ["signature", "low_tile", "high_tile"])
        .filter(is_canonical_pair & prefilter(col("low_summary"), col("high_summary")))
        .select(
            least("low", "high").alias("item_a"),
            greatest("low", "high").alias("item_b"),
        )
        .distinct()
    )


def with_pair_contents(pairs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Add the `content` of both items in each pair as `content_a` and `content_b`."""
    return _join_both_sides(pairs_df, items_df.select("item", "content"), ["item"])


def find_pairs_with_dedup(
    members_df: DataFrame,
    search_fn: Callable[[DataFrame], DataFrame],
    duplicate_metrics: Mapping[str, Column],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Deduplicate by `content`, run `search_fn`, and expand its matches to pairs `member_a` < `member_b`.

    Exact duplicates share every signature, so searching them individually would generate each of their pairs many
    times. `search_fn` takes rows of `item` and `content` and returns `item_a`, `item_b` and its similarity metrics.
    Members with identical content also match, with the metric values given in `duplicate_metrics`.
    """
    members_df = checkpoint(
        members_df.withColumn("item", unhex(md5(to_json("content"))))
    )
    items_df = checkpoint(
        members_df.groupBy("item").agg(
            first("content").alias("content"), count("*").alias("copies")
        )
    )
    duplicate_matches_df = items_df.filter(col("copies") > 1).select(
        col("item").alias("item_a"),
        col("item").alias("item_b"),
        *(metric.alias(name) for name, metric in duplicate_metrics.items()),
    )
    matches_df = search_fn(items_df.drop("copies")).unionByName(duplicate_matches_df)

    tiled_df = checkpoint(
        _assign_tiles(members_df.drop("content"), "item", "member", tile_rows).drop(
            "tiles"
        )
    )
    tile_pairs_df = _join_both_sides(
        matches_df, tiled_df.select("item", "tile").distinct(), ["item"]
    )
    return (
        _join_both_sides(
            tile_pairs_df.repartition("item_a", "tile_a", "item_b", "tile_b"),
            tiled_df,
            ["item", "tile"],
        )
        .filter((col("item_a") != col("item_b")) | (col("member_a") < col("member_b")))
        .select(
            least("member_a", "member_b").alias("member_a"),
            greatest("member_a", "member_b").alias("member_b"),
            *duplicate_metrics,
        )
    )


def _join_both_sides(
    pairs_df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    for side in "ab":
        suffixed_df = lookup_df.toDF(*(f"{name}_{side}" for name in lookup_df.columns))
        pairs_df = pairs_df.join(suffixed_df, [f"{key}_{side}" for key in keys])
    return pairs_df


def _assign_tiles(
    df: DataFrame, group_col: str, member_col: str, tile_rows: int
) -> DataFrame:
    """Add `tiles`, the tile count of each row's group, and `tile`, the row's hash-assigned tile index."""
    tile_counts_df = df.groupBy(group_col).agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    oversized_groups_df = checkpoint(tile_counts_df.filter(col("tiles") > 1))
    if oversized_groups_df.count() <= _MAX_BROADCAST_GROUPS:
        joined_df = df.join(broadcast(oversized_groups_df), group_col, "left")
    else:
        joined_df = salted_join(
            df, oversized_groups_df, [group_col], [member_col], "left"
        )
    num_tiles = coalesce("tiles", lit(1))
    return joined_df.withColumns(
        {"tiles": num_tiles, "tile": pmod(xxhash64(member_col), num_tiles)}
    )
