"""Near-duplicate detection using the chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Identical shingle sets are deduplicated first, and each distinct set gets a MinHash signature of 128 tokens. Every
tree node samples on average 1/threshold token positions and partitions its sets by their tokens at those positions.
Similar sets therefore tend to share a path, while dissimilar ones diverge quickly. Small nodes are compared by brute
force on their full sets, large nodes are split further, and independent trees are added until the target recall is
met at the maximum depth reached.

Only edges between different connected components matter, so the trees are expanded in waves of a few levels. A node
whose sets are already in one component is pruned, and a node's largest component does not count towards its size.
This avoids quadratic cost on very large clusters of near-duplicates. Comparisons run inside tasks, on tiles of
bounded size, and produce a spanning forest; the list of pairs is never materialized.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.arrays import find_run_starts, rebatch_by_size, rebatch_by_group
from lotwise.llm.components import connected_components
from lotwise.llm.documents import (
    KEY_TYPE,
    document_key,
    select_documents,
    text_or_empty,
)
from lotwise.llm.frames import salted_join, find_hot_keys, materialize
from lotwise.llm.shingle_sets import (
    compute_minhash_signature,
    generate_permutations,
    build_shingle_sets,
    cluster_similar_sets,
)

_TOKENS, _TOKEN_BYTES = 128, 4
_LEVELS_PER_WAVE, _GREATEST_DEPTH = 4, 16
_FIRST_PASS_TREES = 2
_SMALL_NODE_BLOCKS = 4
# A set with more shingles than this counts as multiple sets when sizing blocks.
_SHINGLES_PER_SET = 2048
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `percent`. A pair exactly
    at the threshold is found with probability `recall`, and more similar pairs with higher probability. A task
    compares two blocks of about `block_sets` sets at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.9999
    block_sets: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "The similarity must be from 50 to 100 percent, and the recall between 0 and 1"
            )

    @property
    def second_branch(self) -> float:
        """The probability that a node samples two token positions instead of one."""
        return 100 / self.percent - 1

    def trees(self, depth: int) -> int:
        """Return the number of trees of this depth needed for the target recall, averaged over token match counts."""
        similarity = self.percent / 100
        match_counts = np.arange(_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(_TOKENS, count)) for count in match_counts]
        )
        likelihood = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (_TOKENS - match_counts)
        )
        miss_prob = np.zeros(_TOKENS + 1)
        for _ in range(depth):
            branch_miss_prob = 1 - match_counts / _TOKENS * (1 - miss_prob)
            miss_prob = (
                1 - self.second_branch
            ) * branch_miss_prob + self.second_branch * branch_miss_prob**2
        return next(
            count
            for count in itertools.count(1)
            if likelihood @ miss_prob**count <= 1 - self.recall
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns one row per input row: key, doc_id, n_shingles, component_id (the cluster's minimum doc_id), kept and
    `keeper`, the key of the retained document. Texts are split on ASCII whitespace, and only A to Z are lowercased.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words match nothing.
    Long texts are not truncated. component_id is null only if the cluster has no non-null doc_id. Duplicate rows are
    compared once and get the same result. Empty input produces no rows, and extra columns are ignored.
    """
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    sketches = materialize(_compute_sketches(texts, config))
    non_empty_sketches = sketches.filter(col("n_shingles") > 0)
    sets = materialize(
        non_empty_sketches.groupBy("digest", "n_shingles")
        .agg(
            _min_document_key().alias("key"),
            first("tokens").alias("tokens"),
            F.count("*").alias("copies"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    labelled = _with_component_labels(
        sets, _search(sets, _deduplicate_hot_texts(texts, non_empty_sketches), config)
    )
    clusters = materialize(
        labelled.groupBy("label").agg(
            _min_document_key().alias("keeper"), F.count("*").alias("sets")
        )
    )
    representatives = materialize(
        salted_join(labelled, clusters, "label", "sets", ["id"]).select(
            "digest", "copies", "keeper"
        )
    )
    empty_docs = sketches.filter(col("n_shingles") == 0).select(
        "key", "n_shingles", col("key").alias("keeper")
    )
    return (
        salted_join(non_empty_sketches, representatives, "digest", "copies", ["key"])
        .select("key", "n_shingles", "keeper")
        .unionByName(empty_docs)
        .select(
            "key",
            "key.doc_id",
            "n_shingles",
            col("keeper.doc_id").alias("component_id"),
            col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
            "keeper",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster found by `find_near_duplicates`, preserving all columns."""
    retained_keys = (
        find_near_duplicates(docs, config)
        .filter(col("key") == col("keeper"))
        .select("key")
        .distinct()
    )
    return select_documents(
        docs, materialize(retained_keys.withColumn("copies", lit(1)))
    )


def _min_document_key() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key")).key


def _with_component_labels(sets: DataFrame, components: DataFrame) -> DataFrame:
    return sets.join(components, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )


def _deduplicate_hot_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Deduplicate only the rows that repeat often enough to create a hot key."""
    hot_keys = materialize(
        find_hot_keys(sketches.groupBy("key").count(), "key", "count")
    )
    if hot_keys.isEmpty():
        return texts
    distinct_hot_texts = materialize(
        texts.join(broadcast(hot_keys), "key", "semi").distinct()
    )
    return texts.join(broadcast(hot_keys), "key", "anti").unionByName(
        distinct_hot_texts
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    multipliers = generate_permutations(_TOKENS, config.seed)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "tokens": [
                        compute_minhash_signature(shingles, multipliers).tobytes()
                        for shingles in sets
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches, f"key {KEY_TYPE}, n_shingles long, digest binary, tokens binary"
    )


def _search(sets: DataFrame, texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Expand the trees one wave at a time and return the connected components as star graph edges (id, label)."""
    components = sets.select("id", col("id").alias("label")).filter(lit(False))
    frontier = components.select("id", col("id").alias("node"), lit(0).alias("depth"))
    trees_started = 0
    trees_needed = _FIRST_PASS_TREES
    frontier_depth = 0
    while trees_started < trees_needed or frontier_depth:
        labelled = _with_component_labels(sets, components)
        new_tree_ids = lit(list(range(trees_started, trees_needed))).cast("array<long>")
        roots = labelled.withColumns({"node": explode(new_tree_ids), "depth": lit(0)})
        members = _descend_trees(
            roots.unionByName(labelled.join(frontier, "id")), config
        )
        nodes = materialize(_find_multi_component_nodes(members, config.block_sets))
        candidates = materialize(salted_join(members, nodes, "node", "members", ["id"]))
        # Tiles grow with the corpus. A shuffle hash join prevents broadcasting them and avoids sorting the texts.
        tiles = (
            _build_comparison_tiles(candidates)
            .join(sets.select("id", "key"), "id")
            .hint("shuffle_hash")
        )
        components = connected_components(
            components.unionByName(
                _find_similarity_edges(texts.join(tiles, "key"), config)
            )
        )

        frontier = candidates.filter(~col("small")).select("id", "node", "depth")
        frontier_depth = nodes.filter(~col("small")).agg(F.max("depth")).first()[0] or 0
        trees_started = trees_needed
        trees_needed = max(
            trees_needed, config.trees(frontier_depth + _LEVELS_PER_WAVE)
        )
    return components


def _descend_trees(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Move each set down `_LEVELS_PER_WAVE` levels. A node id is a hash of its path and seeds its random choices."""
    has_second_branch = (
        pmod(xxhash64("node", lit(config.seed)), lit(2**20))
        < config.second_branch * 2**20
    )
    position = pmod(F.hash("node", "branch"), lit(_TOKENS))
    token = substring("tokens", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
    for _ in range(_LEVELS_PER_WAVE):
        members = members.withColumn(
            "branch", explode(when(has_second_branch, lit([0, 1])).otherwise(lit([0])))
        )
        members = members.withColumn("node", xxhash64("node", "branch", token))
    weight = ceil(col("n_shingles") / _SHINGLES_PER_SET)
    level = col("depth") + _LEVELS_PER_WAVE
    return members.select(
        "node", level.alias("level"), "id", "label", weight.alias("weight")
    )


def _find_multi_component_nodes(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Return the nodes that span multiple components, with block counts for the largest component and the rest."""
    return (
        members.groupBy("node", "level", "label")
        .agg(
            F.count("*").alias("members"),
            F.sum("weight").alias("weight"),
            bit_xor(xxhash64("id")).alias("content"),
        )
        .groupBy("node")
        .agg(
            F.max("level").alias("depth"),
            F.sum("members").alias("members"),
            bit_xor("content").alias("content"),
            max_by("label", "weight").alias("main_label"),
            ceil(F.max("weight") / sets_per_block).alias("main_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / sets_per_block).alias(
                "other_blocks"
            ),
        )
        .filter(col("other_blocks") > 0)
        .withColumn(
            "small",
            (col("other_blocks") <= _SMALL_NODE_BLOCKS)
            | (col("depth") >= _GREATEST_DEPTH),
        )
    )


def _build_comparison_tiles(candidates: DataFrame) -> DataFrame:
    """Assign sets to tiles, the groups within which they are compared.

    A small node gets one tile per pair of blocks, except pairs within its largest component; nodes with identical
    members share tiles. A large node is only partitioned into random blocks, which merges its dense clusters before
    the node is split further.
    """
    other_blocks = col("other_blocks")
    total_blocks = col("other_blocks") + col("main_blocks")
    in_main_component = col("label") == col("main_label")
    member_hash = xxhash64("content", "id")
    block_id = when(
        in_main_component, other_blocks + pmod(member_hash, "main_blocks")
    ).otherwise(pmod(member_hash, other_blocks))
    paired_blocks = array_remove(
        sequence(
            lit(0), when(in_main_component, other_blocks).otherwise(total_blocks) - 1
        ),
        block_id,
    )
    pair_tiles = transform(
        paired_blocks,
        lambda other: xxhash64(
            "content", least(block_id, other), greatest(block_id, other)
        ),
    )
    tiles = when(col("small"), pair_tiles).otherwise(
        array(xxhash64("content", pmod(member_hash, total_blocks)))
    )
    return candidates.select("id", explode(tiles).alias("tile")).distinct()


def _find_similarity_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compare the full shingle sets in each tile and emit an edge from each set to its cluster's representative."""

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        run_starts = find_run_starts(batch["tile"].to_numpy(), batch["id"].to_numpy())
        return batch if len(run_starts) == len(batch) else batch.take(run_starts)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            map(deduplicate_batch, batches), "tile", "text", _BATCH_BYTES
        ):
            sets, ids = (
                build_shingle_sets(batch["text"], config.shingle_words),
                batch["id"].to_numpy(),
            )
            tile_bounds = itertools.pairwise(
                [*find_run_starts(batch["tile"].to_numpy()), len(sets)]
            )
            labels = ids[
                np.concatenate(
                    [
                        start + cluster_similar_sets(sets[start:end], config.percent)
                        for start, end in tile_bounds
                    ]
                )
            ]
            yield pa.record_batch(
                {"id": ids[ids != labels], "label": labels[ids != labels]}
            )

    partitioned = (
        tiles.select("tile", "id", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    return partitioned.mapInArrow(compare_tiles, "id long, label long")
