"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and split into blocks of
equal word count. Slots are assigned to sources by mapping the van der Corput sequence onto the cumulative weights,
so every contiguous range of the mix approximates the target proportions. A source's n-th slot holds its n-th block.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from lotwise.llm.documents import document_key, select_documents, text_or_empty
from lotwise.llm.frames import (
    salted_join,
    materialize,
    integer_divide,
    with_prefix_sums,
    with_global_index,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POINTS_PER_CELL = 4096


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    `documents` has one row per input row: key, doc_id, source, and the word counts size, source_size, target and taken.
    `schedule` defines the mix when sorted by slot and place: each row selects `words` words of a document, starting
    at `first_word`. Every slot holds one block from one source. Slot numbers are not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the documents the plan was built from, rounding each to the nearest whole number of copies."""
        copies = F.round(F.sum("taken") / F.max("size")).cast("long").alias("copies")
        return select_documents(
            docs,
            self.documents.filter(col("taken") > 0).groupBy("key").agg(copies),
            "source",
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(_null_safe_source_key().source.alias("source")).distinct()
    ranked, _ = with_global_index(sources, [asc_nulls_last("source")], "rank")
    weight_index = (col("rank") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the corpus word count, allocated to sources by `weights` (source, weight).

    Each source is read at most `max_repeats` times, and any shortfall is redistributed to the others by weight.
    Targets are rounded to the nearest word, so a source's last document may be truncated. The plan is deterministic.

    A null source is treated as a regular source, and sources without a weight are not sampled. Null or empty texts
    have no words and are never sampled; long texts span multiple blocks. Duplicate rows and rows with a null id
    count as separate documents. Empty input produces an empty mix, and extra columns are ignored.
    """
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        docs.select(
            document_key("source").alias("key"),
            _null_safe_source_key().alias("group"),
            word_count.alias("size"),
        )
    )
    targets = (
        _compute_source_targets(doc_sizes, weights, fraction, max_repeats)
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn(
            "blocks", integer_divide(col("wanted") + block_words - 1, block_words)
        )
    )
    sources = materialize(
        with_prefix_sums(
            targets,
            ["group"],
            first_block=col("blocks"),
            source_start=col("source_size"),
        )
    )

    shuffled = with_prefix_sums(
        doc_sizes, ["group", xxhash64("key", lit(seed)), "key"], start=col("size")
    )
    doc_offsets = materialize(
        salted_join(shuffled, sources, "group", "documents", ["key", "start"])
    )
    segments = _split_at_block_boundaries(doc_offsets, max_repeats, block_words).join(
        _assign_block_slots(sources), "block"
    )
    sampled_word_counts = segments.groupBy("key", "start").agg(
        F.sum("words").alias("taken")
    )
    return MixPlan(
        documents=doc_offsets.join(sampled_word_counts, ["key", "start"], "left")
        .select(
            "key",
            "key.doc_id",
            "group.source",
            "size",
            "source_size",
            "target",
            "taken",
        )
        .fillna(0, "taken"),
        schedule=segments.select(
            "slot", "place", "key", "key.doc_id", "group.source", "first_word", "words"
        ),
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so that nulls compare equal in joins and grouping."""
    return struct(col("source").cast("string").alias("source"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, limited by its repeat cap.

    Sources with the fewest words per unit of weight reach their caps first. Every split of that ordering into capped
    and uncapped sources gives a lower bound on the level, and the correct split attains it, so we take the maximum.
    """
    weight = col("weight")
    size = col("source_size")
    sources = materialize(
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(
            weights.groupBy(_null_safe_source_key().alias("group")).agg(
                F.sum("weight").alias("weight")
            ),
            "group",
            "left",
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    total_words, eligible_words = (
        n or 0 for n in sources.agg(F.sum(size), F.sum(when(weight > 0, size))).first()
    )
    splits = with_prefix_sums(
        sources.filter(weight > 0),
        [-size / weight, "group"],
        free_words=size,
        free_weight=weight,
    )
    capped_words = lit(eligible_words) - col("free_words") - size
    candidate_levels = (fraction * total_words - max_repeats * capped_words) / (
        col("free_weight") + weight
    )
    level = splits.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(level * weight, (max_repeats * size).cast("double"))
    )


def _split_at_block_boundaries(
    doc_offsets: DataFrame, max_repeats: int, block_words: int
) -> DataFrame:
    """Split each repetition of a document at its source's block boundaries. Block ids are global across sources."""
    begin = col("begin")
    end = col("end")
    block_index = col("number")
    segment_start = greatest(begin, block_index * block_words)
    block_indices = sequence(
        integer_divide(begin, block_words), integer_divide(end - 1, block_words)
    )
    return (
        doc_offsets.withColumn(
            "reading", explode(sequence(lit(0), lit(max_repeats - 1)))
        )
        .withColumn(
            "begin",
            col("reading") * col("source_size") + col("start") - col("source_start"),
        )
        .withColumn("end", least(begin + col("size"), "wanted"))
        .filter(begin < end)
        .withColumn("number", explode(block_indices))
        .select(
            "key",
            "group",
            "start",
            (col("first_block") + block_index).alias("block"),
            (segment_start - block_index * block_words).alias("place"),
            (segment_start - begin).alias("first_word"),
            (least(end, (block_index + 1) * block_words) - segment_start).alias(
                "words"
            ),
        )
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a schedule slot to every block.

    The first 2^m van der Corput points, scaled by 2^m, are the bit-reversed slot numbers and form a permutation of
    the integers below 2^m. Each source covers one of those integers per block, so it gets exactly one slot per
    block, and ranking the slots by source yields the block ids.
    """
    num_bits = max(1, ((sources.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length())
    point = conv(reverse(lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**num_bits).select(
        col("id").alias("slot"), point.alias("point")
    )

    # Binning points into cells turns the range join into an equi-join and spreads a large source over many tasks.
    first_block = col("first_block")
    last_block = col("first_block") + col("blocks") - 1
    cells = sequence(
        integer_divide(first_block, _POINTS_PER_CELL),
        integer_divide(last_block, _POINTS_PER_CELL),
    )
    source_cells = sources.filter(col("blocks") > 0).select(
        "first_block", "blocks", explode(cells).alias("cell")
    )
    assigned_points = (
        points.withColumn("cell", integer_divide(col("point"), _POINTS_PER_CELL))
        .join(source_cells, "cell")
        .filter(col("point").between(first_block, last_block))
    )
    ranked, _ = with_global_index(
        assigned_points.select("first_block", "slot"), ["first_block", "slot"], "block"
    )
    return ranked.select("block", "slot")
