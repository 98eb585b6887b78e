"""Exact Jaccard similarity self-join of account portfolios, using prefix filtering to avoid a cross join.

Each portfolio's instruments are sorted by ascending frequency. Two portfolios that meet the similarity threshold have
their first few common instruments within short prefixes of those arrays. If instruments are hashed into c classes, at
least two of any c + 1 common instruments fall into the same class. A portfolio's signatures are therefore the
same-class pairs in its prefix, and only portfolios that share a signature are compared (the k-wise prefix filter of
Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016). A pair of rare instruments is seldom shared
by chance, and c grows with the portfolio, which keeps the number of signatures linear in its size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lotwise.operators.fills import fills, aggregate_open_positions
from lotwise.operators.holdings import join_instrument_attributes
from lotwise.relational.pairs import (
    TILE_ROWS,
    generate_candidate_pairs,
    find_pairs_with_dedup,
    with_pair_contents,
)
from lotwise.schemas import POSITION_KEYS
from lotwise.storage.scratch import checkpoint


def find_similar_portfolios(
    orders: DataFrame,
    min_similarity: Fraction = Fraction(3, 5),
    min_positions: int = 5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return account pairs whose sets of held instruments have a Jaccard similarity of at least `min_similarity`.

    `shared` is the size of the intersection. Each portfolio is collected into a single array, whose size is bounded
    by the number of distinct instruments.
    """
    if min_similarity * min_positions <= 1:
        raise ValueError(
            "min_similarity and min_positions must require at least two shared instruments"
        )

    positions = checkpoint(
        aggregate_open_positions(fills(orders)).select(*POSITION_KEYS)
    )
    holder_counts = positions.groupBy("instrument").agg(F.count("*").alias("holders"))
    instruments_by_frequency = sort_array(
        collect_list(struct("holders", "instrument"))
    )["instrument"]
    portfolios = (
        join_instrument_attributes(positions, holder_counts)
        .groupBy(col("account_id").alias("member"))
        .agg(instruments_by_frequency.alias("content"))
        .filter(F.size("content") >= min_positions)
    )

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (
            overlap * min_similarity.denominator
            >= (total_size - overlap) * min_similarity.numerator
        )

    def passes_bitmap_filter(left: Column, right: Column) -> Column:
        # Each differing fingerprint bit implies at least one instrument held by only one of the two portfolios.
        total_size = left["size"] + right["size"]
        diff_bits = bit_count(left["bits"].bitwiseXOR(right["bits"]))
        return meets_threshold(
            least(left["size"], right["size"], floor((total_size - diff_bits) / 2)),
            total_size,
        )

    def find_similar_pairs(items: DataFrame) -> DataFrame:
        overlap = col("shared")
        total_size = F.size("content_a") + F.size("content_b")
        signatures = checkpoint(_build_signatures(items, min_similarity))
        return (
            with_pair_contents(
                generate_candidate_pairs(signatures, passes_bitmap_filter, tile_rows),
                items,
            )
            .withColumn(
                "shared",
                F.size(array_intersect("content_a", "content_b")).cast("bigint"),
            )
            .filter(meets_threshold(overlap, total_size))
            .select(
                "item_a",
                "item_b",
                overlap,
                (overlap / (total_size - overlap)).alias("similarity"),
            )
        )

    exact_match_metrics = {
        "shared": F.size("content").cast("bigint"),
        "similarity": lit(1.0),
    }
    pairs = find_pairs_with_dedup(
        portfolios, find_similar_pairs, exact_match_metrics, tile_rows
    )
    return pairs.withColumnsRenamed({"member_a": "account_a", "member_b": "account_b"})


def _build_signatures(portfolios: DataFrame, min_similarity: Fraction) -> DataFrame:
    size = F.size("content").cast("bigint")
    num_classes = col("classes")
    min_overlap = ceil(size * min_similarity.numerator / min_similarity.denominator)
    fingerprint = aggregate(
        "content",
        lit(0).cast("bigint"),
        lambda acc, name: acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(name))
        ),
    )

    def floor_log2(count: Column) -> Column:
        return length(F.bin(count)) - 1

    # Both portfolios in a pair must use the same number of classes. It depends on the smaller portfolio's size, rounded
    # down to a power of two, so generate signatures for every power of two that a smaller match could round to.
    class_counts = transform(
        sequence(floor_log2(min_overlap), floor_log2(size)),
        lambda exponent: greatest(
            floor(F.pow(2.0, exponent) * float(min_similarity) / 2), lit(1)
        ),
    )
    prefix = F.slice("content", 1, (size - min_overlap + num_classes + 1).cast("int"))
    same_class_window = (
        Window.partitionBy(
            "item", num_classes, pmod(xxhash64("instrument"), num_classes)
        )
        .orderBy("instrument")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        portfolios.withColumn(
            "summary", struct(size.alias("size"), fingerprint.alias("bits"))
        )
        .withColumn("classes", explode(array_distinct(class_counts)))
        .select("item", "summary", num_classes, explode(prefix).alias("instrument"))
        .withColumn("partners", collect_list("instrument").over(same_class_window))
        .withColumn("partner", explode("partners"))
        .select(
            "item",
            "summary",
            xxhash64(num_classes, "partner", "instrument").alias("signature"),
        )
    )
