"""Find instruments with correlated returns, using locality-sensitive hashing (LSH) to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    least,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from lotwise.functions.money import array_sum, is_positive_finite
from lotwise.operators.paths import collect_series_arrays
from lotwise.operators.quotes import get_daily_closes, compute_daily_returns
from lotwise.operators.sessions import TradingCalendar
from lotwise.relational.hyperplanes import HyperplaneLSH
from lotwise.relational.pairs import (
    TILE_ROWS,
    generate_candidate_pairs,
    find_pairs_with_dedup,
    with_pair_contents,
)
from lotwise.relational.shaping import with_pushdown_barrier
from lotwise.storage.scratch import checkpoint


def correlated_instruments(
    quotes: DataFrame,
    min_correlation: float = 0.8,
    min_returns: int = 50,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return instrument pairs whose daily returns have a Pearson correlation of at least `min_correlation`.

    Missing returns are treated as 0. The correlation equals the cosine similarity of the mean-centred series, so
    random-hyperplane LSH generates candidate pairs, which are then scored exactly. The false negative rate for pairs
    right at the threshold is a few per thousand.
    """
    returns = checkpoint(compute_daily_returns(get_daily_closes(quotes)))
    calendar = TradingCalendar(returns)

    def find_correlated_pairs(items: DataFrame) -> DataFrame:
        lsh = HyperplaneLSH(calendar.length, items.count(), min_correlation)
        candidates = with_pair_contents(
            generate_candidate_pairs(lsh.sign(items), lsh.could_match, tile_rows), items
        )
        cosine = array_sum(zip_with("content_a", "content_b", lambda x, y: x * y))
        scored_pairs = candidates.select(
            "item_a", "item_b", least(cosine, lit(1.0)).alias("correlation")
        )
        return with_pushdown_barrier(scored_pairs).filter(
            col("correlation") >= min_correlation
        )

    series = _normalize_return_series(returns, calendar, min_returns)
    pairs = find_pairs_with_dedup(
        series, find_correlated_pairs, {"correlation": lit(1.0)}, tile_rows
    )
    return pairs.withColumnsRenamed(
        {"member_a": "instrument_a", "member_b": "instrument_b"}
    )


def _normalize_return_series(
    returns: DataFrame, calendar: TradingCalendar, min_returns: int
) -> DataFrame:
    """Build a mean-centred, L2-normalised return vector over all dates per instrument. Constant series are dropped."""
    path, series = col("path"), col("series")
    padded = concat(path, array_repeat(lit(0.0), calendar.length - size(path)))
    series_stats = (
        collect_series_arrays(calendar.as_points(returns, "daily_return"))
        .filter(col("points") >= min_returns)
        .select(
            "instrument",
            transform(padded, lambda x: coalesce(x, lit(0.0))).alias("series"),
        )
        .withColumn("mean", array_sum(series) / size(series))
        .withColumn(
            "length",
            sqrt(array_sum(transform(series, lambda x: F.pow(x - col("mean"), 2)))),
        )
    )
    return (
        with_pushdown_barrier(series_stats)
        .filter(
            (array_min(series) < array_max(series)) & is_positive_finite(col("length"))
        )
        .select(
            col("instrument").alias("member"),
            transform(series, lambda x: (x - col("mean")) / col("length")).alias(
                "content"
            ),
        )
    )
