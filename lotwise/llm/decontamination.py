"""Benchmark contamination detection with a prefix-filtered set join, using only DataFrame operations.

Each benchmark window is a set of word shingles, ordered by corpus frequency. A document that contains the window must
contain all of its shingles, so the prefix filter only needs to join on the rarest one. That shingle's offset in the
window gives the candidate's start position. Candidates that fall outside the document's bounds are dropped, and the
rest are verified word by word against the window. Each matching shingle carries its surrounding words as context, so
full texts are not shuffled when the benchmark is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lotwise.llm.documents import document_key, lower_ascii, text_or_empty
from lotwise.llm.frames import materialize
from lotwise.relational.joins import salted_join

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Estimated hash table overhead per window (shingles and row headers), excluding its text.
_WINDOW_OVERHEAD_BYTES = 512


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return key, spans, n_hit and item_ids for documents that contain a window of `benchmark` (item_id, text).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case and punctuation. `spans` holds the word ranges of all matches, `n_hit` counts the words they cover, and
    `item_ids` is a sorted array of strings. Benchmark tables larger than `broadcast_bytes` use salted shuffle joins.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate documents produce
    one row, and item ids are deduplicated. Items with a null id count toward `n_hit` but are omitted from `item_ids`.
    Empty inputs produce no rows, and other columns are ignored.
    """
    windows = materialize(_extract_windows(benchmark, window_words))
    shingle_width = least("size", lit(shingle_words))
    estimated_bytes, distinct_widths = windows.agg(
        F.sum(
            octet_length(concat_ws("", "phrase", "item_id")) + _WINDOW_OVERHEAD_BYTES
        ),
        collect_set(shingle_width),
    ).first()
    can_broadcast = (estimated_bytes or 0) <= broadcast_bytes

    def join_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
        return (
            df.join(broadcast(lookup), on)
            if can_broadcast
            else salted_join(df, lookup, [on], ["key"])
        )

    phrases = (
        windows.select("phrase", "size")
        .distinct()
        .withColumn("words", split("phrase", " "))
    )
    window_shingles = _explode_shingles(phrases, [shingle_width], shingle_words).drop(
        "words"
    )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    text_widths = [lit(width) for width in distinct_widths or [shingle_words]]
    text_shingles = _explode_shingles(
        texts.select("key", _normalized_words().alias("words")),
        text_widths,
        shingle_words,
    )
    hits = join_lookup(
        text_shingles, window_shingles.select("shingle").distinct(), "shingle"
    )
    matches = materialize(
        _extract_match_context(hits, window_words)
        if can_broadcast
        else _join_match_context(hits, texts, window_words)
    )

    start = col("place") - col("offset")
    size = col("size")
    span = struct(start.alias("start"), (start + size).alias("end"))
    candidate_phrase = array_join(
        F.slice("context", window_words - col("offset"), size), " "
    )
    candidates = (
        join_lookup(
            matches, _select_rarest_shingles(window_shingles, matches), "shingle"
        )
        .filter((start >= 0) & (start + size <= col("n_words")))
        .select("key", span.alias("span"), candidate_phrase.alias("phrase"))
    )
    return materialize(
        join_lookup(candidates, windows.select("phrase", "item_id"), "phrase")
        .groupBy("key")
        .agg(
            *(
                sort_array(collect_set(name)).alias(f"{name}s")
                for name in ("span", "item_id")
            )
        )
        .select(
            "key",
            "spans",
            _count_covered_words(col("spans")).alias("n_hit"),
            "item_ids",
        )
    )


def build_contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and contaminated for every input row, including clean documents."""
    n_words = F.size(_split_words(text_or_empty())).cast("long")
    return (
        docs.select(document_key().alias("key"), n_words.alias("n_words"))
        .join(overlaps, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")


def _normalized_words() -> Column:
    return _split_words(lower_ascii(text_or_empty()))


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as a word count (`size`) and a space-joined `phrase`."""
    size = least(F.size("words"), lit(window_words))
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item_id"),
            _normalized_words().alias("words"),
        )
        .filter(size > 0)
        .withColumn("first", explode(sequence(lit(1), F.size("words") - size + 1)))
        .select(
            "item_id",
            size.alias("size"),
            array_join(F.slice("words", "first", size), " ").alias("phrase"),
        )
        .distinct()
    )


def _explode_shingles(
    df: DataFrame, widths: Sequence[Column], max_width: int
) -> DataFrame:
    """Explode `words` into one row per shingle of each width, with its position (`place`) and hash (`shingle`)."""
    position, width = col("place"), col("width")
    word_hashes = (
        when(width > offset, get("hashes", position + offset))
        for offset in range(max_width)
    )
    return (
        df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("width", explode(array(*widths)))
        # posexplode_outer stops Catalyst from inferring a non-empty filter, which would tokenize each text again.
        .select("*", posexplode_outer("hashes").alias("place", "hash"))
        .filter(position + width <= F.size("hashes"))
        .select(*df.columns, "place", xxhash64(*word_hashes).alias("shingle"))
    )


def _build_match_struct(position: Column, shingle: Column, window_words: int) -> Column:
    """Build a struct of a shingle and the context words any enclosing window could span, null-padded out of bounds."""
    context = array(
        *(
            get("words", position + offset)
            for offset in range(1 - window_words, window_words)
        )
    )
    return struct(
        position.alias("place"),
        shingle.alias("shingle"),
        F.size("words").alias("n_words"),
        context.alias("context"),
    )


def _extract_match_context(hits: DataFrame, window_words: int) -> DataFrame:
    """Extract match context after a broadcast join, where the document's words are still available in the task."""
    match = _build_match_struct(col("place"), col("shingle"), window_words)
    return hits.select("key", match.alias("match")).select("key", "match.*")


def _join_match_context(
    hits: DataFrame, texts: DataFrame, window_words: int
) -> DataFrame:
    """Join matches back to their texts for context, since shingles are shuffled without the document's words."""
    positions = hits.groupBy("key").agg(
        collect_set(struct("place", "shingle")).alias("places")
    )
    matches = transform(
        "places", lambda hit: _build_match_struct(hit.place, hit.shingle, window_words)
    )
    return (
        texts.join(positions, "key")
        .select("key", "places", _normalized_words().alias("words"))
        .select("key", inline(matches))
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each window's least frequent shingle, with its offset in the window and the window size."""
    frequencies = matches.groupBy("shingle").agg(count("*").alias("frequency"))
    sort_key = struct(
        coalesce("frequency", lit(0)).alias("frequency"),
        "shingle",
        col("place").alias("offset"),
    )
    return (
        salted_join(window_shingles, frequencies, ["shingle"], ["phrase"], "left")
        .groupBy("phrase", "size")
        .agg(F.min(sort_key).alias("rarest"))
        .filter(col("rarest.frequency") > 0)
        .select("rarest.shingle", "rarest.offset", "size")
        .distinct()
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. `spans` must be sorted."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(word_count.cast("long").alias("words"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - greatest(acc.reach, span.start), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span).words
