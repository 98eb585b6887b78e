"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes that share their first `depth` bytes are exactly the repeated windows. Shuffling every suffix would move
hundreds of times the corpus size, so windows are first partitioned by anchor, a minimizer hash that equal windows
share and that lets a run of adjacent windows be shuffled as one segment. Runs with a unique anchor are filtered out
without shuffling their bytes. The remaining segments are co-located by anchor and compared bytewise by the radix
sort, so hash collisions can add work but never change the result. For a hot anchor that is too large for one task,
segments are deduplicated and their windows repartitioned by anchors over longer n-grams, up to the whole window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    zip_with,
)

from lotwise.llm.arrays import (
    concat_ranges,
    to_bytes_and_offsets,
    rebatch_by_size,
    rebatch_by_group,
)
from lotwise.llm.documents import document_key, text_or_empty
from lotwise.llm.frames import salted_join, materialize
from lotwise.llm.suffix_sort import (
    MAX_DEPTH,
    AnchorRuns,
    find_anchor_runs,
    find_repeated_suffixes,
)

_SCAN_BATCH_BYTES = 4 << 20
_SORT_BATCH_BYTES = 256 << 10
# Each repartitioning round divides the number of candidate n-grams per window by this factor, making them longer.
_GRAM_REDUCTION_FACTOR = 8


def remove_repeated_spans(
    docs: DataFrame, depth: int = 400, group_runs: int = 1024
) -> DataFrame:
    """Remove every byte covered by a `depth`-byte window that also occurs elsewhere in the corpus.

    Returns one row per input row: key, doc_id, n_bytes, `spans` (the maximal removed ranges of UTF-8 bytes) and
    `kept` (the remaining bytes, which may end mid-character). Matches never cross document boundaries, but may
    overlap or occur within one document. All occurrences are removed, including the first. `group_runs` limits
    how many runs a task sorts at once.

    Null text is treated as empty, and texts shorter than `depth` are unchanged. Long texts are split into runs like
    any other. Duplicate rows count as repeats of each other, and null doc_ids are allowed. Empty input returns no
    rows, and other columns are ignored.
    """
    if not 2 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 2 to {MAX_DEPTH} bytes")
    texts_df = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    spans_df = materialize(
        _windows_to_spans(
            _find_repeated_windows(texts_df, depth, depth - depth // 6, group_runs),
            overhang=depth - 1,
        )
    )
    return (
        _join_findings_to_texts(texts_df, spans_df, "left")
        .withColumn("spans", coalesce("spans", array()))
        .withColumn("n_bytes", length("data").cast("long"))
        .select(
            "key",
            "key.doc_id",
            "n_bytes",
            "spans",
            _bytes_outside_spans().alias("kept"),
        )
    )


def _find_repeated_windows(
    texts_df: DataFrame, depth: int, grams_per_window: int, group_runs: int
) -> DataFrame:
    """Return the repeated windows in `texts_df` (key, data) as key, start and a count of consecutive windows."""
    runs_df = materialize(
        _split_into_runs(texts_df, depth, gram=depth - grams_per_window + 1)
    )
    shared_anchors_df = materialize(
        runs_df.groupBy("anchor")
        .agg(count("*").alias("runs"), F.max("recurs").alias("recurs"))
        .filter((col("runs") > 1) | col("recurs"))
        .select("anchor", "runs", (col("runs") > group_runs).alias("crowded"))
    )
    run = struct("start", "windows", "anchor", "crowded")
    candidates_df = materialize(
        salted_join(runs_df, shared_anchors_df, "anchor", "runs", ["key", "start"])
        .groupBy("key")
        .agg(sort_array(collect_set(run)).alias("runs"), _count_rows_per_key())
    )
    segment = substring("data", col("start") + 1, col("windows") + depth - 1)
    segments_df = materialize(
        _join_findings_to_texts(texts_df, candidates_df)
        .select("key", "data", inline("runs"))
        .withColumn("data", segment)
    )
    repeats_df = _find_repeats_by_anchor(segments_df.filter(~col("crowded")), depth)
    if shared_anchors_df.filter("crowded").isEmpty():
        return repeats_df
    return repeats_df.unionByName(
        _reprocess_hot_anchors(
            segments_df.filter("crowded"), depth, grams_per_window, group_runs
        )
    )


def _reprocess_hot_anchors(
    segments_df: DataFrame, depth: int, grams_per_window: int, group_runs: int
) -> DataFrame:
    """Find repeats in the deduplicated segments of hot anchors, treating them as a separate corpus.

    This is safe because their windows cannot match windows with any other anchor.
    """
    hashed_df = segments_df.withColumn("segment", unhex(sha2("data", 256)))
    distinct_df = materialize(
        hashed_df.groupBy("segment", "anchor", "data").agg(count("*").alias("copies"))
    )
    # Keep at most two copies of each segment, which is enough to detect it as a duplicate.
    corpus_df = distinct_df.select(
        col("segment").alias("key"),
        lit(0).alias("start"),
        "anchor",
        explode(array_repeat("data", least("copies", lit(2)).cast("int"))).alias(
            "data"
        ),
    )
    if (
        grams_per_window > 1
        and not distinct_df.groupBy("anchor")
        .count()
        .filter(col("count") > group_runs)
        .isEmpty()
    ):
        windows_df = _find_repeated_windows(
            corpus_df.select("key", "data"),
            depth,
            max(1, grams_per_window // _GRAM_REDUCTION_FACTOR),
            group_runs,
        )
    else:
        windows_df = _find_repeats_by_anchor(corpus_df, depth)
    repeats_df = materialize(
        _windows_to_spans(windows_df)
        .withColumnRenamed("key", "segment")
        .join(distinct_df.drop("anchor", "data"), "segment")
    )
    span = col("span")
    return (
        salted_join(
            hashed_df.select("key", "start", "segment"),
            repeats_df,
            "segment",
            "copies",
            ["key", "start"],
        )
        .select("key", "start", explode("spans").alias("span"))
        .select(
            "key",
            (col("start") + span.start).alias("start"),
            (span.end - span.start).alias("windows"),
        )
    )


def _join_findings_to_texts(
    texts_df: DataFrame, findings_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join findings to texts by key with a shuffle hash join.

    Findings grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return salted_join(
        texts_df, findings_df, "key", "rows", [], how, hint="shuffle_hash"
    )


def _count_rows_per_key() -> Column:
    """Return an aggregate over findings that counts a row's copies. Each duplicate has one finding at offset 0."""
    return count_if(col("start") == 0).alias("rows")


def _split_into_runs(texts_df: DataFrame, depth: int, gram: int) -> DataFrame:
    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "data", _SCAN_BATCH_BYTES):
            if run_chunks := list(
                find_anchor_runs(*to_bytes_and_offsets(batch["data"]), depth, gram)
            ):
                runs = AnchorRuns(*map(np.concatenate, zip(*run_chunks, strict=True)))
                window_cols = _window_columns(
                    batch["key"].take(runs.row), runs.start, runs.windows
                )
                yield pa.record_batch(
                    {**window_cols, "anchor": runs.anchor, "recurs": runs.recurs}
                )

    return texts_df.mapInArrow(
        split_partition, f"{_window_schema(texts_df)}, anchor long, recurs boolean"
    )


def _find_repeats_by_anchor(segments_df: DataFrame, depth: int) -> DataFrame:
    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_segments(batch, depth)
            for batch in rebatch_by_group(batches, "anchor", "data", _SORT_BATCH_BYTES)
        )

    partitioned_df = (
        segments_df.select("key", "start", "anchor", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned_df.mapInArrow(
        find_partition_repeats, _window_schema(segments_df)
    )


def _find_repeats_in_segments(segments: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Find repeated windows by suffix-sorting the distinct segments. All windows of a duplicate segment are repeats."""
    encoded = segments["data"].dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    data, offsets = to_bytes_and_offsets(encoded.dictionary)
    window_counts = np.diff(offsets) - depth + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffixes] = np.repeat(np.bincount(segment_ids) > 1, window_counts)
    is_repeated[find_repeated_suffixes(data, suffixes, depth)] = True

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(starts, offsets)
    span_counts = np.diff(span_offsets)[segment_ids]
    row_indices = np.repeat(np.arange(len(segment_ids)), span_counts)
    span_indices = concat_ranges(span_offsets[segment_ids], span_counts)
    text_starts = (
        segments["start"].to_numpy()[row_indices]
        + starts[span_indices]
        - offsets[segment_ids[row_indices]]
    )
    return pa.record_batch(
        _window_columns(
            segments["key"].take(row_indices),
            text_starts,
            (ends - starts)[span_indices],
        )
    )


def _window_schema(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, start int, windows int"


def _window_columns(
    keys: pa.Array, starts: np.ndarray, window_counts: np.ndarray
) -> dict:
    return {
        "key": keys,
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }


def _windows_to_spans(windows_df: DataFrame, overhang: int = 0) -> DataFrame:
    """Merge each key's window start offsets into maximal `spans`, extending each by `overhang` trailing bytes."""
    span = struct("start", (col("start") + col("windows") + overhang).alias("end"))
    grouped_df = windows_df.groupBy("key").agg(
        sort_array(collect_set(span)).alias("spans"), _count_rows_per_key()
    )
    return grouped_df.withColumn("spans", _merge_adjacent_spans(col("spans")))


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. Their windows are distinct, so their ends are also sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left.end < right.start, lit(True))

    first_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    last_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: struct(first.start.alias("start"), last.end.alias("end")),
    )


def _bytes_outside_spans() -> Column:
    """Concatenate the bytes of `data` outside its `spans`. `array_join` needs strings; the casts are lossless."""

    def get_gap_before(index: Column) -> Column:
        start = coalesce(get("spans", index - 1).end, lit(0))
        end = coalesce(get("spans", index).start, length("data"))
        return substring("data", start + 1, end - start).cast("string")

    return array_join(
        transform(sequence(lit(0), size("spans")), get_gap_before), ""
    ).cast("binary")
