"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Labels exist only at the document level, so each training line inherits its document's label. A document's score is
the length-weighted mean of its lines' forward-backward marginals: the expected fraction of its bytes in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from lotwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    rebatch_by_size,
    slice_by_size,
)
from lotwise.llm.chain_crf import ChainCrf
from lotwise.llm.documents import text_or_empty
from lotwise.llm.frames import materialize
from lotwise.llm.line_features import NUM_FEATURES, extract_line_features

_BATCH_BYTES = 2 << 20
_LINES_PER_CHAIN = 8
_FEATURE_BYTES_PER_LINE = 4 * NUM_FEATURES
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. It has about sixty parameters and is picklable."""

    field: ChainCrf

    def score(self, text: Column) -> Column:
        """Return a column of quality scores from 0 to 1. Each score depends only on its own text, read in full.

        A null or empty text is scored as one empty line. This is a column expression, so it does not affect the
        existing rows or columns.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batch_slices = slice_by_size(
                pc.binary_length(texts).to_numpy(), _BATCH_BYTES
            )
            return pa.array(
                np.concatenate(
                    [self.scores(texts[batch_slice]) for batch_slice in batch_slices]
                )
            )

        return quality(coalesce(text.cast("string"), lit("")))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Compute quality scores for a batch of texts."""
        lines = extract_line_features(texts)
        good_probs = self.field.posterior(lines.features, lines.offsets).marginals
        doc_starts = lines.offsets[:-1]
        return np.add.reduceat(
            good_probs * lines.lengths, doc_starts
        ) / np.add.reduceat(lines.lengths, doc_starts)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 12_000,
    penalty: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit the CRF to `labels` (doc_id, quality 0 or 1).

    `sample_size` caps both the number of labelled documents, which are sampled by hash, and the number of chains
    (sequences of up to eight lines) sampled from them. Chains are taken round-robin across documents, starting at a
    hash-based offset in each. Features are computed on the executors; the model is fitted on the driver from the
    sampled chains, about 2 kB each.

    Labels with a null id or value and ids with conflicting labels are ignored. Duplicate labels count once.
    If there are no usable labels, every text scores 0.5. Extra columns are ignored.
    """
    sampled_labels = (
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(sample_size)
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(materialize(sampled_labels)), "doc_id"
    )
    sort_keys = ["turn", xxhash64("features", lit(seed)), "label"]
    hashed_docs = labelled.withColumn("draw", F.hash("text", lit(seed)))
    chains = hashed_docs.mapInArrow(
        _build_line_chains, "turn long, label double, features binary"
    )
    sample = materialize(chains.orderBy(*sort_keys).limit(sample_size)).toArrow()

    feature_bytes, byte_offsets = to_bytes_and_offsets(
        sample["features"].combine_chunks()
    )
    chain_lengths = np.diff(byte_offsets) // _FEATURE_BYTES_PER_LINE
    features = feature_bytes.view(np.float32).reshape(-1, NUM_FEATURES).astype(float)
    line_labels = np.repeat(sample["label"].to_numpy().astype(int), chain_lengths)
    return QualityModel(
        ChainCrf.fit(
            features,
            line_labels,
            lengths_to_offsets(chain_lengths),
            penalty,
            _MAX_ITERATIONS,
        )
    )


def _build_line_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        lines = extract_line_features(batch["text"])
        line_rows = offsets_to_segment_ids(lines.offsets)
        chain_index, position_in_chain = np.divmod(
            np.arange(len(line_rows)) - lines.offsets[line_rows], _LINES_PER_CHAIN
        )
        chain_starts = np.flatnonzero(position_in_chain == 0)
        chain_rows = line_rows[chain_starts]
        sampling_round = (
            chain_index[chain_starts] + batch["draw"].to_numpy()[chain_rows]
        ) % np.bincount(chain_rows)[chain_rows]
        features = to_binary_array(
            lines.features.view(np.uint8).ravel(),
            np.append(chain_starts, len(line_rows)) * _FEATURE_BYTES_PER_LINE,
        )
        label = batch["label"].take(chain_rows)
        yield pa.record_batch(
            {
                "turn": sampling_round,
                "label": label,
                "features": features.cast(pa.binary()),
            }
        )
