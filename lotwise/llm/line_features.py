"""Line-level features for the quality model: character, word and repetition statistics of a line and its neighbors."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.llm.arrays import (
    GOLDEN,
    HashedWords,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    find_run_starts,
    hash_words,
)

# Byte classes to count. All other bytes, including those of non-ASCII letters, are treated as lowercase.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    "\"#$%&'()*+-/:;<=>@[\\]^_`{|}~",
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_NUM_BASE_FEATURES = len(_BYTE_CLASSES) + 9

NUM_FEATURES = 4 * _NUM_BASE_FEATURES


class LineFeatures(NamedTuple):
    """Per-line feature vectors and lengths for a batch of texts, with the offset of each text's first line."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for every line. Each text has at least one line, and line lengths include the newline."""
    split_texts = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(split_texts).to_numpy())
    lines = split_texts.flatten()
    line_to_text = offsets_to_segment_ids(offsets)
    data, byte_offsets = to_bytes_and_offsets(lines)
    lengths = np.diff(byte_offsets)
    last_bytes = np.append(data, 0)[byte_offsets[1:] - 1]
    log_lengths = np.log1p(lengths) / 6
    base_features = np.column_stack(
        [
            np.sqrt(_byte_class_ratios(data, byte_offsets)),
            np.sqrt(_word_ratios(hash_words(lines), line_to_text)),
            (lengths > 0) & np.isin(last_bytes, list(b".!?")),
            lengths == 0,
            log_lengths,
            np.ones(len(lines)),
        ]
    ).astype(np.float32)

    prev_features = np.roll(base_features, 1, axis=0)
    next_features = np.roll(base_features, -1, axis=0)
    prev_features[offsets[:-1]], next_features[offsets[1:] - 1] = (
        base_features[offsets[:-1]],
        base_features[offsets[1:] - 1],
    )
    # Add length interaction terms, since a long line is stronger evidence than a short one with the same ratios.
    return LineFeatures(
        np.hstack(
            [
                base_features,
                base_features * log_lengths[:, None].astype(np.float32),
                prev_features,
                next_features,
            ]
        ),
        lengths + 1,
        offsets,
    )


def _byte_class_ratios(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    lengths = np.diff(byte_offsets)
    bin_indices = np.repeat(np.arange(len(lengths)) * num_classes, lengths)
    bin_indices += byte_to_class.take(data)
    counts = np.bincount(bin_indices, minlength=len(lengths) * num_classes).reshape(
        -1, num_classes
    )
    return counts[:, 1:] / np.maximum(lengths, 1)[:, None]


def _word_ratios(words: HashedWords, line_to_text: np.ndarray) -> np.ndarray:
    """Return five word ratios per line: short, long, same as previous, repeated in line, starts a trigram repeated in text."""
    line_ids = offsets_to_segment_ids(words.offsets)
    line_word_keys = words.hashes + line_ids.view(np.uint64)
    text_word_keys = words.hashes + line_to_text[line_ids].view(np.uint64)
    repeats_previous, starts_repeated_trigram = np.zeros((2, len(line_ids)), bool)
    repeats_previous[1:] = line_word_keys[1:] == line_word_keys[:-1]
    trigram_starts = np.flatnonzero(line_ids[:-2] == line_ids[2:])
    starts_repeated_trigram[trigram_starts] = _duplicate_mask(
        (text_word_keys[trigram_starts] * GOLDEN + text_word_keys[trigram_starts + 1])
        * GOLDEN
        + text_word_keys[trigram_starts + 2]
    )
    is_short = words.lengths <= _SHORT_WORD_BYTES
    is_long = words.lengths > _LONG_WORD_BYTES
    masks = (
        is_short,
        is_long,
        repeats_previous,
        _duplicate_mask(line_word_keys),
        starts_repeated_trigram,
    )
    counts = np.column_stack(
        [np.diff(lengths_to_offsets(mask)[words.offsets]) for mask in masks]
    )
    return counts / np.maximum(np.diff(words.offsets), 1)[:, None]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    sort_order = np.argsort(values)
    counts = np.diff(find_run_starts(values[sort_order]), append=len(values))
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[sort_order] = np.repeat(counts > 1, counts)
    return is_duplicate
