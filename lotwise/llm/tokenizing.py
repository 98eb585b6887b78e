"""Task-local batch tokenization using the `tokenizers` library.

Byte-level BPE never merges across the space before a word or across the end of a word. For these tokenizers, a batch
is split at those boundaries, each distinct piece is encoded once, and the ids are reassembled. This gives the same ids
as encoding the full texts, for about a tenth of the work. Other tokenizers fall back to encoding the full texts.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lotwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
    slice_by_size,
)

_SLICE_BYTES = 256 << 10
_ENCODE_BATCH_SIZE = 64
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition to send to tasks. `token_bytes` is set only if texts can be safely split."""

    definition: str
    largest_id: int
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer's JSON file."""
        definition = Path(path).read_text(encoding="utf-8")
        token_to_id = Tokenizer.from_str(definition).get_vocab()
        token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        token_bytes[list(token_to_id.values())] = [len(token) for token in token_to_id]
        return cls(
            definition,
            len(token_bytes) - 1,
            token_bytes if _splits_by_word(json.loads(definition)) else None,
        )


class TextEncoder:
    """Encodes texts without truncation, padding or special tokens. Special token strings are treated as plain text."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.token_bytes = vocabulary.token_bytes
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text token counts for each consecutive slice of `texts`."""
        data, offsets = to_bytes_and_offsets(texts)
        can_split = self.token_bytes is not None and len(data) > 0
        return (
            self._by_piece(data, offsets) if can_split else self._whole(data, offsets)
        )

    def _whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        texts = to_binary_array(data, offsets).cast(pa.large_string())
        for text_slice in slice_by_size(np.diff(offsets), _SLICE_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            yield np.fromiter(chain.from_iterable(ids), np.uint32), np.array(
                [len(text_ids) for text_ids in ids]
            )

    def _by_piece(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_piece_start = _find_safe_split_points(data)
        is_piece_start[offsets[offsets > 0] - 1] = False
        is_piece_start[offsets] = True
        split_points = np.flatnonzero(is_piece_start)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        first_pieces = np.searchsorted(split_points, offsets)
        piece_indices = pieces.indices.to_numpy()
        del is_piece_start, split_points

        ids, id_offsets = self._distinct_pieces(
            *to_bytes_and_offsets(pieces.dictionary)
        )
        for text_slice in slice_by_size(np.diff(offsets), _SLICE_BYTES):
            bounds = first_pieces[text_slice.start : text_slice.stop + 1]
            slice_pieces = piece_indices[bounds[0] : bounds[-1]]
            starts = id_offsets[slice_pieces]
            lengths = id_offsets[slice_pieces + 1] - starts
            yield ids[concat_ranges(starts, lengths)], np.diff(
                lengths_to_offsets(lengths)[bounds - bounds[0]]
            )

    def _distinct_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in concatenated batches, then recover each piece's id offsets from the token byte lengths."""
        can_concat = _find_safe_split_points(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        can_concat[::_ENCODE_BATCH_SIZE] = False
        ids = np.concatenate(
            [ids for ids, _ in self._whole(data, offsets[~can_concat])]
        )
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0..len(data) that is true at a space before a word and just after an ASCII word."""
    word_start_table = bytes(byte not in _WHITESPACE_LEAD_BYTES for byte in range(256))
    letter_table = bytes(chr(byte) in string.ascii_letters for byte in range(256))
    split_mask = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - 1, _SLICE_BYTES):
        chunk = data[start : start + _SLICE_BYTES + 1]
        can_start_word, is_letter = (
            np.frombuffer(chunk.tobytes().translate(table), bool)
            for table in (word_start_table, letter_table)
        )
        chunk_mask = split_mask[start : start + len(chunk)]
        chunk_mask[:-1] |= (chunk[:-1] == 0x20) & can_start_word[1:]
        chunk_mask[1:] |= is_letter[:-1] & ~is_letter[1:] & (chunk[1:] < 0x80)
    return split_mask


def _splits_by_word(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
