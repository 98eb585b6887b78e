"""NumPy and Arrow helpers for the work inside a task. Ragged data is a flat array with offsets, as in Arrow."""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_ROW_OVERHEAD_BYTES = 32
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The words of several texts: a 64-bit hash and a length in bytes for each, and where each text's begin."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def chained(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """The hashes of sequences, each extended by one more 64-bit value."""
    hashes = hashes + values.view(np.uint64)
    hashes *= _MIX_FIRST
    hashes ^= hashes >> 32
    return hashes


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A hash of each row of several 64-bit columns."""
    return reduce(chained, columns, GOLDEN)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and last their total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns differs from the row before, the first row included."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(fresh)


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """`argsort` by all but the lowest bits of 64-bit keys. The places ride in those, as sorting values is faster."""
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~places
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= places
    return packed.view(np.int64)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `raw_bytes`, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every place, the eight bytes from there as one little-endian integer, with zeros past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def view_as_bytes(values: np.ndarray) -> np.ndarray:
    """A view of integers with one more axis, which holds the bytes of each, lowest first."""
    return values[..., None].view(np.uint8)


def to_byte_planes(values: np.ndarray, width: int) -> np.ndarray:
    """Transpose non-negative integers into `width` rows: all their lowest bytes, all their second bytes, and so on."""
    return np.ascontiguousarray(view_as_bytes(values)[:, :width].T)


def from_byte_planes(planes: Iterable[np.ndarray], dtype: type) -> np.ndarray:
    """The reverse of `byte_planes`."""
    return sum(plane.astype(dtype) << 8 * number for number, plane in enumerate(planes))


def byte_width(largest: int) -> int:
    """How many bytes a number needs."""
    return max(1, (int(largest).bit_length() + 7) // 8)


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts at ASCII white space and hash the words, with A to Z lower-cased."""
    data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continued = np.zeros(len(data) + 1, bool)
    continued[1:-1] = in_word[:-1] & in_word[1:]
    continued[offsets] = False
    starts = np.flatnonzero(in_word & ~continued[:-1])
    lengths = np.flatnonzero(in_word & ~continued[1:]) + 1 - starts

    digits = sliding_uint64(data)
    hashes = mix64(
        mix64(digits[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64)
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ (digits[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + lengths[word]]
        )
    return HashedWords(hashes, lengths, np.searchsorted(starts, offsets))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into slices of about `limit` in size. An item is never cut."""
    starts = find_run_starts(
        lengths_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // limit
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `limit` bytes of `column`, which bounds a task's working memory."""
    held, room = [], limit
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + room)), batch.num_rows
            )
            held.append(batch[start:end])
            room -= offsets[end] - offsets[start]
            start = end
            if room <= 0:
                yield _flush_batches(held)
                room = limit
    if held:
        yield _flush_batches(held)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group: str, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Like `sized_batches` for rows sorted by an integer `group`, but never dividing the rows of one group."""
    for batch in _align_batches_to_groups(batches, group):
        bounds = np.append(find_run_starts(batch[group].to_numpy()), batch.num_rows)
        sizes = np.add.reduceat(
            pc.binary_length(batch[column]).to_numpy(), bounds[:-1], dtype=np.int64
        )
        yield from (
            batch[bounds[part.start] : bounds[part.stop]]
            for part in slice_by_size(sizes, limit)
        )


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], group: str
) -> Iterator[pa.RecordBatch]:
    held = []
    for batch in batches:
        last_group = int(find_run_starts(batch[group].to_numpy())[-1])
        if last_group:
            held.append(batch[:last_group])
            yield _flush_batches(held)
        held.append(batch[last_group:])
    if held:
        yield _flush_batches(held)


def _flush_batches(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = held[0] if len(held) == 1 else pa.concat_batches(held)
    held.clear()
    return batch
