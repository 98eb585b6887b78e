"""Partial n-gram counts, packed into one compressed block per shard for the shuffle.

Most n-grams occur only once, so one row per n-gram would be several times larger than the source text. Word ids are
frequency ranks and therefore mostly small; after sorting and splitting into byte planes, a trigram takes about four
bytes.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from lotwise.llm.arrays import (
    to_byte_planes,
    byte_width,
    view_as_bytes,
    approx_argsort,
    hash_rows,
    find_run_starts,
)
from lotwise.llm.hash_arrays import hash_to_shard

BLOCK_SCHEMA = "shard int, entries long, block binary"

_SORTED_HASH_BITS = 16


def pack_blocks_by_shard(
    ngrams: Sequence[np.ndarray], counts: Sequence[np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Sum the counts of identical n-grams and pack them into one block per shard.

    `ngrams` holds one array of word ids per position. If `counts` is empty, occurrences are counted instead.
    """
    hashes = hash_rows(ngrams)
    shard_ids = hash_to_shard(hashes, num_shards)
    # A single sort orders by shard, then by the leading ids (clamped to `id_bits`), and groups identical n-grams.
    sort_key = hashes
    id_bits = max(
        1,
        (64 - num_shards.bit_length() - len(hashes).bit_length() - _SORTED_HASH_BITS)
        // 2,
    )
    for ids in reversed(ngrams[:2]):
        sort_key = (
            sort_key >> id_bits
            | np.minimum(ids, (1 << id_bits) - 1).view(np.uint64) << 64 - id_bits
        )
    order = approx_argsort(
        sort_key >> num_shards.bit_length() | shard_ids << 64 - num_shards.bit_length()
    )
    first_indices, sums = _sum_runs(find_run_starts(hashes[order]), counts, order)

    columns = [*(ids[first_indices] for ids in ngrams), *sums]
    widths = [byte_width(column.max(initial=0)) for column in columns]
    planes = np.concatenate(
        [
            to_byte_planes(column, width)
            for column, width in zip(columns, widths, strict=True)
        ]
    )
    shard_bounds = np.append(
        find_run_starts(shard_ids[first_indices]), len(first_indices)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    header = bytes([len(widths), *widths])
    blocks = [
        header + _compress_planes(compressor, planes[:, start:end])
        for start, end in pairwise(shard_bounds)
    ]
    block_shard_ids = shard_ids[first_indices[shard_bounds[:-1]]].astype(np.int32)
    return pa.record_batch(
        {
            "shard": block_shard_ids,
            "entries": np.diff(shard_bounds),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def merge_blocks(
    blocks: pa.Table, ngram_length: int, num_count_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge blocks and return the hashes, word ids and summed counts of their distinct n-grams, sorted by hash."""
    entries = unpack_blocks(blocks, ngram_length + num_count_columns)
    hashes = hash_rows(entries[:ngram_length])
    approx_order = approx_argsort(hashes)
    exact_order = np.argsort(hashes := hashes[approx_order], kind="stable")
    run_starts = find_run_starts(hashes := hashes[exact_order])
    first_indices, sums = _sum_runs(
        run_starts, entries[ngram_length:], approx_order[exact_order]
    )
    return (
        hashes[run_starts],
        entries[:ngram_length].take(first_indices, axis=1),
        np.array(sums),
    )


def unpack_blocks(blocks: pa.Table, num_columns: int) -> np.ndarray:
    """Decode all entries as id columns followed by count columns, zero-filling any missing trailing columns."""
    decompressor = zstandard.ZstdDecompressor()
    planes_by_layout = defaultdict(list)
    for block in blocks["block"].to_pylist():
        widths, payload = block[1 : 1 + block[0]], block[1 + block[0] :]
        planes_by_layout[widths].append(
            np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                sum(widths), -1
            )
        )
    entries = np.zeros((num_columns, blocks["entries"].to_numpy().sum()), np.int64)
    start = 0
    for widths, parts in planes_by_layout.items():
        planes = np.hstack(parts)
        byte_positions = (
            (column, byte)
            for column, width in enumerate(widths)
            for byte in range(width)
        )
        for (column, byte), plane in zip(byte_positions, planes, strict=True):
            view_as_bytes(entries)[column, start : start + len(plane), byte] = plane
        start += planes.shape[1]
    return entries


def _sum_runs(
    run_starts: np.ndarray, counts: Sequence[np.ndarray], order: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the first index of each run in `order` and the per-run sums. Optimized for mostly single-entry runs."""
    first_indices = order[run_starts]
    run_lengths = np.diff(run_starts, append=len(order))
    if not len(counts):
        return first_indices, [run_lengths]
    multi_entry_runs = np.flatnonzero(run_lengths > 1)
    run_ids = np.repeat(multi_entry_runs, run_lengths[multi_entry_runs] - 1)
    duplicate_indices = np.delete(order, run_starts)
    sums = [column[first_indices].astype(np.int64, copy=False) for column in counts]
    for total, column in zip(sums, counts, strict=True):
        np.add.at(
            total, run_ids, column[duplicate_indices].astype(np.int64, copy=False)
        )
    return first_indices, sums


def _compress_planes(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    """Compress the byte planes into one zstd frame, flushing after each so that it gets its own entropy tables."""
    stream = compressor.compressobj(planes.size)
    parts = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*parts, stream.flush()])
