"""Read-only tables from 64-bit hashes to rows of counts, kept as sorted arrays in files that workers memory-map.

A table is sorted by hash and cut into equal ranges, its shards. In a shard, a hash's place in the range gives a bucket
of about a dozen entries, and only its low 32 bits are stored. A hash that was never entered is thus mistaken for
another less than once in 10^8 lookups. Most entries have the same few counts, so each holds only a short code for its
row: about six bytes in all.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import shiftright, shiftrightunsigned

from lotwise.llm.arrays import (
    approx_argsort,
    lengths_to_offsets,
    hash_rows,
    find_run_starts,
)
from lotwise.llm.shared_files import read_file_buffer, new_file

_LOW_32_BITS_MASK = 0xFFFFFFFF
_BUCKET_SIZE_BITS = 4


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard that holds each hash: the whole part of hash * shards / 2^64."""
    return (hashes >> 32) * shards + ((hashes & _LOW_32_BITS_MASK) * shards >> 32) >> 32


def hash_to_shard_column(hashes: Column, shards: int) -> Column:
    """The same as `shard_of`, for a column."""
    scaled = shiftrightunsigned(hashes, 32) * shards + shiftright(
        hashes.bitwiseAND(_LOW_32_BITS_MASK) * shards, 32
    )
    return shiftright(scaled, 32).cast("int")


def write_shard(
    folder: str, shards: int, hashes: np.ndarray, counts: np.ndarray
) -> str:
    """Store one shard's sorted, distinct hashes, each with its column of `counts`, and return the file's name."""
    bucket_bits = max(1, len(hashes).bit_length() - _BUCKET_SIZE_BITS)
    sizes = np.bincount(
        _hash_to_bucket(hashes, shards, bucket_bits), minlength=1 << bucket_bits
    )
    kinds = pa.array(hash_rows(counts)).dictionary_encode()
    codes = (kinds.indices.to_numpy() + 1).astype(
        np.min_scalar_type(len(kinds.dictionary))
    )
    # Code 0 stands for an absent hash, all of whose counts are 0.
    examples = np.zeros(len(kinds.dictionary) + 1, np.int64)
    examples[codes] = np.arange(len(codes))
    rows = counts[:, examples].T
    rows[0] = 0
    arrays = {
        "buckets": lengths_to_offsets(sizes).astype(np.uint32),
        "remainders": np.pad(hashes.astype(np.uint32), (0, sizes.max())),
        "codes": codes,
        "rows": rows.ravel().astype(np.min_scalar_type(rows.max())),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with new_file(folder, ".arrow") as (name, stream), pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return name


@dataclass
class ShardedHashTable:
    """The files of a table's shards. Each is mapped when a lookup first needs it; an empty shard has no file."""

    folder: str
    shards: int
    columns: int
    files: Mapping[int, str]
    _mapped: dict = field(default_factory=dict, init=False, repr=False)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of the distinct hashes, as one row per column of the table, and which of those each hash is."""
        order = approx_argsort(hashes)
        starts = find_run_starts(ordered := hashes[order])
        wanted = ordered[starts]
        which = np.empty(len(hashes), np.int32)
        steps = np.zeros(len(hashes), np.int32)
        steps[starts[1:]] = 1
        which[order] = steps.cumsum(dtype=np.int32)

        shard = hash_to_shard(wanted, self.shards)
        counts = np.zeros((self.columns, len(wanted)), np.int64)
        for start, end in pairwise([*find_run_starts(shard), len(wanted)]):
            if (number := int(shard[start])) in self.files:
                counts[:, start:end] = self._search(number, wanted[start:end]).T
        return counts, which

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Compare each hash with all entries of its bucket at once."""
        if shard not in self._mapped:
            batch = pa.ipc.open_file(
                read_file_buffer(self.folder, self.files[shard])
            ).get_batch(0)
            starts, remainders, codes, rows = (
                column.values.to_numpy() for column in batch.columns
            )
            stretches = sliding_window_view(remainders, len(remainders) - len(codes))
            self._mapped[shard] = (
                starts,
                remainders,
                stretches,
                codes,
                rows.reshape(-1, self.columns),
            )
        starts, remainders, stretches, codes, rows = self._mapped[shard]
        bucket = _hash_to_bucket(
            hashes, self.shards, (len(starts) - 1).bit_length() - 1
        )
        wanted = hashes.astype(np.uint32)
        place = starts[bucket].astype(np.int64)
        place += (stretches[place] == wanted[:, None]).argmax(axis=1)
        found = (remainders[place] == wanted) & (place < starts[bucket + 1])
        return rows.take(codes.take(place, mode="clip") * found, axis=0)


def _hash_to_bucket(hashes: np.ndarray, shards: int, bucket_bits: int) -> np.ndarray:
    return (hashes * shards >> 64 - bucket_bits).view(np.int64)
