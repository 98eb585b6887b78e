"""Storage for a tokenized corpus as binary files of compressed byte planes.

Token ids are split into fixed-size blocks. Each block is transposed into byte planes (all low bytes, then all second
bytes, and so on), and each plane is one zstandard frame; the high planes have low entropy and compress well. A file
is a concatenation of these frames. The Parquet table `index` next to the files has one row per file, with its token
offset in the corpus, its frame end offsets and its documents. Any range of ids can be decoded from its blocks alone.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from lotwise.llm.arrays import (
    to_binary_array,
    to_byte_planes,
    byte_width,
    from_byte_planes,
    lengths_to_offsets,
    rebatch_by_size,
    slice_by_size,
)
from lotwise.llm.documents import text_or_empty
from lotwise.llm.frames import range_partition, materialize, with_prefix_sums
from lotwise.llm.shared_files import read_file_buffer, new_file
from lotwise.llm.tokenizing import TextEncoder, Vocabulary
from lotwise.session import get_shuffle_partitions
from lotwise.storage.folders import exists, qualify_path

_DECODE_BATCH_IDS = 1 << 20
_FILE_SCHEMA = "task long, number long, file string, n_ids long, frame_ends array<long>, doc_ids array<long>, lengths array<long>"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = 1 << 16,
    file_text_bytes: int = 20 << 20,
) -> None:
    """Tokenize all texts, append `eos_id` to each, and write them to a new shared folder in ascending doc_id order.

    Each file holds whole documents totalling about `file_text_bytes` of text, and only its last block may be partial.

    Null or empty text encodes to just `eos_id`, and long texts span multiple blocks. Null doc_ids sort first, ties
    are broken by text hash, and duplicate rows are preserved. Empty input produces an empty index, and other columns
    are ignored.
    """
    folder = qualify_path(docs.sparkSession, folder)
    if exists(docs.sparkSession, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = Vocabulary.read(tokenizer_path)
    planes = byte_width(max(vocabulary.largest_id, eos_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        partition_id = TaskContext.get().partitionId()
        for file_number, batch in enumerate(
            rebatch_by_size(batches, "text", file_text_bytes)
        ):
            lengths = []
            with new_file(f"{folder}/ids", ".planes") as (file_name, stream):
                writer = _BytePlaneWriter(stream, planes, block_ids)
                for ids, token_counts in encoder.encode(batch["text"]):
                    writer.add(np.insert(ids, np.cumsum(token_counts), eos_id))
                    lengths += (token_counts + 1).tolist()
                frame_ends = writer.finish()
            yield pa.record_batch(
                {
                    "task": [partition_id],
                    "number": [file_number],
                    "file": [file_name],
                    "n_ids": [sum(lengths)],
                    "frame_ends": [frame_ends],
                    "doc_ids": pa.array(
                        [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [lengths],
                }
            )

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    partitioned_df = range_partition(
        texts_df.withColumn("tie", xxhash64("text")), ["doc_id", "tie"]
    )
    files_df = materialize(
        partitioned_df.sortWithinPartitions("doc_id", "tie").mapInArrow(
            write_partition, _FILE_SCHEMA
        )
    )
    index_df = with_prefix_sums(files_df, ["task", "number"], start=col("n_ids")).drop(
        "task", "number"
    )
    index_df.withColumns(
        {"planes": lit(planes), "block_ids": lit(block_ids)}
    ).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, `start` (corpus token offset), n_tokens and `ids` (little-endian uint32)."""
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            reader = TokenFileReader(folder, entry)
            offsets = lengths_to_offsets(entry["lengths"])
            for doc_slice in slice_by_size(np.diff(offsets), _DECODE_BATCH_IDS):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                ids = reader.ids(bounds[0], bounds[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(entry["doc_ids"][doc_slice], pa.int64()),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            ids.view(np.uint8), 4 * (bounds - bounds[0])
                        ).cast(pa.binary()),
                    }
                )

    index_df = spark.read.parquet(f"{folder}/index").repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return index_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileReader:
    """Random-access reader for one token file, given its index entry."""

    def __init__(self, folder: str, entry: dict):
        self.content = read_file_buffer(f"{folder}/ids", entry["file"])
        self.frame_bounds = [0, *entry["frame_ends"]]
        self.planes = entry["planes"]
        self.block_ids = entry["block_ids"]
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the file's token ids in [start, end), decoding only the blocks that overlap the range."""
        first_block, offset = divmod(start, self.block_ids)
        blocks = [
            self._block(block_index)
            for block_index in range(first_block, -(-end // self.block_ids))
        ]
        return np.concatenate(blocks)[offset : offset + end - start]

    def _block(self, block_index: int) -> np.ndarray:
        frames = pairwise(
            self.frame_bounds[
                block_index * self.planes : (block_index + 1) * self.planes + 1
            ]
        )
        planes = (
            np.frombuffer(
                self.decompressor.decompress(self.content[start:end]), np.uint8
            )
            for start, end in frames
        )
        return from_byte_planes(planes, np.uint32)


class _BytePlaneWriter:
    """Buffers token ids into fixed-size blocks and writes each block as compressed byte planes."""

    def __init__(self, stream: pa.NativeFile, planes: int, block_ids: int):
        self.stream = stream
        self.planes = planes
        self.block_ids = block_ids
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.waiting = np.empty(0, np.uint32)
        self.frame_ends = []

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate((self.waiting, ids))
        full_blocks, self.waiting = np.split(
            ids, [len(ids) - len(ids) % self.block_ids]
        )
        self._write(full_blocks.reshape(-1, self.block_ids))

    def finish(self) -> list[int]:
        if len(self.waiting):
            self._write([self.waiting])
        return self.frame_ends

    def _write(self, blocks: Iterable[np.ndarray]) -> None:
        for block in blocks:
            for plane in to_byte_planes(block, self.planes):
                self.stream.write(self.compressor.compress(plane))
                self.frame_ends.append(self.stream.tell())
