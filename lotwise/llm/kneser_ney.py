"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on a full corpus.

Spark first counts and ranks the words. The highest-order n-grams are counted from the texts, and each lower order is
derived from the distinct n-grams of the order above: suffixes give the continuation counts, and prefixes give the
per-context statistics. Every shuffle is keyed on the hash of the full n-gram, after map-side aggregation, so frequent
words do not cause skew. No n-grams are pruned. Each order is stored as sorted hash arrays that the scoring tasks
memory-map, so scoring needs no shuffle.

Texts are split on ASCII whitespace and ASCII-lowercased. Each is padded with start tokens and has one end token.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit

from lotwise.llm.arrays import GOLDEN, chained, rebatch_by_size, hash_words
from lotwise.llm.documents import KEY_TYPE, document_key, text_or_empty
from lotwise.llm.frames import materialize, with_global_index
from lotwise.llm.hash_arrays import ShardedHashTable, hash_to_shard_column, write_shard
from lotwise.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    pack_blocks_by_shard,
    merge_blocks,
    unpack_blocks,
)
from lotwise.session import get_shuffle_partitions
from lotwise.storage.folders import qualify_path

_BATCH_BYTES = 4 << 20
_MIN_SHARD_ENTRIES = 20_000
_END_HASH = 0
# Id 0 is reserved for unknown words. Vocabulary ids begin after the start token's id.
_START_ID = 1
# An entry holds the n-gram's count, then its context statistics: the total count of its successors and the number of
# successors with a count of 1, 2 and 3+.
_ENTRY_COLUMNS = 5
# Discounts for counts of 1, 2 and 3+, used when the counts of counts do not give valid estimates.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramLevel:
    """Metadata for one n-gram order: its shard files, total count, and number of n-grams with each count from 1 to 5+."""

    shards: int
    files: Sequence[tuple[int, str]]
    total: int
    counts_of_counts: Sequence[int]

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+."""
        count_freqs = self.counts_of_counts
        if all(count_freqs[:4]):
            scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            estimates = [
                count
                - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array([0.0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's file locations and summary statistics. `levels` is ordered from unigrams upward."""

    folder: str
    tokens: int
    distinct_tokens: int
    vocabulary_shards: int
    vocabulary_files: Sequence[tuple[int, str]]
    levels: Sequence[NgramLevel]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `train_language_model` saved to `folder`."""
        manifest = json.loads(spark.read.text(f"{folder}/manifest").first()[0])
        levels = [NgramLevel(**level) for level in manifest["levels"]]
        return cls(
            **{**manifest, "folder": qualify_path(spark, folder), "levels": levels}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row, returning key, doc_id, n_tokens, n_known, base_score, score and perplexity.

        `score` is the text's log10 probability under this model, and `base_score` is its log10 probability under an
        add-one smoothed unigram model. All out-of-vocabulary words share one additional vocabulary entry.

        A null or empty text is scored as just the end token, and long texts are not truncated. Duplicate rows and rows
        with a null id are scored normally. An empty input produces no rows, and other columns are ignored.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = _open_vocabulary_table(
                self.folder, self.vocabulary_shards, self.vocabulary_files
            )
            tables = [
                ShardedHashTable(
                    f"{self.folder}/{n}-grams",
                    level.shards,
                    _num_count_columns(n, len(self.levels)),
                    dict(level.files),
                )
                for n, level in enumerate(self.levels, 1)
            ]
            for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        **self._scores(batch["text"], vocabulary, tables),
                    }
                )

        texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
        schema = f"key {KEY_TYPE}, n_tokens long, n_known long, base_score double, score double"
        perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
        scores = texts.mapInArrow(score_batches, schema)
        return scores.select(
            "key",
            "key.doc_id",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
            perplexity,
        )

    def _scores(
        self,
        texts: pa.Array,
        vocabulary: ShardedHashTable,
        tables: Sequence[ShardedHashTable],
    ) -> dict[str, np.ndarray]:
        tokens, offsets = _tokenize(texts)
        word_ids, word_counts, word_indices = _lookup_distinct_words(tokens, vocabulary)
        padded_indices, positions = _pad_with_start_tokens(
            word_indices, offsets, len(tables)
        )

        count_freqs = self.levels[0].counts_of_counts
        context_stats = np.array(
            [
                [self.levels[0].total],
                [count_freqs[0]],
                [count_freqs[1]],
                [sum(count_freqs[2:])],
            ]
        )
        context_indices = 0
        probability = np.full(len(tokens), 1 / (self.distinct_tokens + 1))
        for level, (entries, entry_indices) in zip(
            self.levels,
            _lookup_ngram_entries(word_ids, padded_indices, tables),
            strict=True,
        ):
            discounts = level.discounts()
            discounted_counts = (entries[0] - discounts.take(entries[0], mode="clip"))[
                entry_indices[positions]
            ]
            context_total = context_stats[0][context_indices]
            backoff_mass = (discounts[1:] @ context_stats[1:])[context_indices]
            np.divide(
                discounted_counts + backoff_mass * probability,
                context_total,
                out=probability,
                where=context_total > 0,
            )
            context_stats = entries[1:]
            context_indices = entry_indices[positions - 1]

        base_log_probs = np.log10(
            (word_counts + 1) / (self.tokens + self.distinct_tokens + 1)
        )
        per_token = {
            "n_known": np.minimum(word_counts, 1)[word_indices],
            "base_score": base_log_probs[word_indices],
            "score": np.log10(probability),
        }
        sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in per_token.items()
        }
        return {"n_tokens": np.diff(offsets), **sums}


def train_language_model(
    docs: DataFrame, folder: str, order: int = 3, shard_entries: int = 750_000
) -> LanguageModel:
    """Count all n-grams of up to `order` words and save the model to a new folder on shared storage.

    Each task merges about `shard_entries` partial counts at a time, using roughly 200 bytes of memory per entry.
    Larger shards produce fewer files and larger shuffle blocks.

    A null or empty text contributes only an end token, long texts are not truncated, and duplicate rows are each
    counted. An empty input produces a model in which every token is unknown and has probability 1. Only `text` is read.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    texts = docs.select(text_or_empty().alias("text"))

    def choose_num_shards(num_entries: int) -> int:
        return max(
            math.ceil(num_entries / shard_entries),
            min(num_entries // _MIN_SHARD_ENTRIES, get_shuffle_partitions(spark)),
            1,
        )

    word_counts = materialize(_count_words(texts))
    total_tokens = word_counts.agg(F.sum("count")).first()[0] or 0
    ranked_words, distinct_tokens = with_global_index(
        word_counts, [desc("count"), "hash"], "rank"
    )
    vocabulary_shards = choose_num_shards(distinct_tokens)
    vocabulary_files = _write_vocabulary(
        ranked_words, f"{folder}/vocabulary", vocabulary_shards
    )

    levels = []
    num_shards = choose_num_shards(total_tokens)
    blocks = _count_highest_order_ngrams(
        texts,
        _open_vocabulary_table(folder, vocabulary_shards, vocabulary_files),
        order,
        num_shards,
    )
    for n in range(order, 0, -1):
        level_shards = materialize(
            _write_level(
                blocks,
                f"{folder}/{n}-grams",
                num_shards,
                n,
                _num_count_columns(n, order),
            )
        )
        shard_stats = level_shards.select(
            "shard", "file", "total", "counts_of_counts"
        ).collect()
        count_freqs = [
            sum(row.counts_of_counts[i] for row in shard_stats) for i in range(5)
        ]
        levels.insert(
            0,
            NgramLevel(
                num_shards,
                [row[:2] for row in shard_stats],
                sum(row.total for row in shard_stats),
                count_freqs,
            ),
        )
        num_shards = choose_num_shards(2 * sum(count_freqs))
        blocks = _count_lower_order_ngrams(level_shards, n, num_shards)

    model = LanguageModel(
        folder,
        total_tokens,
        distinct_tokens,
        vocabulary_shards,
        vocabulary_files,
        levels,
    )
    manifest = json.dumps({**vars(model), "levels": [vars(level) for level in levels]})
    spark.range(1, numPartitions=1).select(lit(manifest)).write.text(
        f"{folder}/manifest"
    )
    return model


def _num_count_columns(n: int, order: int) -> int:
    return 1 if n == order else _ENTRY_COLUMNS


def _open_vocabulary_table(
    folder: str, num_shards: int, files: Sequence[tuple[int, str]]
) -> ShardedHashTable:
    """Open the table that maps a word's hash to its id and count."""
    return ShardedHashTable(f"{folder}/vocabulary", num_shards, 2, dict(files))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    return np.insert(
        words.hashes, words.offsets[1:], _END_HASH
    ), words.offsets + np.arange(len(words.offsets))


def _lookup_distinct_words(
    tokens: np.ndarray, vocabulary: ShardedHashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids and counts of the start token and the batch's distinct words, and each token's index into them."""
    encoded = pa.array(tokens).dictionary_encode()
    (word_ids, word_counts), inverse = vocabulary.lookup(encoded.dictionary.to_numpy())
    return (
        np.append(_START_ID, word_ids[inverse]),
        np.append(0, word_counts[inverse]),
        encoded.indices.to_numpy().astype(np.int64) + 1,
    )


def _pad_with_start_tokens(
    word_indices: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text. Return the padded array and the original tokens' positions in it."""
    positions = np.arange(len(word_indices)) + np.repeat(
        np.arange(1, len(offsets)) * (order - 1), np.diff(offsets)
    )
    padded = np.zeros(positions[-1] + 1, np.int64)
    padded[positions] = word_indices
    return padded, positions


def _lookup_ngram_entries(
    word_ids: np.ndarray, word_indices: np.ndarray, tables: Sequence[ShardedHashTable]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram entries and the index of the entry that ends at each position."""
    hashes = chained(GOLDEN, word_ids)
    entries, entry_indices = tables[0].lookup(hashes)
    yield entries, entry_indices[word_indices]
    hashes = hashes[word_indices]
    word_ids = word_ids[word_indices]
    for table in tables[1:]:
        hashes = chained(np.roll(hashes, 1), word_ids)
        yield table.lookup(hashes)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            hashes, counts = np.unique(_tokenize(batch["text"])[0], return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})

    return (
        texts.mapInArrow(count_batches, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )


def _write_vocabulary(
    ranked_words: DataFrame, folder: str, num_shards: int
) -> list[tuple[int, str]]:
    def write_vocabulary_shard(words: pa.Table) -> pa.Table:
        hashes = words["hash"].to_numpy().view(np.uint64)
        sort_order = np.argsort(hashes)
        values = np.array(
            [words["rank"].to_numpy() + _START_ID + 1, words["count"].to_numpy()]
        )
        file_name = write_shard(
            folder, num_shards, hashes[sort_order], values[:, sort_order]
        )
        return pa.table({"shard": words["shard"][:1], "file": [file_name]})

    words_by_shard = ranked_words.withColumn(
        "shard", hash_to_shard_column(col("hash"), num_shards)
    ).groupBy("shard")
    return [
        tuple(row)
        for row in words_by_shard.applyInArrow(
            write_vocabulary_shard, "shard int, file string"
        ).collect()
    ]


def _count_highest_order_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, order: int, num_shards: int
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            tokens, offsets = _tokenize(batch["text"])
            word_ids, _, word_indices = _lookup_distinct_words(tokens, vocabulary)
            padded_indices, positions = _pad_with_start_tokens(
                word_indices, offsets, order
            )
            padded_ids = word_ids[padded_indices]
            yield pack_blocks_by_shard(
                [padded_ids[positions - lag] for lag in reversed(range(order))],
                [],
                num_shards,
            )

    return texts.mapInArrow(count_batches, BLOCK_SCHEMA)


def _write_level(
    blocks: DataFrame, folder: str, num_shards: int, n: int, num_columns: int
) -> DataFrame:
    """Merge and write each shard. Each output row holds the shard's n-grams as a block, for counting the next order down."""

    def merge_and_write_shard(shard_blocks: pa.Table) -> pa.Table:
        hashes, ngrams, counts = merge_blocks(shard_blocks, n, num_columns)
        nonzero_indices = np.flatnonzero(counts[0])
        packed = pack_blocks_by_shard(
            ngrams.take(nonzero_indices, axis=1), [counts[0, nonzero_indices]], 1
        ).to_struct_array()
        return pa.table(
            {
                "shard": shard_blocks["shard"][:1],
                "file": [write_shard(folder, num_shards, hashes, counts)],
                "total": [counts[0].sum()],
                "counts_of_counts": [
                    np.bincount(np.minimum(counts[0], 5), minlength=6)[1:]
                ],
                "blocks": pa.ListArray.from_arrays([0, len(packed)], packed),
            }
        )

    schema = f"shard int, file string, total long, counts_of_counts array<long>, blocks array<struct<{BLOCK_SCHEMA}>>"
    return blocks.groupBy("shard").applyInArrow(merge_and_write_shard, schema)


def _count_lower_order_ngrams(
    level_shards: DataFrame, n: int, num_shards: int
) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            pa.table(batch[row : row + 1])
            for batch in batches
            for row in range(batch.num_rows)
        ):
            *ngrams, counts = unpack_blocks(block, n + 1)
            yield pack_blocks_by_shard(ngrams[1:], [], num_shards)
            yield pack_blocks_by_shard(
                ngrams[:-1],
                [counts == 0, counts, counts == 1, counts == 2, counts > 2],
                num_shards,
            )

    return level_shards.select(inline("blocks")).mapInArrow(count_batches, BLOCK_SCHEMA)
