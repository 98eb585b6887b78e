"""Tests for the Kneser-Ney language model against a dictionary-based implementation of the textbook formulas."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotwise.llm.hash_arrays import ShardedHashTable, hash_to_shard, write_shard
from lotwise.llm.kneser_ney import LanguageModel, train_language_model
from lotwise.llm.queries import language_model_scores
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    table,
    words,
    write_tables,
)
from tests.support.comparison import assert_same_rows

START, END = " start", " end"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.seen = Counter(token for text in texts for token in [*words(text), END])
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.reserves = defaultdict(float)
        for length, counts in self.counts.items():
            self.discounts[length] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.reserves[ngram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def estimate(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        padded = [START] * (self.order - 1) + words(text) + [END]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.seen) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context_total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        if not context_total:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.reserves[ngram[:-1]] * lower_order_prob
        ) / context_total

    def scores(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.seen.total() + len(self.seen) + 1
        base_score = math.fsum(
            math.log10((self.seen[ngram[-1]] + 1) / smoothed_total) for ngram in ngrams
        )
        score = math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(ngram[-1] in self.seen for ngram in ngrams),
            base_score,
            score,
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_prose(n, 200, vocabulary=40) for n in range(9)], 3
    )
    for context in [(START, START), (START, "lo"), ("lo", "mi"), ("never", "seen")]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.seen, "unknown"]
        ) == pytest.approx(1)


def test_report_matches_reference_on_stored_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    rows = [*read_stored_rows(small_dir), *edge_case_rows()]
    held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in rows
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    report = language_model_scores(spark, write_tables(tmp_path, documents=table(rows)))
    assert_same_rows(
        report.select(
            "doc_id",
            "held_out",
            "train_tokens",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
        ),
        [
            (doc_id, held_out[doc_id], reference.seen.total(), *reference.scores(text))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("order", [1, 5])
def test_reloaded_sharded_model_matches_reference_for_other_orders(
    spark, tmp_path, order
):
    rows = [(n, generate_prose(n, 10 * n, vocabulary=30)) for n in range(30)]
    model_dir = str(tmp_path / "a model")
    train_language_model(
        make_documents_df(spark, rows[:25]), model_dir, order, shard_entries=400
    )
    scores = (
        LanguageModel.load(spark, model_dir)
        .score(make_documents_df(spark, rows))
        .drop("key", "perplexity")
    )
    reference = ReferenceKneserNey([text for _, text in rows[:25]], order)
    assert_same_rows(
        scores, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark, out):
    model = train_language_model(make_documents_df(spark, []), out)
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert_same_rows(
        model.score(make_documents_df(spark, [(1, "two words")])).drop("key"),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_sharded_hash_table_returns_stored_counts_and_zero_for_missing_keys(tmp_path):
    hashes = np.unique(
        np.random.default_rng(1).integers(1 << 64, size=40_000, dtype=np.uint64)
    )
    stored_hashes = hashes[::2]
    counts = np.array([np.arange(20_000) % 300, np.arange(20_000) << 30])
    table_uri = tmp_path.as_uri()
    shard_masks = {
        shard: hash_to_shard(stored_hashes, 3) == shard for shard in range(3)
    }
    shard_files = {
        shard: write_shard(table_uri, 3, stored_hashes[mask], counts[:, mask])
        for shard, mask in shard_masks.items()
    }
    hash_table = ShardedHashTable(table_uri, 3, 2, shard_files)
    values, inverse_indices = hash_table.lookup(np.tile(stored_hashes[::-1], 2))
    assert (
        np.array_equal(values[:, inverse_indices], np.tile(counts[:, ::-1], 2))
        and not hash_table.lookup(hashes[1::2])[0].any()
    )
