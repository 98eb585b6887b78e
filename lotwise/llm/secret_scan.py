"""Secret scanning using a trigram inverted index.

Each rule's regex is converted to a Boolean query over trigrams. The index is partitioned by document, as in a search
engine: a task builds the posting lists for a batch of texts, evaluates each query by intersection and union, and
runs the regex only on the candidate texts. Neither texts nor posting lists are shuffled. A rule with no required
trigrams runs on every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotwise.llm.arrays import to_bytes_and_offsets, rebatch_by_size
from lotwise.llm.documents import KEY_TYPE, document_key, text_or_empty
from lotwise.llm.trigram_query import Query, build_trigram_query, extract_trigrams

_BLOCK_BYTES = 4 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Matches whose capture `group` has fewer than `shortest` characters are skipped."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0


# Generic patterns for secret-like strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in published formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]{2,12} )?PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{30,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,128}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = (*GENERIC_RULES, *FORMAT_RULES)
) -> DataFrame:
    """Scan for secrets and return one row per input row: key, doc_id and `spans`, an array of (kind, start, end).

    A span covers the full match, with offsets in code points and an exclusive end. Each rule's matches are leftmost
    and non-overlapping, but matches of different rules may overlap. Spans are sorted by start, then by rule order.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows with a null id are
    scanned normally. Empty input produces no rows, and extra columns are ignored.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    literals = {literal for query in queries for clause in query for literal in clause}
    query_trigrams = sorted(
        {trigram for literal in literals for trigram in extract_trigrams(literal)}
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_query_trigram = np.zeros(1 << 24, bool)
        is_query_trigram[query_trigrams] = True
        for batch in rebatch_by_size(batches, "text", _BLOCK_BYTES):
            index, texts = (
                _TrigramIndex(batch["text"], is_query_trigram),
                batch["text"].to_pylist(),
            )
            spans = [[] for _ in texts]
            for rule, query in zip(rules, queries, strict=True):
                for row in index.candidates(query):
                    spans[row] += _find_rule_matches(rule, texts[row])
            sorted_spans = [
                sorted(row_spans, key=lambda span: span[1]) for row_spans in spans
            ]
            yield pa.record_batch(
                {"key": batch["key"], "spans": pa.array(sorted_spans, _SPANS_TYPE)}
            )

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    scan_results = texts.mapInArrow(
        scan_batches,
        f"key {KEY_TYPE}, spans array<struct<kind: string, start: long, end: long>>",
    )
    return scan_results.select("key", "key.doc_id", "spans")


def _find_rule_matches(rule: SecretRule, text: str) -> list[tuple[str, int, int]]:
    matches = re.finditer(rule.pattern, text, re.ASCII)
    return [
        (rule.kind, *match.span())
        for match in matches
        if len(match[rule.group] or "") >= rule.shortest
    ]


class _TrigramIndex:
    """An inverted index from each queried trigram to the sorted indices of the batch rows that contain it."""

    def __init__(self, texts: pa.Array, is_query_trigram: np.ndarray):
        data, offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
        data_u32 = data.astype(np.uint32)
        trigrams = data_u32[:-2] | data_u32[1:-1] << 8 | data_u32[2:] << 16
        positions = np.flatnonzero(is_query_trigram[trigrams])
        rows = np.searchsorted(offsets, positions, "right") - 1
        within_row = positions + 3 <= offsets[rows + 1]
        self.entries = np.unique(
            (trigrams[positions].astype(np.int64) << 32 | rows)[within_row]
        )
        self.all_rows = np.arange(len(texts))

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of the rows that satisfy the trigram query."""
        rows_per_clause = (
            reduce(np.union1d, map(self._may_contain, clause)) for clause in query
        )
        return reduce(np.intersect1d, rows_per_clause, self.all_rows)

    def _may_contain(self, literal: bytes) -> np.ndarray:
        return reduce(np.intersect1d, map(self._postings, extract_trigrams(literal)))

    def _postings(self, trigram: int) -> np.ndarray:
        start, end = np.searchsorted(self.entries, [trigram << 32, (trigram + 1) << 32])
        return self.entries[start:end] & 0xFFFFFFFF
