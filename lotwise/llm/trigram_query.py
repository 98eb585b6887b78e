"""Derive the trigrams that a text must contain to match a regular expression.

A query is a conjunction (AND) of clauses. Each clause is a set of strings, at least one of which must occur in the
text (OR), and a string can only occur if all of its trigrams do. An empty query matches every text. Strings are UTF-8
with ASCII letters lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

Query = list[frozenset[bytes]]

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_EMPTY_STRING_SET = frozenset([b""])


class _PatternInfo(NamedTuple):
    """Analysis result for a subpattern: the exact set of strings it can match if known, otherwise a query."""

    strings: frozenset[bytes] | None
    query: Query

    def as_query(self) -> Query:
        if self.strings is None:
            return self.query
        return (
            [self.strings] if all(len(string) >= 3 for string in self.strings) else []
        )


_MATCH_ANY = _PatternInfo(None, [])


def build_trigram_query(pattern: str) -> Query:
    """Build a prefilter query that accepts every text containing a match for `pattern` compiled with `re.ASCII`."""
    return _analyze_sequence(_parser.parse(pattern, re.ASCII)).as_query()


def extract_trigrams(string: bytes) -> list[int]:
    """Return the trigrams of a string as little-endian integers."""
    return [
        int.from_bytes(string[start : start + 3], "little")
        for start in range(len(string) - 2)
    ]


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Expand consecutive nodes into exact strings, up to `_MAX_EXACT_STRINGS`, and turn each such run into a clause."""
    strings, query, is_exact = _EMPTY_STRING_SET, [], True
    for info in (_part(*node) for node in nodes):
        if (
            info.strings is not None
            and len(strings) * len(info.strings) <= _MAX_EXACT_STRINGS
        ):
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in info.strings
            )
        else:
            query += _PatternInfo(strings, []).as_query() + info.query
            strings, is_exact = info.strings or _EMPTY_STRING_SET, False
    trailing_info = _PatternInfo(strings, [])
    return (
        trailing_info
        if is_exact
        else _PatternInfo(None, query + trailing_info.as_query())
    )


def _part(opcode: int, value) -> _PatternInfo:
    if opcode is syntax.LITERAL:
        return _analyze_char_class([(opcode, value)])
    if opcode is syntax.IN:
        return _analyze_char_class(value)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return _PatternInfo(_EMPTY_STRING_SET, [])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        _, flags, _, subpattern = value
        return _MATCH_ANY if flags & re.UNICODE else _analyze_sequence(subpattern)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, subpattern = value
        if (min_count, max_count) == (0, 1):
            return _analyze_alternation(
                [_PatternInfo(_EMPTY_STRING_SET, []), _analyze_sequence(subpattern)]
            )
        return (
            _PatternInfo(None, _analyze_sequence(subpattern).as_query())
            if min_count
            else _MATCH_ANY
        )
    return _MATCH_ANY


def _analyze_char_class(members: list[tuple]) -> _PatternInfo:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return _MATCH_ANY
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if sum(last - first + 1 for first, last in ranges) > _MAX_CHAR_CLASS_SIZE:
        return _MATCH_ANY
    return _PatternInfo(
        frozenset(
            chr(code).encode().lower()
            for first, last in ranges
            for code in range(first, last + 1)
        ),
        [],
    )


def _analyze_alternation(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(branch.strings is not None for branch in branches):
        return _PatternInfo(
            frozenset().union(*(branch.strings for branch in branches)), []
        )
    queries = [branch.as_query() for branch in branches]
    if not all(queries):
        return _MATCH_ANY
    most_selective_clauses = (
        max(query, key=lambda clause: min(map(len, clause))) for query in queries
    )
    return _PatternInfo(None, [frozenset().union(*most_selective_clauses)])
