"""Compare the indexed secret scan with a brute-force regex scan. All credentials here are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.queries import secret_spans
from lotwise.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
)
from lotwise.llm.trigram_query import build_trigram_query
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_stored_rows,
    table,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_rows

GENERIC = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]

# Fake secrets: at the minimum length, just below it, overlapping, and after multi-byte characters.
TEXTS = [
    "😀é PassWord = 'abcd1234' and passwd:short",
    'API_KEY":"' + "0f" * 16,
    "token: secret : abcdefghij",
    "toKen=abcdefghij ſecret=abcdefghij",
    f"AKIA{'A' * 12} AKIA{'B' * 11} akia{'C' * 16}",
    f"{'a' * 31} {'b' * 32}",
    generate_prose(1, 30_000) + " apikey=12345678",
]

# One fake credential in each published format.
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_test_" + "X" * 24,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Bearer " + "X" * 20,
    "url_password": "://user:madeup@",
}


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(GENERIC)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_report_matches_reference_on_stored_and_edge_case_documents(
    spark, medium_dir, tmp_path
):
    rows = [*read_stored_rows(medium_dir), *edge_case_rows(), *enumerate(TEXTS, 8000)]
    report_df = secret_spans(spark, write_tables(tmp_path, documents=table(rows)))
    assert_same_rows(
        report_df.drop("spans"), [reference_secret_scan(*row) for row in rows]
    )
    assert (
        dict(collect_rows(report_df.select("doc_id", "spans")))[8001]
        == "assign:0:42,hex:10:42"
    )


def test_detects_each_published_credential_format(spark):
    secrets_df = find_secrets(
        make_documents_df(
            spark, [(n, f"é {text} ") for n, text in enumerate(SAMPLE_SECRETS.values())]
        )
    )
    expected_spans = [
        [{"kind": kind, "start": 2, "end": 2 + len(text)}]
        for kind, text in SAMPLE_SECRETS.items()
    ]
    assert_same_rows(secrets_df.drop("key"), enumerate(expected_spans))


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z]+", [{b"akia"}]),
        ("api_?key *=", [{b"apikey", b"api_key"}]),
        (r"gh[op]_\w+end", [{b"gho_", b"ghp_"}, {b"end"}]),
        ("(one.*ab|three)+", [{b"one", b"three"}]),
        ("long|no", []),
        ("(word)*", []),
        ("[0-9a-f]{32}", []),
    ],
)
def test_trigram_query_extracts_required_literals(pattern, query):
    assert build_trigram_query(pattern) == query


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind
        for rule in (*GENERIC_RULES, *FORMAT_RULES)
        if not build_trigram_query(rule.pattern)
    ] == ["hex"]


def _combine_strategies(parts):
    templates = st.sampled_from(
        [
            "{}{}",
            "(?:{}|{})",
            "({})?{}",
            "(?:{})+{}",
            "(?i:{}){}",
            "(?!{}){}",
            "{}(?:{}){{2}}",
        ]
    )
    return st.builds(str.format, templates, parts, parts)


@settings(deadline=None, max_examples=300)
@given(
    st.recursive(
        st.sampled_from(["a", "ab", "aBa", "é", "[ab]", "[^a]", ".", r"\b"]),
        _combine_strategies,
        max_leaves=5,
    ),
    st.lists(st.sampled_from(["a", "ab", "aBa", "é", "A", " "]), max_size=8).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    if re.search(pattern, text, re.ASCII):
        assert all(
            any(literal in text.encode().lower() for literal in clause)
            for clause in build_trigram_query(pattern)
        )


def test_handles_empty_input_and_texts_shorter_than_a_trigram(spark):
    assert find_secrets(make_documents_df(spark, [])).count() == 0
    secrets_df = find_secrets(
        make_documents_df(spark, [(1, "ab"), (2, None)]),
        [SecretRule("pair", "ab"), SecretRule("triple", "abc")],
    )
    assert_same_rows(
        secrets_df.drop("key"), [(1, [{"kind": "pair", "start": 0, "end": 2}]), (2, [])]
    )
