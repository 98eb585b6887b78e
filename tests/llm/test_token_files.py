"""Compare token files with tokenizing each text individually. Set TOKENIZER_DIR to the tokenizer directory."""

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotwise.llm.queries import TOKENIZER_FILE, token_file_contents
from lotwise.llm.token_files import TokenFileReader, read_token_files, write_token_files
from lotwise.llm.tokenizing import TextEncoder, Vocabulary
from tests.llm.corpus import make_documents_df, edge_case_rows, read_stored_rows
from tests.support.comparison import assert_same_rows


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, name=TOKENIZER_FILE):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    vocabulary = Vocabulary.read(tokenizer_path(TOKENIZER_FILE))
    assert vocabulary.token_bytes is not None
    return TextEncoder(vocabulary)


TEXT_FRAGMENTS = [
    *" \n\t\xa0\x85\u3000'é1.😀re",
    " ",
    "\n\n",
    "the",
    "'s",
    "'r",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, texts):
    ids, counts = map(
        np.concatenate, zip(*encoder.encode(pa.array(texts)), strict=True)
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [reference_token_ids(text) for text in texts]


def test_report_matches_reference_on_stored_documents(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_rows(small_dir)):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(token_file_contents(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILE, 2), ("word_bpe_49k.json", 100_000)]
)
def test_edge_case_documents_round_trip_across_files_and_blocks(
    spark, configure, out, name, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_documents_df(spark, edge_case_rows()),
        out,
        tokenizer_path(name),
        end_id,
        block_ids=100,
        file_text_bytes=600,
    )
    rows = read_token_files(spark, out).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    expected = [
        (doc_id, [*reference_token_ids(text, name), end_id])
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    token_stream = [token for _, ids in actual for token in ids]
    index_entry = max(
        spark.read.parquet(f"{out}/index").collect(), key=lambda row: row.n_ids
    )
    assert (
        TokenFileReader(f"file:{out}", index_entry.asDict()).ids(250, 777).tolist()
        == token_stream[index_entry.start :][250:777]
    )


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(spark, out):
    write_token_files(
        make_documents_df(spark, []), out, tokenizer_path(TOKENIZER_FILE), 2
    )
    assert read_token_files(spark, out).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), out, tokenizer_path(TOKENIZER_FILE), 2
        )
