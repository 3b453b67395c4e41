"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tillcast.llm import bpe
from tillcast.llm.queries import default_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="module")
def expected(tokenizer):
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return reference_encoding.encode_ordinary


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("ab' \n\x1c\x85s1é"), min_size=1))
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, expected, texts):
    ids = tokenizer.encode(texts)
    assert ids.to_pylist() == list(map(expected, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_splitting_matches_tiktoken_for_unicode_planes_with_letters(
    tokenizer, expected
):
    code_points = [cp for cp in range(0x40000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch) for batch in batched(code_points, 64)
    ]
    actual = tokenizer.encode(texts).to_pylist()
    assert [
        hex(ord(text[0])) for text, ids in zip(texts, actual) if ids != expected(text)
    ] == []


def test_encoding_matches_tiktoken_at_bucket_width_boundaries(tokenizer, expected):
    word = generate_text(1, 900).replace(" ", "")
    sizes = [2**power + offset for power in range(1, 12) for offset in (-1, 0, 1)]
    texts = [
        text[:size]
        for size in sizes
        for text in (word, "a" * size, "=-" * size, " " * size)
    ]
    assert tokenizer.encode(texts).to_pylist() == list(map(expected, texts))


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    assert bpe.Tokenizer(ranks).encode(["aaa", "xyz", "xyzx"]).to_pylist() == [
        [256, 97],
        [257],
        [120, 121, 122, 120],
    ]


def test_null_and_unknown_ids_decode_to_null(tokenizer):
    ids = pa.array([[64], None, [64, None], [-1], [10**6], []], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == [b"a", None, None, None, None, b""]


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    rows = [(1, "It's <|endoftext|>  here\r\n"), *make_edge_case_rows()]
    docs = make_documents_df(spark, rows)
    expected_rows = [
        (doc_id, expected(text or ""), (text or "").encode(), True)
        for doc_id, text in rows
    ]
    assert_same_rows(bpe.encode_and_decode(docs, tokenizer), expected_rows)
    assert_same_rows(
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
        [row[::2] for row in expected_rows],
    )
