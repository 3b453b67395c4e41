"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tillcast.llm.suffix_dedup import find_duplicate_suffixes, remove_duplicate_spans


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    ngrams_per_doc = [
        [text[i : i + window] for i in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), text, ngrams in zip(rows, texts, ngrams_per_doc):
        duplicate_mask = bytearray(len(text))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append((doc_id, len(text), spans, deduplicated))
    return expected


@settings(deadline=None)
@given(st.text("ab", min_size=30, max_size=150), st.integers(8, 21))
def test_suffix_sort_returns_exactly_the_duplicate_windows(text, depth):
    ngrams = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    content = np.frombuffer(text.encode(), np.uint8)
    suffixes = np.arange(len(ngrams))
    duplicate_offsets = find_duplicate_suffixes(
        content, suffixes, np.zeros_like(suffixes), depth
    )
    assert sorted(duplicate_offsets) == [
        i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]


def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 60_000)
    texts = [
        f"A{passage[:199]}B",
        f"C{passage[:199]}D",
        f"E{passage[300:500]}F",
        passage[300:500],
        f"{passage[600:850]}|{generate_text(1, 50)}|{passage[600:850]}",
        generate_text("ends", 50) + passage[900:1000],
        passage[1000:1100] + generate_text("begins", 50),
        f"#{passage[900:1100]}#",
        "é" + generate_text("cut", 60, "cc") + "é",
        "©" + generate_text("cut", 60, "cc") + "è",
        "x" * 200,
        "y" * 201,
        long_text[16_300:16_600],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        remove_duplicate_spans(make_documents_df(spark, rows)),
        brute_force_dedup(rows, 200),
    )


@pytest.mark.parametrize("window", [8, 200])
def test_splitting_skewed_buckets_matches_brute_force(spark, window):
    rng = random.Random(0)
    line = generate_text("line", 25)
    passage = generate_text("hot", 60)
    make_padding = lambda: "".join(rng.choices("01", k=90))
    texts = [
        make_padding() + rng.choice([line, passage]) + make_padding()
        for _ in range(120)
    ]
    rows = list(enumerate(texts + [generate_text("copy", 70)] * 60))
    result_df = remove_duplicate_spans(
        make_documents_df(spark, rows), window, bucket_runs=12
    )
    assert_same_rows(result_df, brute_force_dedup(rows, window))
