"""Tests for language identification on synthetic languages and a held-out third of a corpus."""

import numpy as np
import pytest

from tests.llm.texts import make_documents_df, make_edge_case_rows, generate_text
from tillcast.llm import queries, words
from tillcast.llm.language import count_ngrams, fit_languages, identify_languages


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where language `two` uses two scripts, one of which is rare."""
    styles = [("one", "aa")] * 150 + [("two", "bb")] * 60 + [("two", "cc")] * 15
    rows = [
        (n, generate_text(n, 3 + n % 90, style), lang)
        for n, (lang, style) in enumerate(styles)
    ]
    invalid_rows = [
        (900, None, "three"),
        (901, "123", "three"),
        (902, "qqq jjj xxx www", None),
    ]
    return fit_languages(make_documents_df(spark, rows + invalid_rows), max_rows=60)


def test_languages_can_have_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, model):
    styles = [("one", "aa"), ("two", "bb"), ("two", "cc")]
    samples = [
        (lang, generate_text("new", size, style))
        for size in (3, 40, 4000)
        for lang, style in styles
    ]
    samples.append(
        (
            "one",
            generate_text("head", 10, "bb") + " " + generate_text("tail", 3000).upper(),
        )
    )
    rows = [
        *enumerate(text for _, text in samples),
        (100, "ξένη γλώσσα που δεν ξέρει " * 9),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(make_documents_df(spark, rows), model).collect()
    }
    assert [
        (predictions[n].lang_pred, predictions[n].rejected) for n in range(len(samples))
    ] == [(lang, False) for lang, _ in samples]
    assert predictions[100].rejected and predictions[100].lang_pred in model.languages


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score, row.rejected)
        for row in predictions
        if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0, True) for doc_id in range(9000, 9004)}


def test_chunking_preserves_ngram_count_and_tokens(monkeypatch):
    text = generate_text(0, 300)
    expected_ngrams = count_ngrams(text)
    expected_tokens = words.tokenize(text, (4,))
    monkeypatch.setattr(words, "SLICE_CHARACTERS", 500)
    assert count_ngrams(text).values.sum() == expected_ngrams.values.sum()
    assert all(map(np.array_equal, words.tokenize(text, (4,)), expected_tokens))


def test_held_out_accuracy_on_a_corpus(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out_df = queries.language_predictions(spark, medium).filter("held_out")
    rows = held_out_df.join(docs, "doc_id").collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.98
    )
