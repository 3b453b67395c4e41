"""Tests for quality and toxicity models on held-out text. Junk and abusive words are synthetic."""

import numpy as np
import pytest

from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tillcast.llm import queries, toxicity, words
from tillcast.llm.corpus import labelled_sample
from tillcast.llm.ftrl import Ftrl
from tillcast.llm.quality import fit_quality, score_quality


def make_labels_df(spark, rows, *label_cols: str):
    schema = ", ".join(["doc_id long", *(f"{name} int" for name in label_cols)])
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def stuttering(seed) -> str:
    return " ".join(f"{word} " * 12 for word in generate_text(seed, 6).split())


def test_ftrl_matches_published_update_rule():
    vector = words.Vector(np.array([0, 1]), np.array([1.0, 0.1]))
    learner = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1)
    # The gradients are -0.5 and -0.05. The second is within the L1 threshold, so its weight is 0.
    assert learner.fit([vector], [1], 3) == pytest.approx(
        [0.4 / (1.5 / 2 + 0.25), 0, 0]
    )


def test_quality_model_generalises_and_scores_edge_case_rows(spark):
    rows = [(n, generate_text(n, 70) if n % 2 else stuttering(n)) for n in range(200)]
    junk_suffix_row = (
        300,
        generate_text(300, 70) + " " + " ".join(map(stuttering, range(1000, 1200))),
    )
    labels = [(n, n % 2) for n in range(120)] + [
        (150, None),
        (None, 1),
        (9000, 0),
        (1, 1),
    ]
    docs = make_documents_df(spark, [*rows, junk_suffix_row, *make_edge_case_rows()])
    labels_df = make_labels_df(spark, labels, "quality")
    weights = fit_quality(docs, labels_df)
    scores = score_quality(docs, weights).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    scores = dict(scores)
    assert all((scores[n] > 0.5) == n % 2 for n in [*range(120, 200), 300])
    assert scores[9000] == scores[9001]
    assert np.array_equal(weights, fit_quality(docs.repartition(5), labels_df))


def test_training_sample_respects_row_and_size_limits_and_deduplicates(spark):
    docs = make_documents_df(spark, [(n, f"{min(n, 60):010d}") for n in range(200)])
    labels_df = spark.createDataFrame(
        [(n, n) for n in range(200)], "doc_id long, label int"
    )
    assert labelled_sample(docs, labels_df, 20, 10**6).count() == 20
    assert labelled_sample(docs, labels_df, 100, 155).count() == 15
    full_sample = labelled_sample(docs, labels_df, 100, 10**6).collect()
    assert sorted(row.label for row in full_sample) == list(range(61))


def test_classifier_chain_learns_each_category_and_scores_edge_case_rows(spark):
    rows, labels = [], []
    for n in range(500):
        insult, threat = n % 3 == 0, n % 5 == 0
        rows.append(
            (
                n,
                generate_text(n, 40)
                + " grobnak zurfle" * insult
                + " vexmord blatch" * threat,
            )
        )
        labels.append(
            (n, int(insult), None if n == 1 else int(threat), int(insult or threat))
        )
    categories = ["insult", "threat", "toxic"]
    docs = make_documents_df(spark, rows + make_edge_case_rows())
    chain = toxicity.fit_chain(
        docs, make_labels_df(spark, labels[:400], *categories), categories
    )
    assert [len(weights) - toxicity.BUCKETS for weights in chain.weights] == [1, 2, 3]
    assert (chain.weights[2][-2:] > 0.5).all()

    scored_rows = toxicity.score_toxicity(docs, chain).collect()
    assert len(scored_rows) == docs.count()
    scores = {row.doc_id: row[1:] for row in scored_rows}
    assert [(n, *map(round, scores[n])) for n in range(400, 500)] == labels[400:]
    assert scores[9000] == scores[9001] == (0, 0, 0)
    assert max(scores[9005]) < 0.5


def test_classifier_chain_trains_on_out_of_fold_predictions(spark):
    """Each row's only word identifies its fold. Only the first upstream chain predicts positive."""
    rows = [(n, [0.0, float(n % 2 == 0)], [n % 2], [1e-3], n % 2) for n in range(200)]
    schema = f"draw long, targets array<double>, {words.VECTOR_COLUMNS}, fold int"
    chains = [
        [np.append(np.zeros(toxicity.BUCKETS), intercept)] for intercept in (9, -9, -9)
    ]
    weights = toxicity._fit_category(
        spark.createDataFrame(rows, schema), chains, range(3), Ftrl()
    )
    intercept, upstream_weight = weights[2][-2:]
    assert intercept < -3 and intercept + upstream_weight > 3
    # Holding out fold 0 leaves no positive examples; holding out fold 1 leaves no negative ones.
    assert weights[0][-2] < -3 and weights[1][-2] > 0


@pytest.mark.parametrize(
    ("query", "predicted", "label"),
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.toxicity_scores, "toxic", "toxic"),
    ],
)
def test_held_out_accuracy_on_a_corpus(spark, medium, query, predicted, label):
    held_out_df = query(spark, medium).filter(
        "crc32(cast(string(doc_id) AS binary)) % 5 = 0"
    )
    true_labels = dict(
        spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", label).collect()
    )
    is_correct = [
        row[predicted] == true_labels[row.doc_id]
        for row in held_out_df.collect()
        if row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.93
