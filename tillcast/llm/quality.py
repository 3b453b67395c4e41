"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm import words
from tillcast.llm.batches import map_texts, broadcast_model
from tillcast.llm.corpus import labelled_sample
from tillcast.llm.ftrl import Ftrl, sigmoid, append_features

HASH_BITS = 18
BUCKETS = 1 << HASH_BITS
LONGEST_NGRAM = 2


def features(text: str) -> words.Vector:
    """Extract L2-normalised word and word-shape n-gram features, plus a bias term.

    A shape encodes a token's type, its case and whether it repeats either of the previous two
    tokens. This lets the model detect all-caps text and repetition in out-of-vocabulary words. One
    additional feature encodes the text length.
    """
    tokens = words.tokenize(text)
    is_repeat = np.zeros(len(tokens.hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= tokens.hashes[lag:] == tokens.hashes[:-lag]
    shapes = (
        tokens.kinds + 4 * tokens.starts_upper + 8 * tokens.ends_upper + 16 * is_repeat
    )
    feature_hashes = [
        *words.hash_ngrams(tokens.hashes, LONGEST_NGRAM),
        *words.hash_ngrams(words.mix_hashes(shapes.astype(np.uint64)), LONGEST_NGRAM),
        words.mix_hashes(np.array([32 + len(shapes).bit_length()], np.uint64)),
    ]
    indices, counts = words.count_hashes(feature_hashes, HASH_BITS)
    return append_features(
        words.Vector(indices, np.sqrt(counts)).unit(), BUCKETS, [1.0]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    optimiser: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit weights from `labels` (`doc_id`, `quality` 0 or 1), ignoring null ids and labels.

    FTRL updates are sequential, so training runs in a single task on a sample of at most `max_rows`
    distinct texts and `max_bytes` of text. All weights are zero if there are no labelled rows.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
    examples = map_texts(
        labelled_sample(docs, valid_labels, max_rows, max_bytes),
        lambda texts: zip(*map(features, texts)),
        words.VECTOR_COLUMNS,
        carry=["draw", "quality"],
    )

    def train(table: pa.Table) -> pa.Table:
        vectors = words.vectors_from_table(table)
        order = np.argsort(table["draw"].to_numpy())
        targets = table["quality"].to_numpy()[order]
        weights = optimiser.fit([vectors[i] for i in order], targets, BUCKETS + 1)
        return pa.table({"weights": [weights]})

    weight_rows = (
        examples.groupBy().applyInArrow(train, "weights array<double>").collect()
    )
    return np.array(weight_rows[0].weights) if weight_rows else np.zeros(BUCKETS + 1)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 (worst) to 1 (best) for each row.

    Texts are not truncated. Null and empty texts get the same score, based on length alone; with
    zero weights every score is 0.5. Duplicate rows and null ids are preserved, and empty input
    produces empty output.
    """
    weights_bc = broadcast_model(docs, weights)

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        return [
            sigmoid(np.array([features(text).dot(weights_bc.value) for text in texts]))
        ]

    return map_texts(docs, score_batch, "score double")
