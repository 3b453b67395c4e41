"""Multi-label toxicity classification using a classifier chain.

Each category has a linear model over hashed words and the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later models weight them according to how
well they generalize to unseen text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod

from tillcast.llm import words
from tillcast.llm.batches import map_texts, broadcast_model
from tillcast.llm.corpus import labelled_sample, stage
from tillcast.llm.ftrl import Ftrl, sigmoid, append_features

HASH_BITS = 19
BUCKETS = 1 << HASH_BITS
STEM_LENGTHS = (4, 6)
LEARNER = Ftrl(alpha=8.0, l1=0.5, epochs=3)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights, ordered as hashed word features, bias, then preceding categories."""

    categories: Sequence[str]
    weights: Sequence[np.ndarray]


def features(text: str) -> words.Vector:
    """Return L2-normalized square-root counts of hashed words and stems, which group inflections."""
    tokens = words.tokenize(text, STEM_LENGTHS)
    is_word = tokens.kinds == words.LETTER
    hashes = [tokens.hashes[is_word], tokens.stems[is_word].ravel()]
    indices, counts = words.count_hashes(hashes, HASH_BITS)
    return words.Vector(indices, np.sqrt(counts)).unit()


def predict_chain(vector: words.Vector, weights: Sequence[np.ndarray]) -> list[float]:
    """Predict each category's probability in order, conditioned on the preceding predictions."""
    inputs = [1.0]
    for coefs in weights:
        inputs.append(float(sigmoid(vector.dot(coefs) + coefs[BUCKETS:] @ inputs)))
    return inputs[1:]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
    learner: Ftrl = LEARNER,
) -> ClassifierChain:
    """Fit a classifier chain on `categories`, binary columns of `labels`, in the given order.

    The sample has at most `max_rows` distinct texts and `max_bytes` of text. For each category, the
    final model and the `num_folds` cross-validation models are trained in parallel tasks. A null
    label excludes its row from that category only. A category without labels scores 0.5.
    """
    if num_folds < 2 or not categories:
        raise ValueError("A chain needs two folds or more, and a category.")
    targets = array(*(labels[name].cast("double") for name in categories)).alias(
        "targets"
    )
    valid_labels = labels.dropna("all", subset=list(categories)).select(
        "doc_id", targets
    )
    examples = map_texts(
        labelled_sample(docs, valid_labels, max_rows, max_bytes),
        lambda texts: zip(*map(features, texts)),
        words.VECTOR_COLUMNS,
        carry=["draw", "targets"],
    )
    examples = stage(examples.withColumn("fold", pmod("draw", lit(num_folds))))

    # Chain k holds out fold k, so the chain at index `num_folds` trains on all examples.
    chains = [[] for _ in range(num_folds + 1)]
    for category_idx in range(len(categories)):
        chain_ids = (
            range(num_folds + 1) if category_idx + 1 < len(categories) else [num_folds]
        )
        for chain_id, weights in _fit_category(
            examples, chains, chain_ids, learner
        ).items():
            chains[chain_id].append(weights)
    return ClassifierChain(tuple(categories), chains[num_folds])


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return `doc_id` and the `<category>_score` probabilities for each row, including duplicates.

    Texts are not truncated. A text without words, such as a null or empty one, scores 0 in every
    category. Null ids are preserved, and empty input produces empty output.
    """
    broadcast_weights = broadcast_model(docs, chain.weights)
    zero_scores = [0.0] * len(chain.categories)

    def score(text: str) -> list[float]:
        vector = features(text)
        return (
            predict_chain(vector, broadcast_weights.value)
            if len(vector.indices)
            else zero_scores
        )

    ddl = ", ".join(f"`{name}_score` double" for name in chain.categories)
    return map_texts(docs, lambda texts: zip(*map(score, texts)), ddl)


def _fit_category(
    examples: DataFrame,
    chains: list[list[np.ndarray]],
    chain_ids: Sequence[int],
    learner: Ftrl,
) -> dict[int, np.ndarray]:
    """Fit the next category's weights for each chain in `chain_ids`."""
    category_idx = len(chains[-1])
    dim = BUCKETS + 1 + category_idx
    broadcast_chains = broadcast_model(examples, chains)

    def train(key: tuple, table: pa.Table) -> pa.Table:
        raw_vectors = words.vectors_from_table(table)
        order = np.argsort(table["draw"].to_numpy())
        targets = table["target"].to_numpy()
        fold_ids = table["fold"].to_numpy()
        log_ratios = _log_count_ratios(raw_vectors, targets, dim)
        vectors = []
        for row_idx in order:
            indices, values = raw_vectors[row_idx]
            oof_probs = predict_chain(
                raw_vectors[row_idx], broadcast_chains.value[fold_ids[row_idx]]
            )
            keep_mask = log_ratios[indices] > 0
            scaled = words.Vector(
                indices[keep_mask], (values * log_ratios[indices])[keep_mask]
            )
            vectors.append(append_features(scaled, BUCKETS, [1.0, *oof_probs]))
        weights = learner.fit(vectors, targets[order], dim) * log_ratios
        return pa.table(
            {"left_out": [key[0]], "weights": [weights.astype(np.float32).tobytes()]}
        )

    labelled = examples.withColumn("target", col("targets")[category_idx]).dropna(
        subset="target"
    )
    replicated = labelled.withColumn("left_out", explode(lit(list(chain_ids))))
    groups = replicated.filter(col("fold") != col("left_out")).groupBy("left_out")
    fitted = groups.applyInArrow(train, "left_out int, weights binary").collect()
    models = {row.left_out: np.frombuffer(row.weights, np.float32) for row in fitted}
    return {
        chain_id: models.get(chain_id, np.zeros(dim, np.float32))
        for chain_id in chain_ids
    }


def _log_count_ratios(
    vectors: Sequence[words.Vector], targets: np.ndarray, dim: int
) -> np.ndarray:
    """Compute each word's positive-to-negative log-count ratio, clipped below at zero.

    A few words can make a long text toxic. Scaling by this ratio upweights them (Wang and Manning,
    "Baselines and bigrams", 2012) and keeps benign words from dominating the score.
    """
    counts = np.zeros((2, dim))
    for vector, target in zip(vectors, targets):
        counts[int(target > 0), vector.indices] += 1
    positive_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    positive = counts[1] + 1
    negative = counts[0] + (1 - positive_rate) / positive_rate
    log_ratios = np.log(positive / negative * (1 - positive_rate) / positive_rate).clip(
        0
    )
    log_ratios[BUCKETS:] = 1
    return log_ratios
