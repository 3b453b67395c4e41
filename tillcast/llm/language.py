"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalised TF-IDF vectors of hashed character n-grams. Each language is
clustered so that its styles and scripts get separate centroids. A text is rejected if its
similarity to the nearest centroid is well below the mean for training texts of similar length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, map_from_arrays, xxhash64

from tillcast.llm import words
from tillcast.llm.batches import (
    filter_texts,
    map_texts,
    split_batches_by_bytes,
    broadcast_model,
)
from tillcast.llm.corpus import in_sample_fraction, document_key

UNDETERMINED = "und"
HASH_BITS = 16
BUCKETS = 1 << HASH_BITS
LONGEST_NGRAM = 3
LENGTH_CLASSES = 40
CLUSTERING_STEPS = 8
MIN_SIMILARITY = 0.4
ANY_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    `centroids` has one column per entry in `languages`, where a language may appear more than once.
    `usual` maps each language to the mean cosine similarity of its training texts by length class.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    usual: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language and similarity, and the text's length class."""
        if not self.languages or not ANY_LETTER.search(text):
            return UNDETERMINED, 0.0, 0
        counts = count_ngrams(text)
        cosines = _tfidf_vector(counts, self.idf).dot(self.centroids)
        best_idx = cosines.argmax()
        length_class = int(counts.values.sum()).bit_length()
        return (
            self.languages[best_idx],
            min(float(cosines[best_idx]), 1.0),
            length_class,
        )

    def identify(self, text: str, min_similarity: float) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity and whether the text is rejected."""
        language, cosine, length_class = self.nearest(text)
        accepted = (
            cosine > 0 and cosine >= min_similarity * self.usual[language][length_class]
        )
        return language, cosine, not accepted


def count_ngrams(text: str) -> words.Vector:
    """Count hashed character n-grams, collapsing each run of non-letters into one separator."""
    chunk_counts = []
    for chunk in words.chunk_text(text):
        code_points, kinds, _ = words.classify_characters(f" {chunk} ")
        is_letter = kinds == words.LETTER
        keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        hashes = words.mix_hashes(
            (code_points * is_letter + 1)[keep_mask].astype(np.uint64)
        )
        chunk_counts.append(
            words.count_hashes(words.hash_ngrams(hashes, LONGEST_NGRAM), HASH_BITS)
        )
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = np.bincount(*map(np.concatenate, zip(*chunk_counts)))
    return words.Vector(
        np.flatnonzero(totals).astype(np.int32), np.float32(totals[totals > 0])
    )


def fit_languages(
    labelled_docs: DataFrame, num_centroids: int = 4, max_rows: int = 1000
) -> LanguageModel:
    """Fit a model on (`doc_id`, `text`, `lang`) rows with a language label and at least one letter.

    Document frequencies and mean similarities use all such rows. Each language's `num_centroids`
    centroids are fitted on a sample of at most `max_rows` of its texts.
    """
    is_valid = col("lang").isNotNull() & col("text").rlike(ANY_LETTER.pattern)
    train_docs = labelled_docs.filter(is_valid).select(
        "doc_id", "text", col("lang").cast("string")
    )
    lang_counts = dict(train_docs.groupBy("lang").count().collect())
    if not lang_counts:
        return LanguageModel(
            np.ones(BUCKETS, np.float32), (), np.zeros((BUCKETS, 0)), {}
        )
    idf = np.float32(
        1
        + np.log(
            (1 + sum(lang_counts.values())) / (1 + _document_frequencies(train_docs))
        )
    )
    centroid_rows = _fit_centroids(
        _sample_per_language(train_docs, lang_counts, max_rows), idf, num_centroids
    )
    centroids = np.column_stack(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    model = LanguageModel(idf, tuple(row.lang for row in centroid_rows), centroids, {})
    return replace(model, usual=_mean_cosines_by_length(train_docs, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, document key `doc`, `lang_pred`, `score` and `rejected` for each row.

    The score is the full text's cosine similarity to the nearest centroid; ties go to the language
    that sorts first. A text is rejected if its score is below `min_similarity` times the training
    mean for its language and length class. Null texts, texts without letters, and all texts under
    an empty model are rejected as `und` with score 0. Duplicate rows and null ids are preserved,
    and empty input produces empty output.
    """
    model_bc = broadcast_model(docs, model)
    return map_texts(
        docs.select("doc_id", document_key(docs).alias("doc"), "text"),
        lambda texts: zip(
            *(model_bc.value.identify(text, min_similarity) for text in texts)
        ),
        "lang_pred string, score double, rejected boolean",
        carry=["doc_id", "doc"],
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop rows that `identify_languages` would reject in a single scan, preserving all columns."""
    model_bc = broadcast_model(docs, model)

    def is_identified(text: str) -> bool:
        *_, rejected = model_bc.value.identify(text, min_similarity)
        return not rejected

    return filter_texts(docs, is_identified)


def _tfidf_vector(counts: words.Vector, idf: np.ndarray) -> words.Vector:
    values = (1 + np.log(counts.values)) * idf.take(counts.indices)
    return words.Vector(counts.indices, values).unit()


def _document_frequencies(train_docs: DataFrame) -> np.ndarray:
    """Count documents per hash bucket, pre-aggregating to one row per bucket in each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(BUCKETS, np.int64)
        for batch in split_batches_by_bytes(batches, "text", 1 << 20):
            for text in batch["text"].to_pylist():
                doc_counts[count_ngrams(text.decode(errors="replace")).indices] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    encoded = train_docs.select(col("text").cast("binary"))
    partial_counts = encoded.mapInArrow(count_partition, "bucket long, texts long")
    frequencies = np.zeros(BUCKETS)
    for bucket, doc_count in partial_counts.groupBy("bucket").sum("texts").collect():
        frequencies[bucket] = doc_count
    return frequencies


def _sample_per_language(
    train_docs: DataFrame, lang_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows per language, downsampling by hash before the shuffle."""
    fractions = map_from_arrays(
        lit(list(lang_counts)), lit([2 * max_rows / n for n in lang_counts.values()])
    )
    hashed = train_docs.withColumn("draw", xxhash64("doc_id", "text"))
    sampled = hashed.filter(in_sample_fraction(col("draw"), fractions[col("lang")]))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = sampled.dropDuplicates(["lang", "draw"]).withColumn("place", row_number)
    return ranked.filter(col("place") <= max_rows)


def _fit_centroids(sample: DataFrame, idf: np.ndarray, num_centroids: int) -> list:
    """Run spherical k-means per language and return sorted (`lang`, `centroid`) rows."""

    def fit_kmeans(key: tuple, table: pa.Table) -> pa.Table:
        vectors = words.vectors_from_table(table.sort_by("place"))
        members = vectors[:num_centroids]
        assignments = range(num_centroids)
        for _ in range(CLUSTERING_STEPS):
            sums = np.zeros((num_centroids, BUCKETS), np.float32)
            for vector, cluster_id in zip(members, assignments):
                sums[cluster_id][vector.indices] += vector.values
            sums = sums[sums.any(axis=1)]
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
            centroids_t = np.ascontiguousarray(centroids.T)
            members = vectors
            assignments = [vector.dot(centroids_t).argmax() for vector in vectors]
        serialised = [centroid.tobytes() for centroid in centroids]
        return pa.table({"lang": [key[0]] * len(serialised), "centroid": serialised})

    vectors = map_texts(
        sample,
        lambda texts: zip(*(_tfidf_vector(count_ngrams(text), idf) for text in texts)),
        words.VECTOR_COLUMNS,
        carry=["lang", "place"],
    )
    lang_centroids = vectors.groupBy("lang").applyInArrow(
        fit_kmeans, "lang string, centroid binary"
    )
    return sorted(lang_centroids.collect())


def _mean_cosines_by_length(
    train_docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute mean cosines by language and length class, interpolating to zero at length zero."""
    model_bc = broadcast_model(train_docs, model)
    scored = map_texts(
        train_docs,
        lambda texts: zip(*map(model_bc.value.nearest, texts)),
        "nearest string, cosine double, length_class int",
        carry=["lang"],
    )
    mean_cosine = avg(col("cosine").cast("decimal(9,8)")).cast("double")
    mean_rows = sorted(
        scored.groupBy("lang", "length_class").agg(mean_cosine).collect()
    )
    means_by_language = {}
    for language in set(model.languages):
        knots = [(0, 0.0), *(row[1:] for row in mean_rows if row.lang == language)]
        means_by_language[language] = np.interp(np.arange(LENGTH_CLASSES), *zip(*knots))
    return means_by_language
