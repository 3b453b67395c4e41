"""Queries that run each operator on a full input table and return a compact result per row."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillcast.llm import bpe, secret_scan
from tillcast.llm.corpus import read_table
from tillcast.llm.decontamination import flag_contaminated
from tillcast.llm.embedding_dedup import embedding_groups
from tillcast.llm.language import fit_languages, identify_languages
from tillcast.llm.quality import fit_quality, score_quality
from tillcast.llm.simhash import simhash_groups
from tillcast.llm.suffix_dedup import remove_duplicate_spans
from tillcast.llm.toxicity import fit_chain, score_toxicity

RANKS_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.Tokenizer.load(Path(folder or os.environ["TOKENIZER_DIR"]) / RANKS_FILE)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of rule-based spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.fit_secret_model(secret_scan.default_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            _size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        _size(filter_spans("random")).alias("n_random"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster and its keep flag."""
    return embedding_groups(read_table(spark, folder, "embeddings"), threshold=0.9)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte windows and hash the remainder."""
    return remove_duplicate_spans(
        read_table(spark, folder, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode_and_decode(docs, default_tokenizer(tokenizers)).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    scores = score_quality(docs, fit_quality(docs, labels.filter(~held_out)))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Flag toxic documents using a classifier chain over the two labelled categories.

    The chain predicts spam (quality 0) first, then abusive language. One fifth of the labels is
    held out for evaluation, using the same split as `quality_scores`.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    spam = (1 - col("quality")).alias("spam")
    train_labels = labels.filter(_fold(5) != 0).select("doc_id", spam, "toxic")
    scores = score_toxicity(docs, fit_chain(docs, train_labels, ["spam", "toxic"]))
    is_toxic = col("toxic_score") >= TOXICITY_THRESHOLD
    return scores.select("doc_id", is_toxic.alias("toxic"), "toxic_score", "spam_score")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SimHash over three-word shingles and cluster documents at Hamming distance <= 2."""
    docs = read_table(spark, folder, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = simhash_groups(docs, shingle_words=3, max_distance=2)
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _size(items: Column | str) -> Column:
    return size(items).cast("long")
