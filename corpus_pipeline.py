"""Corpus pipeline: language ID, deduplication, decontamination, secret redaction and tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The first stage drops null and empty texts, and the second drops duplicate rows. Each stage also
handles these when run standalone, along with null ids, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillcast.llm import bpe, decontamination, language, secret_scan, simhash
from tillcast.llm.corpus import read_table, stage
from tillcast.llm.queries import default_tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no language in `lang`. With no language labels, drop all rows."""
    return language.drop_unidentified(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of documents linked by SimHash Hamming distance <= 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` if present. No rows are dropped."""
    model = secret_scan.fit_secret_model(secret_scan.default_samples(docs))
    redacted_df = secret_scan.redact_secrets(docs, model)
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = when(
        col("text").contains(secret_scan.PLACEHOLDER), length("text")
    )
    return redacted_df.withColumn("n_chars", redacted_length.otherwise(col("n_chars")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and whether the round trip is lossless."""
    return bpe.encode_and_decode(docs, default_tokenizer()).select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "lossless"
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging outputs as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
