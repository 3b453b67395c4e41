"""Helpers for reading, keying, sampling and staging corpus DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tillcast.workspace import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `input_dir`."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, cleaning up its shuffle files.

    This limits recomputation after an executor failure to one step, and keeps only one step's
    shuffle files on disk at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build the join key for findings. The text hash disambiguates null or duplicate ids."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("digest")
    )


def in_sample_fraction(sample_hash: Column, fraction: Column | float) -> Column:
    """Check whether a uniform 64-bit hash falls in the lowest `fraction` of its range."""
    return sample_hash / 2.0**64 + 0.5 <= fraction


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest `draw` hash, pre-filtering before the sort."""
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(in_sample_fraction(col("draw"), fraction))
        .orderBy("draw")
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct labelled texts, up to `max_rows` rows and `max_bytes` of text in total.

    Each row has the full text, its `labels` columns and its hash, `draw`. Sampling is hash-based,
    so it doesn't depend on partitioning. Texts are deduplicated by keeping the lowest labelled
    `doc_id`, and a text larger than `max_bytes` is never sampled.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled_df = sizes.filter(col("size") <= max_bytes).join(labels, "doc_id")
    min_id_record = F.min(struct(*labelled_df.drop("draw").columns)).alias("lowest")
    deduped_df = stage(
        labelled_df.groupBy("draw").agg(min_id_record).select("draw", "lowest.*")
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("draw"))
    candidates_df = sample_by_hash(deduped_df, max_rows).withColumn(
        "size", cumulative_bytes
    )
    sample_df = stage(candidates_df.filter(col("size") <= max_bytes).drop("size"))
    joined_df = texts.join(broadcast(sample_df), ["doc_id", "draw"])
    return joined_df.dropDuplicates(["draw"]).drop("doc_id")
