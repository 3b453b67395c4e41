"""SparkSession setup tuned for the jobs. Callers can also supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SPARK_CONFIG = {
    # Adaptive query execution splits partitions skewed by a large tenant and coalesces small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet data is larger in memory than on disk; account for that in broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Streams accept arbitrarily late bills, so their state must be stored off-heap.
    STATE_STORE_CONFIG_KEY: STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # By default, partition discovery would launch one task per tenant directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Capturing the call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds session artifacts, and artifact isolation slows down every plan's compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Skip checksum files on local disk, which would double the number of files written per tenant.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
