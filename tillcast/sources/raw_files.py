"""Read tenants' CSV exports and registry documents directly from raw files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from tillcast.operators.relational import with_row_number
from tillcast.sources import schemas
from tillcast.workspace import materialize


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder, using the `bill_export_lines` schema.

    `line_id` is the line number within the file, regardless of how Spark splits it. Ingestion
    identifies lines by that number, so tenants must append to their file rather than rewrite it.
    """
    lines = spark.read.text(folder).select(
        _decode_file_name().alias("file_name"),
        col("value").alias("raw_line"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    line_order = [col("split"), col("place")]
    numbered_lines = with_row_number(
        materialize(lines), "line_id", ["file_name"], line_order
    )
    return numbered_lines.select(*schemas.EXPORT_LINES)


def read_registry_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one document, using the `tenant_configs` schema."""
    return spark.read.text(folder, wholetext=True).select(
        _decode_file_name().alias("config_id"), col("value").alias("config_json")
    )


def _decode_file_name() -> Column:
    """Decode Spark's URI-encoded file name, where `+` is a literal plus sign, not a space."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
