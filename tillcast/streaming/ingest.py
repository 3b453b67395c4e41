"""Streaming jobs that ingest bills."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.operators.export_lines import parse_valid_lines, get_rejected_lines
from tillcast.sources import schemas
from tillcast.sources.inputs import Inputs, Source
from tillcast.sources.outputs import Outputs
from tillcast.sources.tenant_folders import FOLDER, TenantTable, with_tenant_partition
from tillcast.streaming.batches import for_each_version, start, wait_for


def stream_bill_exports_ingest(
    lines_df: DataFrame, output_dir: str | None = None, *, every: str | None = None
) -> DataFrame:
    """Append valid export lines to a bills table and quarantine the rest, exactly once."""
    spark = lines_df.sparkSession
    stream_dir = Outputs(spark, output_dir).stream_path("exported_bills")

    def start_parquet_sink(name: str, writer: DataStreamWriter) -> StreamingQuery:
        sink = writer.format("parquet").option("path", f"{stream_dir}/{name}")
        return start(sink, f"{stream_dir}/{name}_checkpoint", every)

    accepted_writer = with_tenant_partition(
        parse_valid_lines(lines_df)
    ).writeStream.partitionBy(FOLDER)
    wait_for(
        start_parquet_sink("accepted", accepted_writer),
        start_parquet_sink("rejected", get_rejected_lines(lines_df).writeStream),
    )
    return TenantTable(spark, f"{stream_dir}/accepted", schemas.EXPORTED_BILLS).read()


def stream_bills_merge(
    changes_df: DataFrame,
    source: Source | str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Merge a change feed into the bills table, handling out-of-order and duplicate events.

    The table is initialized from the bills in `source`. It is shared with the batch merge job, so
    the refresh jobs also pick up streamed changes. If two merges run concurrently, one fails with
    a `ConflictError` and can be retried without data loss.
    """
    spark = changes_df.sparkSession
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    bills_table = outputs.merged_bills
    bills_table.start_from(lambda: inputs.for_all_tenants().bills)
    stream_dir = outputs.stream_path("bills_merge")
    for_each_version(
        inputs.prepare(changes_df),
        stream_dir,
        every,
        lambda batch_df, _: bills_table.merge(batch_df),
    )
    return bills_table.read()
