"""Helpers for exactly-once micro-batch processing.

Micro-batch n writes version n of a table, using its own rows and the affected partitions of version
n - 1. If Spark replays a micro-batch after a restart, tables already at that version are skipped.

These streams use no watermark, so late-arriving bills are never dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    shiftright,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.functions.timeparts import format_year_month
from tillcast.operators.key_filter import prefilter_by_keys
from tillcast.session import STATE_STORE_PROVIDER, STATE_STORE_CONFIG_KEY
from tillcast.sources.upsert_table import UpsertTable
from tillcast.workspace import materialized

_STREAM_START_LOCK = Lock()


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or `availableNow` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def for_each_version(
    stream_df: DataFrame,
    stream_dir: str,
    trigger_interval: str | None,
    batch_handler: Callable[[DataFrame, int], None],
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call `batch_handler` with each micro-batch's new or updated rows and its 1-based version.

    If given, `pre_aggregate` is applied first, and only its result is materialized and passed on.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so that state is committed once, whatever `batch_handler` reads.
        with materialized(
            pre_aggregate(batch_df) if pre_aggregate else batch_df
        ) as materialized_df:
            batch_handler(materialized_df, batch_id + 1)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _use_disk_state_store(stream_df.sparkSession):
        query = start(writer, f"{stream_dir}/checkpoint", trigger_interval)
    wait_for(query)


def upsert_once(table: UpsertTable, rows: DataFrame, version: int) -> None:
    """Upsert a micro-batch, skipping replays. The stream must be the table's only writer."""
    if table.version != version:
        table.upsert(rows, version)


def month_partition() -> Column:
    """Return a year-month partition expression for tables with a `date` column.

    New bills then affect only the latest partition, regardless of how much history there is.
    """
    return format_year_month(col("date"))


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def track_groups(
    rows: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by `group_cols`. `is_new` is true only in a group's first micro-batch."""
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    timestamped_df = rows.withColumn("seen_at", current_timestamp())
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    return timestamped_df.groupBy(*group_cols).agg(is_new, *aggregates)


def build_member_bitmaps(
    rows: DataFrame, group_cols: Sequence[str], member_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by group and bucket of 64 member IDs (`word`), with a bitmap of the IDs in `bits`.

    This gives exact distinct counts with fixed-size rows. Unlike `dropDuplicates`, it also
    combines duplicates of a hot key before the shuffle. Null member IDs set no bit.
    """
    word_index = coalesce(shiftright(member_col, 6), lit(0)).alias("word")
    bit_mask = expr(f"coalesce(shiftleft(1L, cast(`{member_col}` & 63 as int)), 0L)")
    return rows.groupBy(*group_cols, word_index).agg(
        bit_or(bit_mask).alias("bits"), *aggregates
    )


def merge_member_bitmaps(
    bitmaps_df: DataFrame, stored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the output of `build_member_bitmaps` with stored bitmaps and count `new_members`."""
    join_keys = [*group_cols, "word"]
    previous_df = prefilter_by_keys(stored_df, bitmaps_df, join_keys).select(
        *join_keys, col("bits").alias("earlier")
    )
    previous_bits = coalesce("earlier", lit(0))
    merged_bits = col("bits").bitwiseOR(previous_bits)
    updated_cols = {
        "bits": merged_bits,
        "new_members": bit_count(merged_bits) - bit_count(previous_bits),
    }
    return (
        bitmaps_df.join(previous_df, join_keys, "left")
        .withColumns(updated_cols)
        .drop("earlier")
    )


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this block to a disk-backed state store.

    Their state would otherwise outgrow the heap. A provider configured on the session or recorded
    in an existing checkpoint takes precedence.
    """
    with _STREAM_START_LOCK:
        configured_provider = spark.conf.get(STATE_STORE_CONFIG_KEY, None)
        spark.conf.set(
            STATE_STORE_CONFIG_KEY, configured_provider or STATE_STORE_PROVIDER
        )
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(STATE_STORE_CONFIG_KEY)
