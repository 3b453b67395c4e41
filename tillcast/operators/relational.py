"""General-purpose relational operators that tolerate data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from tillcast.workspace import materialize

# Broadcast threshold for a tenant list, and the estimated hash table overhead per id.
BROADCAST_BYTES, BYTES_PER_ID = 64 << 20, 48
TENANT_SALT_BUCKETS = 256


def alias_columns(columns: Mapping[str, Column], *names: str) -> list[Column]:
    """Return the named columns (all by default), each aliased to its name."""
    return [columns[name].alias(name) for name in names or columns]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark can't inline it into later filters."""
    return explode(array(value))


def filter_by_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return the rows whose `client_id` is in `tenants`."""
    return df.join(tenants.select("client_id"), "client_id", "left_semi")


def filter_by_tenants_salted(
    df: DataFrame, tenants: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter like `filter_by_tenants`, but for skewed tenants. Use `left_anti` to exclude them.

    A small tenant list is broadcast. A large one is replicated across salt buckets, which spreads
    a large tenant over multiple tasks.
    """
    ids = tenants.select("client_id")
    estimated_bytes = (
        ids.agg(F.sum(octet_length("client_id") + BYTES_PER_ID)).first()[0] or 0
    )
    if estimated_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(ids), "client_id", how)
    salted_df = df.withColumn(
        "salt", pmod(F.hash(*df.columns), lit(TENANT_SALT_BUCKETS))
    )
    salted_ids = ids.withColumn(
        "salt", explode(sequence(lit(0), lit(TENANT_SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_ids.hint("merge"), ["client_id", "salt"], how).select(
        *df.columns
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("latest"))
    return latest.select(*keys, "latest.*")


def get_newer_records(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per null-safe key, unless `existing` has one at least as recent."""
    key_conditions = [col(f"new.{key}").eqNullSafe(col(f"old.{key}")) for key in keys]
    old_version, new_version = (
        struct(*(f"{side}.{name}" for name in order_by)) for side in ("old", "new")
    )
    latest = get_latest_per_key(df, keys, order_by).alias("new")
    return latest.join(
        existing.alias("old"),
        [*key_conditions, old_version >= new_version],
        "left_anti",
    )


def add_increments(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in `increments`. Reads `increments` twice."""
    measures = [name for name in increments.columns if name not in keys]
    affected = totals.join(increments, list(keys), "left_semi").select(
        *increments.columns
    )
    sums = (F.sum(name).alias(name) for name in measures)
    return affected.unionByName(increments).groupBy(*keys).agg(*sums)


def rank_from_counts(count: Column, window: WindowSpec) -> Column:
    """Compute SQL's `rank()` over pre-aggregated rows that each represent `count` tied rows.

    Ranking the distinct values and joining them back avoids processing a large group in one task.
    """
    return F.sum(count).over(window) - count + 1


def with_row_number(
    df: DataFrame,
    output_col: str,
    group_keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a row number within each group, without sorting a whole group in one task.

    Rows are range-partitioned, numbered within each partition, and offset by the group's row count
    in earlier partitions. `order_by` must define a strict ordering.
    """
    partitioned = df.repartitionByRange(*group_keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*group_keys, "range"]
    first_row_number = rank_from_counts(
        col("count"), Window.partitionBy(*group_keys).orderBy("range")
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, (first_row_number - 1).alias("offset"))
    )
    row_number = col("offset") + F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns, row_number.alias(output_col)
    )
