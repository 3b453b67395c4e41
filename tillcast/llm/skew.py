"""Key salting helpers for skewed joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillcast.llm.corpus import stage


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `lookup` to the skewed `df`, salting the join keys with a hash of `salt_cols`.

    Each `lookup` row is replicated only for the salts that occur with its key. `df` is read twice.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(*salt_cols), lit(_num_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], shard_size: int
) -> DataFrame:
    """Split each key's rows into `shares` shards of up to about `shard_size`, indexed by `share`.

    Only keys exceeding `shard_size` are joined back, and that join is salted. `df` is read twice.
    """
    num_salts = min(shard_size, _num_shuffle_partitions(df))
    row_hash = xxhash64(*salt_cols)
    hot_keys = df.groupBy(*keys).count().filter(col("count") > shard_size)
    hot_keys = hot_keys.select(
        *keys,
        ceil(col("count") / shard_size).alias("shares"),
        explode(sequence(lit(0), lit(num_salts - 1))).alias("salt"),
    )
    salted = df.withColumn("salt", pmod(row_hash, lit(num_salts)).cast("int"))
    num_shards = coalesce("shares", lit(1))
    return salted.join(stage(hot_keys), [*keys, "salt"], "left").select(
        *df.columns,
        num_shards.alias("shares"),
        pmod(row_hash, num_shards).alias("share"),
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
