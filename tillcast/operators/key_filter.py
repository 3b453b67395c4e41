"""Join a large table to a key set that is too large to broadcast, without a full shuffle.

A Bloom filter of the keys is broadcast instead, as one 64-bit word per row. Rows that it rules out
are not shuffled, and the rest go on to an exact join. The filter size is capped: more keys raise
the false positive rate but don't change the results.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MOST_WORDS = 2_000_000


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a key in `keys_df` and rows that definitely don't.

    Join keys must have the same types on both sides. Null keys never match.
    """
    num_words = min(key_count // KEYS_PER_WORD + 1, MOST_WORDS)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words))
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("filter_word"), "left")
    may_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask) & ~_any_null(keys)
    return tuple(
        probed.filter(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows matching a key in `keys_df`, plus false positives. Reads `keys_df` twice."""
    return split_by_keys(df, keys_df, keys, keys_df.count())[0]


def semi_join_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join with a Bloom prefilter to minimize the shuffle. Reads `keys_df` three times."""
    return prefilter_by_keys(df, keys_df, keys).join(keys_df, list(keys), "left_semi")


def _any_null(keys: Sequence[str]) -> Column:
    return array_contains(array(*map(isnull, keys)), True)
