"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    shiftright,
    xxhash64,
)

from tillcast.llm.batches import broadcast_model
from tillcast.llm.corpus import document_key, stage

MOST_BITS = 1 << 28
HASH_SHIFTS = (4, 34)


@dataclass(frozen=True)
class BitFilter:
    """A Bloom filter backed by a power-of-two number of 64-bit `words`, up to 32 MB.

    The false positive rate increases as more bits are set.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "BitFilter":
        """Build a filter from the `hash` column, setting and aggregating the bits in Spark."""
        num_bits = min(1024 << df.count().bit_length(), MOST_BITS)
        positions = (
            shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in HASH_SHIFTS
        )
        positions_df = df.select(explode(array(*positions)).alias("place"))
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (col("place") % 64).cast("int")
        )
        nonzero_words = (
            positions_df.groupBy(shiftright("place", 6)).agg(bit_or(bit)).toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        for shift in HASH_SHIFTS:
            if len(indices):
                positions = hashes.take(indices) >> shift & 64 * len(self.words) - 1
                indices = indices[
                    self.words.take(positions >> 6) >> (positions & 63) & 1 == 1
                ]
        return indices


def anti_join_findings(docs: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose key is not in `findings_df.doc`.

    Findings are rare but may still be too large to broadcast. To avoid a full shuffle, `docs` is
    scanned twice: once for rows that the Bloom filter rules out as matches, and once for the few
    candidates that need the anti join.
    """
    keys_df = stage(findings_df.select("doc").distinct())
    bloom_bc = broadcast_model(
        docs, BitFilter.of(keys_df.select(xxhash64("doc").alias("hash")))
    )

    @arrow_udf("boolean")
    def might_contain_udf(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[bloom_bc.value.passing(hashes.to_numpy())] = True
        return pa.array(mask)

    join_key = document_key(docs)
    is_candidate = might_contain_udf(xxhash64(join_key))
    unmatched_df = docs.filter(is_candidate).join(
        keys_df, join_key == keys_df["doc"], "left_anti"
    )
    return docs.filter(~is_candidate).union(unmatched_df)
