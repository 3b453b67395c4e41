"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Split a fingerprint into a ring of m segments. If two fingerprints differ in at most t bits, there
is a start segment from which every chain of l consecutive segments differs in at most l * t / m
bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). The
longest chain that must match exactly is the shuffle key, and longer chains prune candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from tillcast.llm.batches import map_texts, rebatch_by_group
from tillcast.llm.components import label_components, union_clusters
from tillcast.llm.corpus import document_key, stage
from tillcast.llm.skew import salted_join, salt_hot_keys

BITS = 64
SEED = 42
VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute a signed SimHash: the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words is a single shingle, and a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).view(np.int64).item()


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, key `doc`, `fingerprint`, `component_id`, `kept`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the lowest
    id in the connected component, and that document is marked `kept`. Null and empty texts form one
    cluster. Null ids sort last, texts sharing an id are distinguished by hash, and duplicate rows
    each get the same result. Empty input produces empty output.
    """
    keyed = docs.select(document_key(docs).alias("doc"), "text")
    fingerprints = stage(
        map_texts(
            keyed,
            lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
            "node long",
            carry=["doc"],
        )
    )
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    vertices = stage(fingerprints.groupBy("node").agg(F.min(sort_key).alias("label")))
    edges = stage(link_fingerprints(vertices, Ring(max_distance), block_size))
    components = label_components(vertices, edges).select("node", "component")
    return salted_join(fingerprints, components, ["node"], ["doc"]).select(
        "doc.doc_id",
        "doc",
        col("node").alias("fingerprint"),
        col("component.doc.doc_id").alias("component_id"),
        (col("component.doc") == col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `simhash_groups` cluster, preserving all columns.

    Texts pass through one join. Only kept rows that are duplicated under the same id also need an
    aggregation, which combines them map-side before the shuffle.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    counts = stage(groups.filter("kept").groupBy("doc").count())
    unique_keys = counts.filter(col("count") == 1)
    dup_keys = counts.filter(col("count") > 1)
    keyed = docs.select(document_key(docs).alias("doc"), struct("*").alias("row"))
    deduped = keyed.join(unique_keys, "doc", "left_semi")
    if not dup_keys.isEmpty():
        deduped = deduped.union(
            keyed.join(dup_keys, "doc", "left_semi").dropDuplicates(["doc"])
        )
    return deduped.select("row.*")


@dataclass(frozen=True)
class Ring:
    """Pigeonring filter that splits a Hamming distance threshold across equal-width segments."""

    max_distance: int
    segments: int = 16

    def __post_init__(self) -> None:
        if BITS % self.segments or not 0 <= self.max_distance < self.segments:
            raise ValueError(
                f"Segments must divide {BITS} and outnumber the differing bits."
            )

    def budgets(self) -> dict[int, int]:
        """Map each proportional distance threshold to the bit mask of its longest chain."""
        width = BITS // self.segments
        return {
            length * self.max_distance // self.segments: (1 << length * width) - 1
            for length in range(self.segments)
        }

    def turned(self, value: Column, start: Column) -> Column:
        """Rotate a fingerprint right so that segment `start` occupies the lowest bits."""
        shift = start * (BITS // self.segments)
        low_bits = call_function("shiftrightunsigned", value, shift)
        return low_bits.bitwiseOR(call_function("shiftleft", value, BITS - shift))

    def near(self, xors: np.ndarray) -> np.ndarray:
        """Return indices of the rotated XORs that pass all chain filters and the distance check."""
        indices = np.arange(len(xors))
        for threshold, mask in islice(self.budgets().items(), 1, None):
            indices = indices[
                np.bitwise_count(xors[indices] & np.uint64(mask)) <= threshold
            ]
        return indices[np.bitwise_count(xors[indices]) <= self.max_distance]


def link_fingerprints(vertices: DataFrame, ring: Ring, block_size: int) -> DataFrame:
    """Return edges (`a`, `b`) spanning each component of near-duplicate fingerprints (`node`).

    A key with more than `block_size` fingerprints is split into blocks, and each pair of blocks is
    searched in its own task. Tasks return a spanning forest instead of all matching pairs.
    """
    start = explode(sequence(lit(0), lit(ring.segments - 1))).alias("start")
    rotated = ring.turned(col("node"), col("start"))
    chain = rotated.bitwiseAND(ring.budgets()[0]).alias("chain")
    keyed = vertices.select("node", start).select("*", chain)
    blocks = salt_hot_keys(keyed, ["start", "chain"], ["node"], block_size)
    paired = blocks.withColumn("other", explode(sequence(lit(0), col("shares") - 1)))
    pair_id = least("share", "other") * col("shares") + greatest("share", "other")
    tiles = paired.select(
        "start", "chain", pair_id.alias("pair"), "node", rotated.alias("turned")
    )
    keys = ["start", "chain", "pair"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in rebatch_by_group(batches, keys, 10_000):
            nodes = batch["node"].to_numpy()
            values = batch["turned"].to_numpy().view(np.uint64)
            tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
            roots = np.arange(len(batch))
            left = np.arange(len(batch))
            offset = 1
            while len(left := left[left + offset < tile_ends[left]]):
                matches = left[ring.near(values[left] ^ values[left + offset])]
                union_clusters(roots, matches, matches + offset)
                offset += 1
            non_root = nodes != nodes[roots]
            yield pa.record_batch({"a": nodes[non_root], "b": nodes[roots][non_root]})

    return (
        tiles.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(find_edges, "a long, b long")
    )
