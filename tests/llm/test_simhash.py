"""Tests for SimHash, pigeonring search and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, greatest, lit

from tests.compare import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
)
from tillcast.llm.components import label_components
from tillcast.llm.simhash import Ring, link_fingerprints, simhash_groups
from tillcast.llm.skew import salt_hot_keys

ALL_BITS = 2**64 - 1


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def within(fingerprints: list[int], max_distance: int):
    return lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance


@pytest.mark.parametrize(
    "ring", [Ring(0), Ring(1), Ring(2), Ring(2, 8), Ring(3), Ring(3, 4)]
)
def test_every_difference_within_max_distance_has_a_viable_chain(ring):
    bit_positions = (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    matched = np.zeros(len(differences), bool)
    for shift in np.arange(0, 64, 64 // ring.segments, dtype=np.uint64):
        rotated = differences >> shift | differences << (np.uint64(64) - shift)
        candidates = np.flatnonzero(rotated & np.uint64(ring.budgets()[0]) == 0)
        matched[candidates[ring.near(rotated[candidates])]] = True
    assert matched.all()


def test_chain_filter_prunes_candidates_with_matching_keys():
    differences = np.array([0b11 << 30, 1 << 30 | 1 << 63, 7 << 61], np.uint64)
    assert Ring(2).near(differences).tolist() == [1]


def test_groups_match_brute_force(spark):
    base = generate_text("base", 900)
    near_duplicates = [base + " " + generate_text(n, n) for n in range(1, 60)]
    texts = [
        *near_duplicates,
        base.upper(),
        "One",
        "one",
        "ÉA b",
        "éa b",
        "a\x0bb\xa0c d",
        *[generate_text(0, 30)] * 40,
    ]
    rows = [*enumerate(texts), (None, base), *make_edge_case_rows()]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = brute_force_components(
        [doc_id for doc_id, _ in rows], within(fingerprints, 2)
    )
    expected = [
        (row[0], to_signed_int64(fp), min_id, row[0] == min_id)
        for row, fp, min_id in zip(rows, fingerprints, component_ids)
    ]
    assert_same_rows(
        simhash_groups(make_documents_df(spark, rows)).drop("doc"), expected
    )


def test_splitting_hot_keys_into_blocks_preserves_components(spark):
    rng, fingerprints = random.Random(0), {ALL_BITS // 3}
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = list(fingerprints)
    nodes_df = spark.createDataFrame(
        [(to_signed_int64(fp), n) for n, fp in enumerate(fingerprints)],
        "node long, label long",
    )
    components_df = label_components(
        nodes_df, link_fingerprints(nodes_df, Ring(2), block_size=6)
    )
    expected = brute_force_components(list(range(500)), within(fingerprints, 2))
    assert_same_rows(components_df.select("label", "component"), enumerate(expected))


def test_labels_components_when_graph_exceeds_task_edge_limit(spark):
    path_edges = [(n, n + 1) for n in range(299)]
    star_edges = [(599, n) for n in range(300, 599)]
    edges = random.Random(0).sample(path_edges + star_edges + [(700, 700)], 599)
    nodes_df = spark.range(701).select(
        col("id").alias("node"), col("id").alias("label")
    )
    components_df = label_components(
        nodes_df, spark.createDataFrame(edges, "a long, b long"), task_links=150
    )
    expected = [(n, n, n if n >= 600 else n // 300 * 300) for n in range(701)]
    assert_same_rows(components_df, expected)


def test_only_hot_keys_are_salted(spark):
    skewed_df = spark.range(9000).withColumn("key", greatest(col("id") - 2999, lit(0)))
    salted_df = salt_hot_keys(skewed_df, ["key"], ["id"], 100)
    bucket_sizes = salted_df.groupBy("key", "share", "shares").count().collect()
    assert max(row["count"] for row in bucket_sizes) < 150
    assert {(row.key == 0, row.shares) for row in bucket_sizes} == {
        (True, 30),
        (False, 1),
    }
