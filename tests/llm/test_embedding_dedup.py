"""Tests for cover trees and embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import brute_force_components, with_clashing_columns
from tillcast.llm import cover_tree, embedding_dedup
from tillcast.llm.embedding_dedup import embedding_groups, threshold_pairs


def make_clustered_vectors(seed: int, dim: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=dim) + std * rng.normal(size=(cluster_size, dim))
        for std in (1e-5, 0.05, 0.3, 0.4, 5)
    ]
    return rng.permutation(np.concatenate(clusters))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def vectors(spark, rows, element_type: str = "double"):
    return with_clashing_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def build_cover_tree(points: np.ndarray, threshold: float) -> cover_tree.CoverTree:
    order, levels = cover_tree.build_tree(points, threshold)
    return cover_tree.CoverTree(points[order], levels)


@pytest.mark.parametrize("width", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.999])
def test_traversal_yields_each_similar_pair_once(width, threshold):
    points = make_clustered_vectors(width, width, 120)
    left = build_cover_tree(points[:350], threshold)
    right = build_cover_tree(points[350:], threshold)
    pair_counts = np.zeros((350, 250), int)
    for ranges in cover_tree.traverse(left, right, threshold):
        for pairs in cover_tree.expand_ranges(ranges, 999):
            np.add.at(pair_counts, pairs, 1)
    assert np.array_equal(
        pair_counts, cosines(left.vectors, right.vectors) >= threshold
    )


def test_levels_are_nested_and_their_radii_halve():
    levels = build_cover_tree(make_clustered_vectors(1, 3, 200), 0.9).levels
    for depth, (upper, lower) in enumerate(zip(levels, levels[1:])):
        assert set(upper.first) < set(lower.first)
        assert upper.radius.max() <= 0.78 / 2**depth


def test_dense_cluster_yields_single_range_pair():
    tree = build_cover_tree(
        1 + 0.01 * np.random.default_rng(0).normal(size=(3000, 16)), 0.9
    )
    [ranges] = cover_tree.traverse(tree, tree, 0.9)
    assert np.ravel(ranges).tolist() == [0, 3000, 0, 3000]


def test_groups_and_pairs_match_brute_force_across_blocks(spark):
    points = make_clustered_vectors(7, 8, 50).astype(np.float32).astype(float)
    points = np.concatenate([points, points[[3] * 120]])
    vectors_df = vectors(spark, list(enumerate(points.tolist())), "float")
    similarity = cosines(points, points)
    component_ids = brute_force_components(
        list(range(len(points))), lambda a, b: similarity[a, b] >= 0.9
    )
    degrees = ((similarity >= 0.9).sum(axis=1) - 1).tolist()
    expected = [
        (vec_id, degrees[vec_id], min_id, min_id == vec_id)
        for vec_id, min_id in enumerate(component_ids)
    ]
    assert_same_rows(embedding_groups(vectors_df, block_values=8 * 30), expected)

    pairs = np.argwhere(np.triu(similarity[:250, :250] >= 0.9, 1)).tolist()
    expected = [(a, b, float(similarity[a, b])) for a, b in pairs]
    assert_same_rows(threshold_pairs(vectors_df, block_values=8 * 30), expected)


def test_distant_cells_are_not_paired(spark):
    points = np.repeat(np.eye(8), 20, axis=0) + 0.01 * np.random.default_rng(0).normal(
        size=(160, 8)
    )
    vectors_df = embedding_dedup._add_validity_and_digest(
        vectors(spark, list(enumerate(points.tolist())))
    )
    block_pairs = embedding_dedup._block_pairs(
        embedding_dedup._deduplicate_vectors(vectors_df), 0.9, 1 << 20
    )
    labels_per_pair = block_pairs.agg({"label": "collect_set"}).collect()
    assert all(
        len({label // 20 for label in labels}) == 1 for *_, labels in labels_per_pair
    )


def test_handles_edge_case_vectors_and_similarity_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [3.0, 1.0, None],
        [math.nan] * 3,
        [math.inf, 1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 1.0]),
        (30, [0.0, -1e300, 0.0]),
        (31, [0.0, -1e-300, 0.0]),
        (31, [0.0, -1e-300, 0.0]),
        (None, [0.0, -1.0, 0.0]),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]),
        (20, 1, 20, True),
        (21, 1, 20, False),
        *((vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 31, None)),
    ]
    assert_same_rows(embedding_groups(vectors(spark, rows)), expected)
