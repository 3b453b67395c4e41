"""Cover tree for a block of vectors, and dual-tree traversal for cosine similarity joins.

The metric is Euclidean distance between unit vectors, which satisfies the triangle inequality and
decreases as cosine similarity increases. A tree is stored as its points in depth-first order, each
with the first level at which it is a centre. A node is a contiguous range starting at its centre.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEVELS = 6
PANEL_ROWS = 128
MAX_PAIR_VALUES = 1 << 19
# Pad bounds by more than the rounding error, so borderline pairs are decided by their exact cosine.
TOLERANCE = 1e-6


class Level(NamedTuple):
    """Point ranges and covering radii of the nodes at one tree level."""

    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray


class LinkedRanges(NamedTuple):
    """Pairs of index ranges in which every left point matches every right point."""

    left_first: np.ndarray
    left_end: np.ndarray
    right_first: np.ndarray
    right_end: np.ndarray


def cosine_to_distance(cosine):
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision."""
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the point indices and their levels in depth-first order.

    The radius halves at each level, starting from the scale at which node pairs can be pruned.
    """
    normalised = unit_vectors(vectors)
    top_radius = max(1 - cosine_to_distance(threshold) / 2, 0.25)
    order, levels = [], np.full(len(normalised), LEVELS)

    def build_subtree(members: np.ndarray, level: int) -> None:
        if len(members) == 1 or level == LEVELS:
            order.append(members)
            return
        for child in _epsilon_net_groups(normalised[members], top_radius / 2**level):
            centre = members[child[0]]
            levels[centre] = min(levels[centre], level)
            build_subtree(members[child], level + 1)

    levels[0] = 0
    build_subtree(np.arange(len(normalised)), 0)
    order = np.concatenate(order)
    return order, levels[order]


class CoverTree:
    """Cover tree rebuilt from its stored points. Below the last level, every point is a leaf."""

    def __init__(self, vectors: np.ndarray, levels: np.ndarray):
        self.vectors = _rescale(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.levels = [self._level(levels <= level) for level in range(LEVELS + 1)]

    def cosines(
        self, idx: np.ndarray, other: "CoverTree", other_idx: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each point `idx[i]` to `other_idx[i]` in `other`."""
        dot_products = np.einsum(
            "ij,ij->i", self.vectors[idx], other.vectors[other_idx]
        )
        return dot_products / np.sqrt(self.squares[idx] * other.squares[other_idx])

    def _level(self, is_centre: np.ndarray) -> Level:
        starts = np.flatnonzero(is_centre)
        members = np.flatnonzero(~is_centre)
        nodes = np.searchsorted(starts, members) - 1
        radii = np.zeros(len(starts))
        np.maximum.at(
            radii, nodes, cosine_to_distance(self.cosines(members, self, starts[nodes]))
        )
        return Level(starts, np.append(starts[1:], len(is_centre)), radii)


def traverse(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[LinkedRanges]:
    """Yield ranges covering each left-right pair with cosine >= `threshold` exactly once.

    A node pair is pruned if its lower distance bound rules out a match, and emitted in full if its
    upper bound guarantees one. Only the remaining pairs are expanded.
    """
    max_distance = cosine_to_distance(threshold)
    batch_size = max(MAX_PAIR_VALUES // left.vectors.shape[1], 1)

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[LinkedRanges]:
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        ranges = LinkedRanges(
            left_level.first[a],
            left_level.end[a],
            right_level.first[b],
            right_level.end[b],
        )
        cosine = left.cosines(ranges.left_first, right, ranges.right_first)
        distance = cosine_to_distance(cosine)
        radii = left_level.radius[a] + right_level.radius[b] + TOLERANCE
        all_match = (
            cosine >= threshold if depth == LEVELS else distance + radii <= max_distance
        )
        if all_match.any():
            yield LinkedRanges(*(bound[all_match] for bound in ranges))
        if depth < LEVELS:
            to_expand = ~all_match & (distance - radii <= max_distance)
            child_starts = [
                tree.levels[depth + 1].first for tree in (left, left, right, right)
            ]
            children = LinkedRanges(
                *map(
                    np.searchsorted,
                    child_starts,
                    (bound[to_expand] for bound in ranges),
                )
            )
            for pairs in expand_ranges(children, batch_size):
                yield from descend(depth + 1, *pairs)

    # The roots have a high fan-out, so compare their children by matrix multiplication.
    left_level = left.levels[0]
    right_level = right.levels[0]
    left_centres = unit_vectors(left.vectors[left_level.first])
    right_centres = unit_vectors(right.vectors[right_level.first]).T
    min_cosine = (
        1
        - (max_distance + left_level.radius + right_level.radius.max() + TOLERANCE) ** 2
        / 2
    )
    for start in range(0, len(left_centres), PANEL_ROWS):
        panel = left_centres[start : start + PANEL_ROWS] @ right_centres
        hits = np.flatnonzero(panel >= min_cosine[start : start + PANEL_ROWS, None])
        a, b = start + hits // panel.shape[1], hits % panel.shape[1]
        in_range = (
            cosine_to_distance(panel.take(hits))
            - left_level.radius[a]
            - right_level.radius[b]
            <= max_distance + TOLERANCE
        )
        a, b = a[in_range], b[in_range]
        for offset in range(0, len(a), batch_size):
            yield from descend(
                0, a[offset : offset + batch_size], b[offset : offset + batch_size]
            )


def expand_ranges(
    ranges: LinkedRanges, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand range pairs into index pairs, yielding up to `batch_size` at a time."""
    widths = ranges.right_end - ranges.right_first
    offsets = np.append(0, np.cumsum((ranges.left_end - ranges.left_first) * widths))
    for start in range(0, offsets[-1], batch_size):
        flat_idx = np.arange(start, min(start + batch_size, offsets[-1]))
        range_idx = np.searchsorted(offsets, flat_idx, "right") - 1
        row, column = np.divmod(flat_idx - offsets[range_idx], widths[range_idx])
        yield ranges.left_first[range_idx] + row, ranges.right_first[range_idx] + column


def _epsilon_net_groups(normalised: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield the groups of a greedy epsilon-net with the given `radius`, each centre first."""
    unassigned = np.ones(len(normalised), bool)
    for start in range(0, len(normalised), PANEL_ROWS):
        candidates = start + np.flatnonzero(unassigned[start : start + PANEL_ROWS])
        for centre, covered in zip(
            candidates,
            normalised[candidates] @ normalised[start:].T >= 1 - radius**2 / 2,
        ):
            if unassigned[centre]:
                members = start + np.flatnonzero(covered & unassigned[start:])
                unassigned[members] = False
                yield members


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale rows by exact powers of two so squares can't over- or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
