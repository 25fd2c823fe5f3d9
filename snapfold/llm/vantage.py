"""Vantage-point trees over 64-bit fingerprints, with branches that overlap at their boundary.

A node routes a fingerprint at distance ``d`` from its vantage point to the inner branch if
``d <= boundary + reach`` and to the outer branch if ``d > boundary``, where ``reach`` is the search
radius. By the triangle inequality, two fingerprints within ``reach`` of each other differ in ``d``
by at most ``reach``, so they share a branch at every level and no pair is missed.

Over all 64 bits nearly all distances lie between 24 and 40, and a radius of 4 would replicate 40%
of fingerprints to both branches of every node. The bits are therefore partitioned across several
trees, each measuring Hamming distance on its own bit field. By the pigeonhole principle, a close
pair nearly matches in at least one field, so each tree needs a radius of at most one bit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from snapfold.llm.union_find import LocalUnionFind

_LEAF_ROWS = 256
_VANTAGE_CANDIDATES = 3
_COMPARISONS_PER_BATCH = 1 << 20

# A split must leave at most this fraction of the candidate pairs, or it only duplicates rows.
_MAX_SPLIT_COST_RATIO = 0.9


class BitField(NamedTuple):
    """The mask of bits that a tree compares, and its search radius on those bits."""

    mask: np.uint64
    reach: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distances on the masked bits."""
        return np.bitwise_count((left ^ right) & self.mask)

    def branches(
        self, points: np.ndarray, vantage: np.ndarray, boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches, which overlap near the boundary."""
        distances = self.distances(points, vantage)
        return distances <= boundary + self.reach, distances > boundary


def build_bit_fields(max_distance: int) -> list[BitField]:
    """Build disjoint bit fields so that any pair within ``max_distance`` is within some field's radius."""
    num_fields = max_distance // 2 + 1
    offsets = [64 * index // num_fields for index in range(num_fields + 1)]
    radii = [*[1] * (num_fields - 1), max_distance % 2]
    return [
        BitField(np.uint64((1 << offsets[index + 1]) - (1 << offsets[index])), radius)
        for index, radius in enumerate(radii)
    ]


@dataclass(frozen=True)
class VantageTree:
    """A tree stored as node-indexed arrays. The outer child is at ``inner + 1``; leaves have ``inner`` 0."""

    field: BitField
    vantage: np.ndarray
    boundary: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, field: BitField, leaf_size: int) -> "VantageTree":
        """Build a tree, splitting until each leaf has at most ``leaf_size`` points or no useful split."""
        nodes = [(0, 0, 0)]
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := _best_split(node_points, field)
            ):
                nodes[node] = (*split, len(nodes))
                for branch_mask in field.branches(node_points, *split):
                    stack.append((len(nodes), node_points[branch_mask]))
                    nodes.append((0, 0, 0))
        vantage, boundary, inner = zip(*nodes, strict=True)
        return cls(
            field, np.array(vantage, np.uint64), np.array(boundary), np.array(inner)
        )

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point and leaf indices, one entry per leaf a point belongs to."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        leaf_assignments = []
        while True:
            is_internal = self.inner[nodes] > 0
            leaf_assignments.append(np.stack([rows[~is_internal], nodes[~is_internal]]))
            if not is_internal.any():
                return tuple(np.hstack(leaf_assignments))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            inner_mask, outer_mask = self.field.branches(
                points[rows], self.vantage[nodes], self.boundary[nodes]
            )
            rows = np.concatenate([rows[inner_mask], rows[outer_mask]])
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )


def spanning_links(
    points: np.ndarray, field: BitField, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per point, with the same connected components as ``find_close_pairs``."""
    union_find = LocalUnionFind(len(points))
    for left, right in find_close_pairs(points, field, max_distance):
        union_find.union(left, right)
    return union_find.spanning_links()


def find_close_pairs(
    points: np.ndarray, field: BitField, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance``.

    Only pairs that are also within the field's search radius are guaranteed to be found.
    """
    for leaf in _iter_leaves(np.arange(len(points)), points, field):
        batch_size = max(1, _COMPARISONS_PER_BATCH // max(1, len(leaf)))
        for start in range(0, len(leaf), batch_size):
            queries = leaf[start : start + batch_size]
            candidates = leaf[start:]
            is_close = (
                np.bitwise_count(points[queries, None] ^ points[candidates])
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(candidates))
            yield queries[left[left < right]], candidates[right[left < right]]


def _iter_leaves(
    rows: np.ndarray, points: np.ndarray, field: BitField
) -> Iterator[np.ndarray]:
    """Yield each leaf's row indices, splitting depth-first so the full tree is never in memory."""
    if len(rows) > _LEAF_ROWS and (split := _best_split(points, field)):
        for branch_mask in field.branches(points, *split):
            yield from _iter_leaves(rows[branch_mask], points[branch_mask], field)
    else:
        yield rows


def _best_split(points: np.ndarray, field: BitField) -> tuple[np.uint64, int] | None:
    """Return the sampled vantage point and boundary leaving the fewest pairs, or None if no split helps."""
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO * len(points) ** 2
    for vantage in points[:: len(points) // _VANTAGE_CANDIDATES + 1]:
        cumulative_counts = np.bincount(
            field.distances(points, vantage), minlength=65 + field.reach
        ).cumsum()
        costs = (
            cumulative_counts[field.reach :] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        if costs.min() < best_cost:
            best_split = (vantage, int(costs.argmin()))
            best_cost = costs.min()
    return best_split
