"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from tidewatch.llm.vectors import find_nearest_centroids, spherical_kmeans

# Splitting off one point at a time would produce a degenerate tree, so nodes at this depth become leaves.
MAX_DEPTH = 24


@dataclass(frozen=True)
class _Branch:
    """An internal node with one centroid per child. Each child is another branch or a leaf ID."""

    centres: np.ndarray
    children: list[_Branch | int]


class KMeansTree:
    """Recursively splits unit ``points`` into at most ``branching`` clusters, down to a size of ``leaf_points``.

    Leaf IDs are assigned depth first, so leaves with close IDs tend to be close. ``leaves`` is the leaf count.
    """

    def __init__(
        self, points: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ) -> None:
        if branching < 2:
            raise ValueError("A branch needs at least two children.")
        rng = np.random.default_rng(seed)
        leaf_counter = count()

        def build_subtree(node_points: np.ndarray, depth: int) -> _Branch | int:
            if len(node_points) <= leaf_points or depth == MAX_DEPTH:
                return next(leaf_counter)
            centroids = spherical_kmeans(
                node_points,
                min(branching, math.ceil(len(node_points) / leaf_points)),
                rng,
            )
            labels = find_nearest_centroids(node_points, centroids)
            clusters = np.unique(labels)
            if len(clusters) == 1:
                return next(leaf_counter)
            return _Branch(
                centroids[clusters],
                [
                    build_subtree(node_points[labels == label], depth + 1)
                    for label in clusters
                ],
            )

        self._root = build_subtree(points, 0)
        self.leaves = next(leaf_counter)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf ID, found by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, point_indices = stack.pop()
            if not isinstance(node, _Branch):
                leaf_ids[point_indices] = node
            elif len(point_indices):
                labels = find_nearest_centroids(points[point_indices], node.centres)
                stack += [
                    (child, point_indices[labels == index])
                    for index, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent follows the nearest centroids and pushes the unexplored siblings onto a priority queue.
        The next descent starts from the queued node whose centroid is nearest to the query.
        """
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            while isinstance(node, _Branch):
                (_, _, node), *siblings = sorted(
                    zip((-node.centres @ query).tolist(), tiebreaker, node.children)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node
