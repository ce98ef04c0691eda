"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np

_LLOYD_STEPS = 10


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.argmin(np.square(centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


def kmeans(points: np.ndarray, n_clusters: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most ``n_clusters`` centres to the points using Lloyd's algorithm."""
    centres = points[
        rng.choice(len(points), min(n_clusters, len(points)), replace=False)
    ]
    for _ in range(_LLOYD_STEPS):
        labels = nearest_centre(points, centres)
        centres = np.stack(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centres


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node id. The root is node 0, and a node without children is a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Recursively split a non-empty sample until each leaf has at most ``leaf_size`` points or cannot be split."""
        rng = np.random.default_rng(0)
        centres = [sample.mean(axis=0)]
        children = []
        queue = deque([sample])
        while queue:
            points, first_child = queue.popleft(), len(centres)
            if len(points) > leaf_size:
                child_centres = kmeans(
                    points, min(branching, ceil(2 * len(points) / leaf_size)), rng
                )
                labels = nearest_centre(points, child_centres)
                if len(nonempty_clusters := np.unique(labels)) > 1:
                    centres.extend(child_centres[nonempty_clusters])
                    queue.extend(
                        points[labels == cluster] for cluster in nonempty_clusters
                    )
            children.append(range(first_child, len(centres)))
        return cls(np.stack(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                labels = nearest_centre(
                    points[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(
                    (child_ids[child], rows[labels == child])
                    for child in np.unique(labels)
                )
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend, queue unexplored branches, and resume at the nearest."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heappop(heap)
            while child_ids := self.children[node]:
                distances = np.square(
                    self.centres[child_ids.start : child_ids.stop] - query
                ).sum(axis=1)
                (_, node), *unexplored = sorted(zip(distances.tolist(), child_ids))
                for branch in unexplored:
                    heappush(heap, branch)
            yield node
