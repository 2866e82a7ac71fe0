"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

from corpuslens.llm.vector_blocks import squared_distances, squared_lengths

_LLOYD_ITERATIONS = 10


class KMeansTree:
    """Recursively partitions a sample into up to ``branching`` clusters, down to ``leaf_size`` points.

    The root has id 0, and the children of a node have consecutive ids.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        if branching < 2 or leaf_size < 1:
            raise ValueError("need branching >= 2 and leaf_size >= 1")
        rng = np.random.default_rng(seed)
        # Deduplicate so that a heavily repeated vector does not attract most of the centroids.
        points = np.unique(sample, axis=0)
        node_members = [np.arange(len(points))]
        centroids = [np.zeros(sample.shape[1])]
        self._children: list[range] = []
        for indices in node_members:
            first_child = len(node_members)
            if len(indices) > leaf_size:
                k = min(branching, math.ceil(len(indices) / leaf_size))
                means, labels = _fit_kmeans(points[indices], k, rng)
                if len(means) > 1:
                    centroids.extend(means)
                    node_members.extend(indices[labels == c] for c in range(len(means)))
            self._children.append(range(first_child, len(node_members)))
        self.centres = np.array(centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self._children[node]:
                nearest = squared_distances(
                    vectors[rows], self._centres(children)
                ).argmin(axis=1)
                stack += [(children[c], rows[nearest == c]) for c in np.unique(nearest)]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent adds unexplored branches to a priority queue, and the next descent starts
        from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self._children[node]:
                distances = squared_lengths(self._centres(children) - query).tolist()
                (_, node), *unexplored = sorted(zip(distances, children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node

    def _centres(self, nodes: range) -> np.ndarray:
        return self.centres[nodes.start : nodes.stop]


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of up to ``k`` non-empty clusters and each point's cluster label."""
    means = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        non_empty, labels = np.unique(
            squared_distances(points, means).argmin(1), return_inverse=True
        )
        membership = (labels == np.arange(len(non_empty))[:, None]).astype(np.float64)
        means = membership @ points / membership.sum(axis=1, keepdims=True)
    return means, labels
