"""A forest of random-projection trees over unit vectors.

Each tree is a complete binary tree in heap layout: the root is node 1, and the children of node n
are 2n and 2n + 1. Each leaf has an integer id that is unique across the forest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Each split direction is a random linear combination of up to this many of the node's points,
# which biases it towards directions of high variance.
_BLENDED_POINTS = 32


@dataclass(frozen=True)
class ProjectionForest:
    """Stores a unit split direction and a threshold for each internal node of each tree."""

    directions: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Build trees by recursively splitting ``sample`` at the median of a random projection."""
        rng = np.random.default_rng(seed)
        directions = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
        thresholds = np.zeros((trees, 1 << depth), np.float32)
        for tree in range(trees):
            rows_by_node = {1: rng.permutation(len(sample))}
            for node in range(1, 1 << depth):
                rows = rows_by_node.pop(node)
                points = sample[rows]
                weights = rng.standard_normal(min(len(rows), _BLENDED_POINTS))
                direction = (weights - weights.mean()) @ points[: len(weights)]
                direction += 1e-6 * rng.standard_normal(len(direction))
                directions[tree, node] = direction / np.linalg.norm(direction)
                projections = points @ directions[tree, node]
                lower, upper = np.array_split(np.argsort(projections, kind="stable"), 2)
                thresholds[tree, node] = (
                    projections[lower[-1]] + projections[upper[0]]
                ) / 2
                rows_by_node[2 * node] = rows[np.sort(lower)]
                rows_by_node[2 * node + 1] = rows[np.sort(upper)]
        return cls(directions, thresholds)

    def leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree, indexed by ``[vector, tree]``."""
        trees, num_leaves = self.thresholds.shape
        leaf_ids = np.empty((len(unit_vectors), trees), np.int64)
        for tree in range(trees):
            nodes = np.ones(len(unit_vectors), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                projections = np.einsum(
                    "nd,nd->n", unit_vectors, self.directions[tree, nodes]
                )
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaf_ids[:, tree] = (tree - 1) * num_leaves + nodes
        return leaf_ids

    def nearest_leaves(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first search order.

        The trees share one priority queue. Each unexplored branch is prioritized by the sum of
        squared distances to the splitting hyperplanes that the vector must cross to reach it.
        """
        trees, num_leaves = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            while node < num_leaves:
                margin = float(
                    self.directions[tree, node].dot(unit_vector)
                    - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * num_leaves + node
