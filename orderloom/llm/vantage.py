"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Relative tolerance on bounds, so that rounding errors never prune a true neighbour or a tie.
ROUNDING_TOLERANCE = 1e-9


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances, summing the components sequentially."""
    return np.sqrt(np.square(left - right).cumsum(axis=1)[:, -1])


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree. Node n's children are 2n + 1 (inside its radius) and 2n + 2."""

    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, min_leaves: int
    ) -> tuple[VantageTree, list[np.ndarray]]:
        """Return a median-split tree with at least ``min_leaves`` leaves, and their row indices."""
        num_nodes = (1 << (min_leaves - 1).bit_length()) - 1
        tree = cls(np.zeros((num_nodes, points.shape[1])), np.zeros(num_nodes))
        rows_by_node = {0: np.arange(len(points))}
        for node in range(num_nodes):
            rows = rows_by_node.pop(node)
            half = (len(rows) + 1) // 2
            if len(rows):
                # Use the point farthest from the parent's centre, as outliers give the best splits.
                tree.centres[node] = points[rows[-1]]
                dists = tree._from_centre(node, points[rows])
                order = dists.argsort(kind="stable")
                rows, tree.radii[node] = rows[order], dists[order[half - 1]]
            rows_by_node[2 * node + 1], rows_by_node[2 * node + 2] = (
                rows[:half],
                rows[half:],
            )
        return tree, list(rows_by_node.values())

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.radii).bit_length()):
            nodes = (
                2 * nodes + 1 + (self._from_centre(nodes, points) > self.radii[nodes])
            )
        return nodes - len(self.radii)

    def leaves_in_reach(
        self, queries: np.ndarray, search_radii: np.ndarray, relax: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf with the indices of queries whose search radius may overlap it.

        By the triangle inequality, the distance to a node's boundary is a lower bound for all
        points on the other side. The bound is multiplied by ``relax``. The caller may shrink
        ``search_radii`` in place during traversal.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, bounds = stack.pop()
            in_range = bounds * relax <= search_radii[rows]
            rows, bounds = rows[in_range], bounds[in_range]
            if not len(rows):
                continue
            if node >= len(self.radii):
                yield node - len(self.radii), rows
                continue
            dists = self._from_centre(node, queries[rows])
            radius = self.radii[node]
            stack.append(
                (
                    2 * node + 2,
                    rows,
                    np.fmax(bounds, radius * (1 - ROUNDING_TOLERANCE) - dists),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    rows,
                    np.fmax(bounds, dists * (1 - ROUNDING_TOLERANCE) - radius),
                )
            )

    def _from_centre(self, nodes: int | np.ndarray, points: np.ndarray) -> np.ndarray:
        differences = points - self.centres[nodes]
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class TopKNeighbours:
    """Tracks each query's ``k`` nearest neighbours, breaking ties by lowest row index."""

    def __init__(
        self,
        queries: np.ndarray,
        own_rows: np.ndarray,
        search_radii: np.ndarray,
        k: int,
    ):
        self._queries = queries
        self._own_rows = own_rows
        self.reach = search_radii.copy()
        self.rows = np.full((len(queries), k), -1)
        self.distances = np.full((len(queries), k), np.inf)

    def search(
        self, tree: VantageTree, leaf_ids: np.ndarray, points: np.ndarray, relax: float
    ):
        """Search the tree, scanning each query's own leaf first to tighten its search radius."""
        query_leaves = tree.home_leaves(self._queries)
        for leaf in np.unique(query_leaves):
            self._scan(
                np.flatnonzero(query_leaves == leaf),
                points,
                np.flatnonzero(leaf_ids == leaf),
            )
        for leaf, query_ids in tree.leaves_in_reach(self._queries, self.reach, relax):
            self._scan(
                query_ids[query_leaves[query_ids] != leaf],
                points,
                np.flatnonzero(leaf_ids == leaf),
            )

    def _scan(
        self, query_ids: np.ndarray, points: np.ndarray, rows: np.ndarray
    ) -> None:
        # Prefilter with a matrix product, then compute exact distances for the candidates only.
        queries = self._queries[query_ids]
        leaf_points = points[rows]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(leaf_points).sum(
            axis=1
        )
        is_pruned = (
            sq_norms * (1 - ROUNDING_TOLERANCE) - 2 * (queries @ leaf_points.T)
            > self.reach[query_ids, None] ** 2
        )
        is_candidate = ~is_pruned & (rows != self._own_rows[query_ids, None])
        has_candidates = is_candidate.any(axis=1)
        query_ids, (query_idx, point_idx) = query_ids[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )

        new_rows = np.full((len(query_ids), len(rows)), -1)
        new_distances = np.full(new_rows.shape, np.inf)
        new_rows[query_idx, point_idx] = rows[point_idx]
        new_distances[query_idx, point_idx] = distances(
            self._queries[query_ids[query_idx]], leaf_points[point_idx]
        )
        all_rows = np.hstack([self.rows[query_ids], new_rows])
        all_distances = np.hstack([self.distances[query_ids], new_distances])
        top_k = np.lexsort((all_rows, all_distances))[:, : self.rows.shape[1]]
        self.rows[query_ids] = np.take_along_axis(all_rows, top_k, axis=1)
        self.distances[query_ids] = np.take_along_axis(all_distances, top_k, axis=1)
        self.reach[query_ids] = np.minimum(
            self.reach[query_ids], self.distances[query_ids, -1]
        )
