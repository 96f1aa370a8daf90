"""A balanced kd-tree stored in flat arrays. The root is node 1, and the children of node n are 2n and 2n + 1."""

from collections.abc import Iterator

import numpy as np

from certloom.shipping import register_module_by_value

register_module_by_value(__name__)


class KdTree:
    """A kd-tree of up to `depth` median splits on the highest-variance axis, with a bounding box per node."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = min(depth, len(points).bit_length() - 1)
        self.n_leaves = 1 << self.depth
        self.axes, self.cuts = np.zeros(self.n_leaves, np.intp), np.zeros(self.n_leaves)
        self.low = np.full((2 * self.n_leaves, points.shape[1]), -np.inf)
        self.high = -self.low
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, self.n_leaves):
            rows = rows_by_node.pop(node)
            axis = np.argmax(points[rows].var(axis=0))
            mid = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], mid)]
            self.axes[node], self.cuts[node] = axis, points[rows[mid], axis]
            left, right = 2 * node, 2 * node + 1
            rows_by_node[left], rows_by_node[right] = rows[:mid], rows[mid:]
            self.low[[left, right]], self.high[[left, right]] = (
                self.low[node],
                self.high[node],
            )
            self.high[left, axis] = self.low[right, axis] = self.cuts[node]
        self.leaf_rows = list(rows_by_node.values())

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes - self.n_leaves

    def leaves_within(
        self, query: np.ndarray, squared_radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves whose bounding boxes are within the radius, nearest first, and their squared distances."""
        nodes = np.ones(1, np.int64)
        distances = np.zeros(1)
        for _ in range(self.depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            deltas = query - query.clip(self.low[nodes], self.high[nodes])
            distances = np.einsum("nd,nd->n", deltas, deltas)
            nodes = nodes[distances <= squared_radius]
            distances = distances[distances <= squared_radius]
        order = np.argsort(distances)
        return nodes[order] - self.n_leaves, distances[order]

    def nearest_first(
        self, points: np.ndarray, query: np.ndarray, squared_radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances for the tree's `points` within the radius, nearest first.

        Leaves are visited lazily. A point is yielded once no unvisited leaf is closer to the query.
        """
        leaves, lower_bounds = self.leaves_within(query, squared_radius)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(leaves):
            next_leaves = leaves[n_visited : 4 * n_visited + 4]
            n_visited += len(next_leaves)
            new_rows = np.concatenate([self.leaf_rows[leaf] for leaf in next_leaves])
            deltas = points.take(new_rows, axis=0) - query
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("nd,nd->n", deltas, deltas))
            is_ready = distances <= (
                lower_bounds[n_visited] if n_visited < len(leaves) else squared_radius
            )
            order = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            if len(order):
                yield rows[order], distances[order]
            rows = rows[~is_ready]
            distances = distances[~is_ready]
