"""Random-projection forest index over the vectors of one shard, with batched search."""

import numpy as np

# Each step pops about leaf_budget / _STEPS_PER_BUDGET nodes, so a search takes only a few dozen array operations.
_STEPS_PER_BUDGET = 8
_REFINEMENTS = 2


class ProjectionForest:
    """Balanced trees that split each node at the median projection onto a direction seeded by two random points.

    Nodes use binary heap numbering, one tree after another. An extra coordinate gives all points the same norm, which
    reduces maximum inner product search to finding the smallest angle (Bachrach et al., RecSys 2014).
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, rng: np.random.Generator
    ):
        points = vectors / np.abs(vectors).max()
        squared_norms = np.square(points).sum(axis=1)
        points = np.c_[points, np.sqrt(squared_norms.max() - squared_norms)].astype(
            np.float32
        )
        self.count = len(points)
        self.leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        self.normals = np.zeros((trees, self.leaves, points.shape[1]), np.float32)
        self.offsets = np.zeros((trees, self.leaves), np.float32)
        self.radius = np.sqrt(squared_norms.max())
        self.members = np.stack(
            [self._grow(tree_idx, points, rng) for tree_idx in range(trees)]
        )

    @property
    def all_leaves(self) -> int:
        return self.offsets.size

    def _grow(
        self, tree_idx: int, points: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Build one tree, splitting a whole level at a time. Pad with repeated points so all leaves have the same size."""
        members = np.resize(
            rng.permutation(self.count),
            (1, -(-self.count // self.leaves) * self.leaves),
        )
        while (num_nodes := len(members)) < self.leaves:
            members, child_size = rng.permuted(members, axis=1), members.shape[1] // 2
            node_points = points.take(members, axis=0)
            normals = node_points[:, 0] - node_points[:, 1]
            for _ in range(_REFINEMENTS):
                # Align the normal with the line between the two halves' centroids to avoid splitting clusters.
                projections = np.matvec(node_points, normals)
                normals = np.vecmat(
                    np.sign(projections - _row_medians(projections)[:, None]),
                    node_points,
                )
            normals /= np.maximum(
                np.linalg.norm(normals, axis=1, keepdims=True),
                np.finfo(np.float32).tiny,
            )
            projections = np.matvec(node_points, normals)
            self.normals[tree_idx, num_nodes : 2 * num_nodes] = normals
            self.offsets[tree_idx, num_nodes : 2 * num_nodes] = _row_medians(
                projections
            )
            members = np.take_along_axis(
                members, np.argpartition(projections, child_size, axis=1), axis=1
            ).reshape(-1, child_size)
        return members

    def candidates(self, queries: np.ndarray, leaf_budget: int) -> np.ndarray:
        """Return a boolean mask per query of the points in roughly the first ``leaf_budget`` leaves of a best-first search.

        Each query's priority queue holds the unexpanded nodes of all trees. A node's priority is the query's minimum
        signed margin over its ancestor splits, which is negative if the query is on the opposite side of any of them.
        """
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        queries = queries * (
            self.radius / np.linalg.norm(queries, axis=1, keepdims=True)
        )
        queries = np.c_[queries, np.zeros(len(queries))].astype(np.float32)
        nodes = np.tile(
            np.arange(len(self.normals), dtype=np.int32) * 2 * self.leaves + 1,
            (len(queries), 1),
        )
        priorities = np.full(nodes.shape, np.inf, np.float32)
        candidate_mask = np.zeros((len(queries), self.count), bool)
        leaves_visited = np.zeros(len(queries), np.int64)
        # Reshape to one row per split or leaf so ``take`` copies whole rows, which is several times faster than indexing.
        normals = self.normals.reshape(self.all_leaves, -1)
        members = self.members.reshape(self.all_leaves, -1)
        query_indices = np.arange(len(queries))
        while (is_active := leaves_visited < min(leaf_budget, self.all_leaves)).any():
            if not is_active.all():
                query_indices = query_indices[is_active]
                queries = queries[is_active]
                leaves_visited = leaves_visited[is_active]
                nodes = nodes[is_active]
                priorities = priorities[is_active]
            num_to_pop = min(leaf_budget // _STEPS_PER_BUDGET + 1, nodes.shape[1])
            row_starts = np.arange(0, nodes.size, nodes.shape[1])[:, None]
            top_indices = (
                row_starts
                + np.argpartition(priorities, -num_to_pop, axis=1)[:, -num_to_pop:]
            )
            popped = nodes.take(top_indices)
            priority = priorities.take(top_indices)
            tree_idx, node_idx = np.divmod(popped, 2 * self.leaves)
            is_leaf = node_idx >= self.leaves
            flat_idx = (tree_idx - is_leaf) * self.leaves + node_idx
            is_new_leaf = is_leaf & (priority > -np.inf)
            num_new_leaves = is_new_leaf.sum(axis=1)
            candidate_mask.put(
                np.repeat(query_indices * self.count, num_new_leaves)[:, None]
                + members.take(flat_idx[is_new_leaf], axis=0),
                True,
            )
            leaves_visited += num_new_leaves
            priority[is_leaf], node_idx[is_leaf], flat_idx[is_leaf] = -np.inf, 0, 0
            margins = np.matvec(
                normals.take(flat_idx, axis=0), queries
            ) - self.offsets.take(flat_idx)
            nodes.put(top_indices, popped + node_idx)
            priorities.put(top_indices, np.minimum(priority, -margins))
            nodes = np.c_[nodes, popped + node_idx + ~is_leaf]
            priorities = np.c_[priorities, np.minimum(priority, margins)]
        return candidate_mask


def _row_medians(values: np.ndarray) -> np.ndarray:
    """Return the median of each even-length row. NumPy's SIMD sort is faster than ``np.median``."""
    sorted_values = np.sort(values, axis=1)
    mid = values.shape[1] // 2
    return (sorted_values[:, mid - 1] + sorted_values[:, mid]) / 2
