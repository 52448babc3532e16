"""Per-shard KD-tree (Friedman, Bentley and Finkel, 1977) for maximum inner product search.

The tree is complete: node `i` has children `2i + 1` and `2i + 2`, and the second half of the nodes
are leaves. Each node stores the minimum bounding box of its vectors. The inner product with the box
corner furthest in the query's direction is an upper bound on the score of any vector in the node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennytrail.llm.arrays import padded_matrix

NODE_SCHEMA = (
    "node int, low array<long>, high array<long>, ids array<long>, points array<long>"
)

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def median_splits(
    points: np.ndarray, depth: int
) -> tuple[list[np.ndarray], list[int], list[int]]:
    """Return the row indices under each node, and each internal node's split axis and median.

    Nodes split on the axis with the highest variance. Requires at least one point per leaf.
    """
    node_rows = [np.arange(len(points))]
    axes = []
    medians = []
    for node in range(2**depth - 1):
        rows = node_rows[node]
        mid = len(node_rows[node]) // 2
        axis = int(points[rows].var(axis=0).argmax())
        rows = rows[np.argpartition(points[rows, axis], mid)]
        node_rows += [rows[:mid], rows[mid:]]
        axes.append(axis)
        medians.append(int(points[rows[mid], axis]))
    return node_rows, axes, medians


def build(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> pa.Table:
    """Build a KD-tree with one `NODE_SCHEMA` row per node. Only leaves store ids and points."""
    node_rows, axes, _ = median_splits(
        points, ((len(points) - 1) // leaf_rows).bit_length()
    )
    stored_rows = [
        rows if node >= len(axes) else rows[:0] for node, rows in enumerate(node_rows)
    ]
    node_data = {
        "low": [points[rows].min(axis=0) for rows in node_rows],
        "high": [points[rows].max(axis=0) for rows in node_rows],
        "ids": [ids[rows] for rows in stored_rows],
        "points": [points[rows].ravel() for rows in stored_rows],
    }
    columns = {
        name: pa.array(values, pa.list_(pa.int64()))
        for name, values in node_data.items()
    }
    return pa.table({"node": np.arange(len(node_rows), dtype=np.int32), **columns})


class BestFirstSearch:
    """Best-first search of one tree, vectorised over a batch of queries.

    Each query keeps a priority queue of nodes by upper bound, and its current top `k` results.
    These start as placeholders at its threshold, a score already met by `k` results elsewhere.
    """

    def __init__(
        self,
        nodes: pa.Table,
        queries: np.ndarray,
        query_ids: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> None:
        nodes, width = nodes.sort_by("node"), queries.shape[1]
        leaves = nodes[len(nodes) // 2 :]
        sizes = pc.list_value_length(leaves["ids"]).to_numpy()
        boxes = np.hstack(
            [padded_matrix(nodes[name], width) for name in ("low", "high")]
        )
        points = padded_matrix(leaves["points"], sizes.max() * width).reshape(
            len(sizes), -1, width
        )
        # Doubles hold integers exactly only up to 2^53, so use Python ints for larger scores.
        max_abs_score = (
            np.abs(queries, dtype=float).max()
            * np.abs(boxes, dtype=float).max()
            * width
        )
        dtype = float if max_abs_score < 2**52 else object
        self._queries = queries.astype(dtype)
        self._boxes = boxes.astype(dtype)
        self._points = points.astype(dtype)
        self._by_sign = np.hstack(
            [np.minimum(queries, 0), np.maximum(queries, 0)]
        ).astype(dtype)
        self._leaf_ids = padded_matrix(leaves["ids"], sizes.max())
        self._own_ids = query_ids
        self._is_filled = np.arange(sizes.max()) < sizes[:, None]
        self._scores = np.repeat(thresholds[:, None], k, axis=1)
        self._ids = np.full(self._scores.shape, HIGHEST)
        self._is_found = np.zeros(self._scores.shape, dtype=bool)
        self.leaves_read = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's index in the batch, the vector id and the score for each result."""
        first_leaf = len(self._boxes) // 2
        active = np.arange(len(self._queries))
        queue = np.full((len(active), len(self._boxes)), -np.inf)
        queue[:, 0] = self._bounds(active, np.zeros_like(active))
        while len(active):
            node = queue[active].argmax(axis=1)
            can_improve = queue[active, node] >= self._scores[active, -1]
            active = active[can_improve]
            node = node[can_improve]
            queue[active, node] = -np.inf
            is_internal = node < first_leaf
            for child in (2 * node[is_internal] + 1, 2 * node[is_internal] + 2):
                queue[active[is_internal], child] = self._bounds(
                    active[is_internal], child
                )
            self._read(active[~is_internal], node[~is_internal] - first_leaf)
        result_idx = self._is_found.nonzero()
        return result_idx[0], self._ids[result_idx], self._scores[result_idx]

    def _bounds(self, query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _as_long((self._by_sign[query_idx] * self._boxes[nodes]).sum(axis=1))

    def _read(self, query_idx: np.ndarray, leaves: np.ndarray) -> None:
        """Score each query against its leaf and merge candidates that beat or tie its k-th result."""
        self.leaves_read += len(leaves)
        ids = self._leaf_ids[leaves]
        scores = np.empty_like(ids)
        for leaf in np.unique(leaves):
            in_leaf = leaves == leaf
            scores[in_leaf] = _as_long(
                self._queries[query_idx[in_leaf]] @ self._points[leaf].T
            )
        kth_score = self._scores[query_idx, -1:]
        kth_id = self._ids[query_idx, -1:]
        is_candidate = (scores > kth_score) | (scores == kth_score) & (ids <= kth_id)
        is_candidate &= self._is_filled[leaves] & (
            ids != self._own_ids[query_idx, None]
        )
        self._merge(
            query_idx[is_candidate.nonzero()[0]],
            scores[is_candidate],
            ids[is_candidate],
        )

    def _merge(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        changed = np.unique(query_idx)
        k = self._scores.shape[1]
        is_found = np.append(
            np.ones(len(query_idx), dtype=bool), self._is_found[changed]
        )
        scores = np.append(scores, self._scores[changed])
        ids = np.append(ids, self._ids[changed])
        query_idx = np.append(query_idx, changed.repeat(k))
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
        ]
        self._scores[changed], self._ids[changed] = scores[top_k], ids[top_k]
        self._is_found[changed] = is_found[top_k]


def _as_long(values: np.ndarray) -> np.ndarray:
    return (values.clip(LOWEST, HIGHEST) if values.dtype == object else values).astype(
        np.int64
    )
