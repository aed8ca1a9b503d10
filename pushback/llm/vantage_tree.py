"""A vantage-point tree (Yianilos, SODA 1993) for batched maximum inner product search.

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the unit sphere with one
extra coordinate. There, a larger inner product with a query corresponds to a smaller Euclidean distance
(Bachrach et al., RecSys 2014).
"""

from dataclasses import dataclass

import numpy as np

# Rounding tolerances: absolute for distances on the sphere, and relative to the maximum possible for inner products.
_DISTANCE_SLACK, _PRODUCT_SLACK = 1e-6, 1e-12
_RESCORE_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class _Node:
    """A node covering rows `start:end`, whose distances from the parent's vantage point lie in `[low, high]`."""

    start: int
    end: int
    low: float
    high: float
    vantage: np.ndarray | None = None
    children: tuple["_Node", ...] = ()


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantagePointTree:
    """Recursively splits rows at the median distance from a vantage point until leaves hold at most `leaf_rows`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 256):
        norms = np.linalg.norm(vectors, axis=1)
        self.radius = norms.max()
        self._points = (
            np.column_stack([vectors, np.sqrt(self.radius**2 - norms**2)]) / self.radius
        )
        self._order = np.arange(len(ids))
        self._leaf_rows = leaf_rows
        self.root = self._build(0, len(ids), 0.0, 2.0)
        self.ids, self.vectors = ids[self._order], vectors[self._order]

    def _build(self, start: int, end: int, low: float, high: float) -> _Node:
        if end - start <= self._leaf_rows:
            return _Node(start, end, low, high)
        rows = self._order[start:end]
        points = self._points[rows]
        # A vantage point near the boundary gives a wider spread of distances than one near the center.
        vantage = points[np.argmin(points @ points[0])].copy()
        distances = _cosine_to_euclidean(points @ vantage)
        order = np.argsort(distances, kind="stable")
        rows[:], distances = rows[order], distances[order]
        mid = len(rows) // 2
        inner = self._build(start, start + mid, distances[0], distances[mid - 1])
        outer = self._build(start + mid, end, distances[mid], distances[-1])
        return _Node(start, end, low, high, vantage, (inner, outer))


class TopKSearch:
    """Finds the top `k` rows of a tree for each query, excluding rows with the query's own ID.

    `ids` and `scores` have one row per query, sorted by descending score and then ascending ID. Scores are padded with
    -inf if there are fewer than `k` results. A node is pruned for a query if its triangle inequality lower bound
    exceeds the distance to the k-th best row divided by `relaxation`, so 1 is exact and larger values prune more.
    `compared` counts the query-row pairs evaluated.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        norms = np.linalg.norm(queries, axis=1)
        self._directions = queries / norms[:, None]
        self._top_products = norms * tree.radius
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.compared = 0
        self._home = np.zeros(len(queries), np.int64)
        query_indices = np.arange(len(queries))
        self._descend(tree.root, query_indices)
        self._explore(tree.root, query_indices, np.zeros(len(queries)))

    def _descend(self, node: _Node, active: np.ndarray) -> None:
        """Route each query to its leaf and scan that leaf to get an initial pruning bound."""
        if not node.children:
            self._home[active] = node.start
            self._scan(node, active)
        elif len(active):
            inner, outer = node.children
            is_inner = (
                _cosine_to_euclidean(self._directions[active] @ node.vantage[:-1])
                <= inner.high
            )
            self._descend(inner, active[is_inner])
            self._descend(outer, active[~is_inner])

    def _explore(
        self, node: _Node, active: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        """Search a subtree, skipping queries whose distance `lower_bounds` allow it to be pruned."""
        search_radii = _cosine_to_euclidean(
            self.scores[active, -1] / self._top_products[active]
        )
        is_near = ~((lower_bounds - _DISTANCE_SLACK) * self._relaxation > search_radii)
        active = active[is_near]
        lower_bounds = lower_bounds[is_near]
        if not node.children:
            self._scan(node, active[self._home[active] != node.start])
        elif len(active):
            distances = _cosine_to_euclidean(
                self._directions[active] @ node.vantage[:-1]
            )
            for child in node.children:
                self._explore(
                    child,
                    active,
                    np.maximum.reduce(
                        [lower_bounds, child.low - distances, distances - child.high]
                    ),
                )

    def _scan(self, leaf: _Node, active: np.ndarray) -> None:
        """Select candidates by matrix multiplication, then rescore each individually so that equal vectors tie."""
        ids = self._tree.ids[leaf.start : leaf.end]
        vectors = self._tree.vectors[leaf.start : leaf.end]
        queries = self._queries[active]
        is_not_self = self._query_ids[active, None] != ids
        products = np.where(is_not_self, queries @ vectors.T, -np.inf)
        self.compared += products.size
        thresholds = self.scores[active, -1]
        if len(ids) > self._k and np.isneginf(thresholds).any():
            thresholds = np.maximum(
                thresholds, np.partition(products, -self._k)[:, -self._k]
            )
        query_indices, row_indices = np.nonzero(
            is_not_self
            & (
                products
                >= (thresholds - _PRODUCT_SLACK * self._top_products[active])[:, None]
            )
        )
        batch_size = max(_RESCORE_BATCH_VALUES // vectors.shape[1], 1)
        for start in range(0, len(query_indices), batch_size):
            batch_queries = query_indices[start : start + batch_size]
            batch_rows = row_indices[start : start + batch_size]
            self._offer(
                active[batch_queries],
                ids[batch_rows],
                (queries[batch_queries] * vectors[batch_rows]).sum(axis=1),
            )

    def _offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        unique_queries = np.unique(queries)
        query_indices = np.concatenate([np.repeat(unique_queries, self._k), queries])
        ids = np.append(self.ids[unique_queries], ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(self._k)
        ]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )
