"""A per-shard KD-tree, built within a single task, for maximum inner product search."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Box:
    """A KD-tree node with a tight bounding box and either two children or, for a leaf, its points."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    halves: tuple["Box", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None


class TopKAccumulator:
    """Tracks each query's top ``k`` ``(score, id)`` results among those that outrank its threshold."""

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(len(threshold_ids), np.int64)

    def beaten(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the scores that outrank their query's k-th result. Ties go to the smaller id."""
        kth_scores = self.scores[query_indices, -1]
        kth_ids = self.ids[query_indices, -1]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge any number of new results per query into the top k."""
        k = self.ids.shape[1]
        updated_queries, new_counts = np.unique(query_indices, return_counts=True)
        scores = np.concatenate([self.scores[updated_queries].ravel(), scores])
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids])
        order = np.lexsort(
            (
                ids,
                ~scores,
                np.concatenate([np.repeat(updated_queries, k), query_indices]),
            )
        )
        offsets = np.cumsum(new_counts + k) - (new_counts + k)
        top_indices = order[offsets[:, None] + np.arange(k)]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
        self.found[updated_queries] += new_counts

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every top-k result."""
        filled = np.arange(self.ids.shape[1]) < self.found[:, None]
        return np.nonzero(filled)[0], self.ids[filled], self.scores[filled]


def select_exact_dtype(points: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that represents the inner products of these integer vectors exactly."""
    max_abs_point, max_abs_query = (
        max(int(array.max()), -int(array.min()), 1) for array in (points, queries)
    )
    return (
        np.float64
        if max_abs_point * max_abs_query * points.shape[1] < 2**53
        else object
    )


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Box:
    """Recursively split at the median of the widest dimension until each leaf has at most ``leaf_size`` points."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_size:
        return Box(low, high, ids.min(), ids=ids, points=points)
    # Split equal points by id so that the search can prune those that would lose the tie-break.
    id_order = np.argsort(ids, kind="stable")
    order = id_order[np.argsort(points[id_order, np.argmax(high - low)], kind="stable")]
    children = tuple(
        build_tree(ids[indices], points[indices], leaf_size)
        for indices in np.array_split(order, 2)
    )
    return Box(low, high, ids.min(), children)


def search(
    root: Box,
    queries: np.ndarray,
    top_k: TopKAccumulator,
    excluded_ids: np.ndarray | None = None,
) -> int:
    """Update ``top_k`` with the tree's best matches and return the number of scores computed.

    All queries share one best-first traversal. A node is pruned for a query when its upper bound cannot
    outrank that query's k-th result. ``excluded_ids`` gives one id per query to skip.
    """
    positive = np.maximum(queries, 0)
    negative = np.minimum(queries, 0)
    heap, tie_breaker, num_scored = [], count(), 0

    def push_node(node: Box, query_indices: np.ndarray) -> None:
        bounds = _as_scores(
            positive[query_indices] @ node.high + negative[query_indices] @ node.low
        )
        heapq.heappush(
            heap,
            (
                -int(bounds.max()),
                node.least_id,
                next(tie_breaker),
                node,
                query_indices,
                bounds,
            ),
        )

    push_node(root, np.arange(len(queries)))
    while heap:
        *_, node, query_indices, bounds = heapq.heappop(heap)
        query_indices = query_indices[
            top_k.beaten(query_indices, bounds, node.least_id)
        ]
        if not len(query_indices):
            continue
        for child in node.halves:
            push_node(child, query_indices)
        if not node.halves:
            scores = _as_scores(queries[query_indices] @ node.points.T)
            is_better = top_k.beaten(query_indices[:, None], scores, node.ids)
            if excluded_ids is not None:
                is_better &= node.ids != excluded_ids[query_indices, None]
            rows, columns = np.nonzero(is_better)
            top_k.admit(query_indices[rows], scores[rows, columns], node.ids[columns])
            num_scored += scores.size
    return num_scored


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, LOWEST, HIGHEST) if products.dtype == object else products
    ).astype(np.int64)
