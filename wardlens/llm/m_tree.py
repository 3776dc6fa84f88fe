"""An M-tree for best-first maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and augmented with one
coordinate that puts them on the unit sphere. For a query with 0 in that coordinate, a larger inner
product means a smaller Euclidean distance, and the triangle inequality applies (Ciaccia, Patella
and Zezula, 1997; Bachrach et al., 2014). Distances are only used to prune; scores are exact integers.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

PAGE_SIZE = 256

# Added to the search radius. It is far above any rounding error on the unit sphere.
_EPSILON = 1e-6

# A float64 inner product is exact when the product of the norms is below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry has a row index, parent distance, covering radius and child page.

    Leaf entries have no children and a covering radius of 0.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray | float
    children: list["Page"]


class MTree:
    """An M-tree bulk-loaded from ``ids`` and ``vectors``. ``computed`` counts vector comparisons."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ):
        self.ids = ids
        self.vectors = vectors
        self.page_size = max(page_size, 2)
        self.computed = 0
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = max(norms.max(), 1.0)
        extra_coord = np.sqrt(1 - (norms / self.scale) ** 2)
        self.points = np.column_stack([vectors / self.scale, extra_coord])
        all_rows = np.arange(len(ids))
        root_dists = self._distances(all_rows, self.points[0])
        self.root = self._load(all_rows, root_dists, np.random.default_rng(0))

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - point, axis=1)

    def _load(
        self, rows: np.ndarray, parent_dists: np.ndarray, rng: np.random.Generator
    ) -> Page:
        """Recursively partition rows by nearest sampled pivot until each group fits in a page."""
        if len(rows) <= self.page_size:
            return Page(rows, parent_dists, 0.0, [])
        fanout = min(2 * len(rows) // self.page_size, self.page_size)
        pivots = rng.choice(rows, fanout, replace=False)
        nearest = (self.points[rows] @ self.points[pivots].T).argmax(axis=1)
        groups = [(pivots[i], rows[nearest == i]) for i in np.unique(nearest)]
        if max(len(group) for _, group in groups) > 0.9 * len(rows):
            # Duplicate vectors cannot be separated by distance, so fall back to an even split.
            sorted_rows = rows[
                np.argsort(self._distances(rows, self.points[pivots[0]]))
            ]
            groups = [
                (group[0], group) for group in np.array_split(sorted_rows, fanout)
            ]

        group_dists = [
            self._distances(group, self.points[row]) for row, group in groups
        ]
        children = [
            self._load(group, dists, rng)
            for (_, group), dists in zip(groups, group_dists)
        ]
        pivots = np.array([row for row, _ in groups])
        order = np.argsort(rows)
        pivot_idx = order[np.searchsorted(rows, pivots, sorter=order)]
        return Page(
            pivots,
            parent_dists[pivot_idx],
            np.array([dists.max() for dists in group_dists]),
            children,
        )

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, score_bound: float
    ) -> np.ndarray:
        if score_bound < _EXACT_DOUBLE_LIMIT:
            return (self.vectors.take(rows, 0) @ query).astype(np.int64)
        to_bigint = np.frompyfunc(int, 1, 1)
        return to_bigint(self.vectors.take(rows, 0)) @ to_bigint(query)

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, omitting ``exclude_id``. Ties go to smaller ids."""
        norm = max(np.linalg.norm(query), 1.0)
        point = np.append(query / norm, 0.0)
        ids = scores = np.empty(0, np.int64)
        radius = np.inf
        kth_score = -np.inf
        tiebreaker = count()

        queue = [
            (0.0, next(tiebreaker), np.linalg.norm(point - self.points[0]), self.root)
        ]
        while queue and queue[0][0] <= radius:
            _, _, parent_dist, page = heappop(queue)
            # Prune entries using the stored distances before reading their vectors.
            candidates = np.flatnonzero(
                abs(parent_dist - page.parent_distances) - page.radii <= radius
            )
            rows = page.rows[candidates]
            self.computed += len(rows)
            if page.children:
                distances = self._distances(rows, point)
                for i, distance, bound in zip(
                    candidates, distances, distances - page.radii[candidates]
                ):
                    if bound <= radius:
                        heappush(
                            queue,
                            (
                                float(bound),
                                next(tiebreaker),
                                distance,
                                page.children[i],
                            ),
                        )
                continue

            leaf_scores = self._scores(rows, query, self.scale * norm)
            hits = np.flatnonzero(leaf_scores >= kth_score)
            hits = hits[self.ids[rows[hits]] != exclude_id]
            if len(hits):
                ids = np.append(ids, self.ids[rows[hits]])
                scores = np.append(scores, leaf_scores[hits])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    kth_score = scores[-1]
                    squared_radius = (
                        point @ point + 1 - 2 * (kth_score / (self.scale * norm))
                    )
                    radius = max(squared_radius, 0.0) ** 0.5 + _EPSILON
        return ids, scores
