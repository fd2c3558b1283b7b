"""Task-local construction and search for a geometric near-neighbor access tree (GNAT; Brin, 1995).

The inner product is not a metric, so vectors are lifted onto the unit sphere by adding one coordinate (Bachrach et
al., 2014). A higher score then means a smaller angle to the query, and a score window maps to an annulus around it.

Each node assigns its rows to the nearest of several split points. Each split point stores its range of distances to
every sibling subtree. By the triangle inequality, these ranges bound a query's distance to a subtree, which is pruned
if the bounds overlap none of the query's annuli. Angles are used only for pruning; leaves are scored with exact
integer arithmetic.
"""

import io
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from stargauge.llm.vectors import inner_products

# Well above the rounding error of an angle, which is largest near 0 and pi.
_DISTANCE_TOLERANCE = 1e-5

# If one subtree would get more than this fraction of a node's rows (e.g. due to duplicates), split them evenly instead.
_MAX_IMBALANCE = 0.9


def lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` onto the unit sphere by adding one coordinate."""
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def angular_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise angular distances between two sets of unit vectors."""
    return np.arccos(np.clip(points @ others.T, -1, 1))


def select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select ``count`` points by greedy farthest-point sampling."""
    distances = angular_distances(points, points)
    selected = [0]
    while len(selected) < count:
        selected.append(distances[selected].min(axis=0).argmax())
    return points[selected]


class GnatNode(NamedTuple):
    """Split points, with the ``nearest`` and ``farthest`` distance from each one (row) to each subtree (column)."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def reach(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's nearest split index, and lower and upper bounds on its distance to each subtree."""
        split_dists = angular_distances(points, self.splits)
        min_dists = np.zeros_like(split_dists)
        max_dists = np.full_like(split_dists, np.pi)
        for distance, nearest, farthest in zip(
            split_dists.T[..., None], self.nearest, self.farthest, strict=True
        ):
            min_dists = np.maximum(
                min_dists, np.maximum(distance - farthest, nearest - distance)
            )
            max_dists = np.minimum(max_dists, distance + farthest)
        return (
            split_dists.argmin(axis=1),
            min_dists - _DISTANCE_TOLERANCE,
            max_dists + _DISTANCE_TOLERANCE,
        )


class Rows(NamedTuple):
    """Integer vectors, each with an id and a label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Rows":
        """Return the rows at the given indices."""
        return Rows(*[column[indices] for column in self])


class TopKRangeSearch:
    """Tracks the top ``k`` rows found so far in each score window of each query.

    Once a window holds ``k`` rows, its lower bound rises to the worst of their scores, which narrows its annulus.
    Until then, empty slots hold a sentinel score just below the window.
    """

    def __init__(
        self,
        queries: Rows,
        lows: np.ndarray,
        highs: np.ndarray,
        radius: float,
        k: int = 1,
    ) -> None:
        self.queries = queries
        self._lows = lows
        self._highs = highs
        norms = np.maximum(np.linalg.norm(queries.vectors, axis=1, keepdims=True), 1)
        self.points = np.pad(queries.vectors / norms, [(0, 0), (0, 1)])
        self._top_scores = norms * radius
        self._scores = np.repeat(lows[..., None] - 1, k, axis=2)
        self._ids = np.full_like(self._scores, np.iinfo(np.int64).min)

    def meets(
        self, query_idx: np.ndarray, min_dists: np.ndarray, max_dists: np.ndarray
    ) -> np.ndarray:
        """Check whether each query's distance range intersects any of its annuli."""
        lows = np.maximum(self._scores[query_idx, :, -1], self._lows[query_idx])
        highs = self._highs[query_idx]
        inner, outer = (
            np.arccos(np.clip(score / self._top_scores[query_idx], -1, 1))
            for score in (highs, lows)
        )
        return (
            (lows <= highs)
            & (min_dists[:, None] <= outer)
            & (max_dists[:, None] >= inner)
        ).any(axis=1)

    def offer(self, query_idx: np.ndarray, leaf: Rows, same_label: bool) -> None:
        """Score a leaf against the given queries and update their top-k results.

        A row is eligible if its id differs from the query's and its label matches (if ``same_label``) or differs.
        """
        scores = inner_products(self.queries.vectors[query_idx], leaf.vectors)
        query_pos, row = np.nonzero(
            scores >= self._scores[query_idx, :, -1].min(axis=1, keepdims=True)
        )
        query = query_idx[query_pos]
        eligible = ((self.queries.labels[query] == leaf.labels[row]) == same_label) & (
            self.queries.ids[query] != leaf.ids[row]
        )
        query = query[eligible]
        score = scores[query_pos, row][eligible, None]
        row_id = leaf.ids[row][eligible, None]
        worst_score = self._scores[query, :, -1]
        worst_id = self._ids[query, :, -1]
        is_better = (score > worst_score) | (
            (score == worst_score) & (row_id < worst_id)
        )
        hit, window = np.nonzero(is_better & (score <= self._highs[query]))
        if len(hit):
            self._admit(
                query[hit] * self._lows.shape[1] + window, score[hit, 0], row_id[hit, 0]
            )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, window index, row id and score of each match."""
        found = self._scores >= self._lows[..., None]
        return *np.nonzero(found)[:2], self._ids[found], self._scores[found]

    def _admit(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self._scores.shape[2]
        updated_windows = np.unique(windows)
        best_scores = self._scores.reshape(-1, k)
        best_ids = self._ids.reshape(-1, k)
        windows = np.append(windows, np.repeat(updated_windows, k))
        scores = np.append(scores, best_scores[updated_windows])
        ids = np.append(ids, best_ids[updated_windows])
        order = np.lexsort((ids, -scores, windows))
        top_k_idx = order[
            np.searchsorted(windows[order], updated_windows)[:, None] + np.arange(k)
        ]
        best_scores[updated_windows], best_ids[updated_windows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


class Tree(NamedTuple):
    """A GNAT stored as rows in leaf order, a list of nodes, and each node's ``branches``.

    A branch is ``(start row, exclusive end row, child node index)``. Leaves use 0, the root, as their child index.
    """

    rows: Rows
    nodes: list[GnatNode]
    branches: np.ndarray

    @classmethod
    def build(cls, rows: Rows, radius: float, arity: int, leaf_size: int) -> "Tree":
        """Partition rows until each leaf fits ``leaf_size``. Split points are chosen from ``3 * arity`` random rows."""
        points = lift_to_sphere(rows.vectors, radius)
        order = np.arange(len(rows.ids))
        rng = np.random.default_rng(0)
        spans, nodes, branches = [(0, len(order))], [], []
        for start, end in spans:
            row_idx = order[start:end]
            splits = select_farthest_points(
                points[rng.choice(row_idx, 3 * arity)], arity
            )
            distances = angular_distances(points[row_idx], splits)
            assignments = distances.argmin(axis=1)
            sort_idx = np.lexsort((distances.min(axis=1), assignments))
            offsets = np.searchsorted(assignments[sort_idx], np.arange(arity + 1))
            if np.diff(offsets).max() > _MAX_IMBALANCE * len(row_idx):
                offsets = np.arange(arity + 1) * len(row_idx) // arity
            order[start:end] = row_idx[sort_idx]

            subtree_dists = np.split(distances[sort_idx], offsets[1:-1])
            nearest = np.column_stack(
                [dists.min(axis=0, initial=np.inf) for dists in subtree_dists]
            )
            farthest = np.column_stack(
                [dists.max(axis=0, initial=-np.inf) for dists in subtree_dists]
            )
            nodes.append(GnatNode(splits, nearest, farthest))
            for child_start, child_end in zip(
                start + offsets[:-1], start + offsets[1:], strict=True
            ):
                branches.append(
                    (
                        child_start,
                        child_end,
                        len(spans) if child_end - child_start > leaf_size else 0,
                    )
                )
                if child_end - child_start > leaf_size:
                    spans.append((child_start, child_end))
        return cls(
            rows.take(order), nodes, np.reshape(branches, (len(nodes), arity, 3))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Tree":
        """Deserialize a tree written by ``to_bytes``."""
        ids, labels, vectors, *node_arrays, branches = np.load(
            io.BytesIO(data)
        ).values()
        return cls(
            Rows(ids, labels, vectors), list(map(GnatNode, *node_arrays)), branches
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree as a NumPy archive, downcasting vectors to the smallest dtype that fits."""
        ids, labels, vectors = self.rows
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        np.savez(
            buffer := io.BytesIO(),
            ids,
            labels,
            downcast_vectors,
            *zip(*self.nodes, strict=True),
            self.branches,
        )
        return buffer.getvalue()

    def leaves(
        self, search: TopKRangeSearch, query_idx: np.ndarray, node: int = 0
    ) -> Iterator[tuple[np.ndarray, Rows]]:
        """Yield ``(query indices, leaf rows)`` for each leaf that those queries cannot prune.

        Each query visits the subtree of its nearest split point first, so matches found there narrow its annuli
        before the sibling subtrees are checked.
        """
        nearest_splits, min_dists, max_dists = self.nodes[node].reach(
            search.points[query_idx]
        )
        for is_nearest, (branch, (start, end, child)) in product(
            (True, False), enumerate(self.branches[node])
        ):
            subset = np.flatnonzero((nearest_splits == branch) == is_nearest)
            active = query_idx[subset][
                search.meets(
                    query_idx[subset],
                    min_dists[subset, branch],
                    max_dists[subset, branch],
                )
            ]
            if len(active) and child:
                yield from self.leaves(search, active, child)
            elif len(active):
                yield active, self.rows.take(slice(start, end))
