"""Incremental nearest-centroid search after a codebook update (Drake and Hamerly, 2012).

Each point tracks its nearest centroid, the ``b`` next-nearest candidates and ``b + 1`` ascending lower bounds on
distance. Bound ``j`` applies to every centroid except the nearest and the first ``j`` candidates, so the last (outer)
bound covers all untracked centroids. When centroids move, the bounds decrease by the distance moved. If the distance
to the assigned centroid is still below bound ``j``, only ``j`` candidates need checking. The whole codebook is
searched only when no bound passes this test.

Bounds are rounded down and compared with strict inequality. Any remaining cases, including ties, are resolved with
exact integer distances, so the result always matches an exhaustive search.
"""

from typing import NamedTuple

import numpy as np

from stargauge.llm.vectors import inner_products

MAX_ENTRIES = 256

# Safety margin, well above the relative error of a square root stored as float32.
_BOUND_MARGIN = 2.0**-20


class Closest(NamedTuple):
    """The nearest and next-nearest centroid indices (``entries``) and as many lower ``bounds``, one row per point."""

    entries: np.ndarray
    bounds: np.ndarray

    def resized(self, b: int) -> "Closest":
        """Resize to ``b`` candidates. The first truncated bound becomes the outer one; new columns repeat the last."""
        indices = np.arange(b + 1)
        return Closest(
            self.entries.take(indices, axis=1, mode="clip"),
            self.bounds.take(indices, axis=1, mode="clip"),
        )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute exact squared distances between corresponding integer points along the last axis."""
    diffs = points - others
    return np.einsum("...i,...i->...", diffs, diffs)


def search_exhaustive(points: np.ndarray, codebook: np.ndarray, b: int) -> Closest:
    """Compare each point with every centroid, breaking ties by lowest index."""
    sq_dists = squared_distances(points, 0)[:, None] + squared_distances(codebook, 0)
    sq_dists -= inner_products(points, 2 * codebook)
    if sq_dists.max(initial=0) < np.iinfo(np.int64).max // MAX_ENTRIES:
        keys = np.partition(
            sq_dists * MAX_ENTRIES + np.arange(len(codebook)),
            min(b + 1, len(codebook) - 1),
            axis=1,
        )
        order = np.sort(keys[:, : b + 2], axis=1) % MAX_ENTRIES
    else:
        order = np.argsort(sq_dists, axis=1, kind="stable")
    order = order.take(np.arange(b + 2), axis=1, mode="clip")
    return Closest(
        order[:, :-1].astype(np.uint8),
        _widen_lower_bounds(
            np.sqrt(np.take_along_axis(sq_dists, order[:, 1:], axis=1))
        ),
    )


def search_incremental(
    points: np.ndarray,
    previous: Closest,
    old_codebook: np.ndarray,
    codebook: np.ndarray,
) -> tuple[Closest, np.ndarray]:
    """Find the same nearest centroids as ``search_exhaustive``, using the previous bounds to prune the search.

    Also returns the index of the bound that resolved each point, or ``b + 1`` if none did.
    """
    entries = previous.entries.copy()
    b = previous.entries.shape[1] - 1
    shifts = _widen_upper_bounds(np.sqrt(squared_distances(codebook, old_codebook)))
    shifted_bounds = previous.bounds - np.column_stack(
        [shifts[entries[:, 1:]], np.full(len(points), shifts.max())]
    )
    bounds = _widen_lower_bounds(
        np.minimum.accumulate(shifted_bounds[:, ::-1], axis=1)[:, ::-1]
    )
    assigned_dists = _widen_upper_bounds(
        np.sqrt(squared_distances(points, codebook[entries[:, 0]]))
    )
    depths = np.count_nonzero(bounds <= assigned_dists[:, None], axis=1)

    for depth in range(1, b + 1):
        recheck_idx = np.flatnonzero(depths == depth)
        candidates = entries[recheck_idx, : depth + 1]
        sq_dists = squared_distances(points[recheck_idx, None], codebook[candidates])
        order = np.lexsort((candidates, sq_dists))
        entries[recheck_idx, : depth + 1] = np.take_along_axis(
            candidates, order, axis=1
        )
        tightened_bounds = _widen_lower_bounds(
            np.sqrt(np.take_along_axis(sq_dists, order[:, 1:], axis=1))
        )
        bounds[recheck_idx, :depth] = np.minimum(
            tightened_bounds, bounds[recheck_idx, depth, None]
        )
    fallback_idx = np.flatnonzero(depths > b)
    entries[fallback_idx], bounds[fallback_idx] = search_exhaustive(
        points[fallback_idx], codebook, b
    )
    return Closest(entries, bounds), depths


def _widen_upper_bounds(distances: np.ndarray) -> np.ndarray:
    return distances * (1 + _BOUND_MARGIN)


def _widen_lower_bounds(distances: np.ndarray) -> np.ndarray:
    return (np.maximum(distances, 0) * (1 - _BOUND_MARGIN)).astype("<f4")
