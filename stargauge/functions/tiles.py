"""Top-k neighbor selection within a tile: one page of a user's requests crossed with one page of their history.

The sums for all pairs in a tile are six matrix products over the packed raters, which is far faster in NumPy than as
a join. The formulas mirror ``functions.similarity`` operation for operation, so both produce identical doubles.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from stargauge.functions.numbers import DOUBLE_INTEGRAL_THRESHOLD
from stargauge.functions.similarity import ROUNDING_ERROR_PER_TERM, SUM_COLUMNS
from stargauge.settings import SIMILARITY_DECIMALS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_CANDIDATES_SCHEMA = "user long, business long, neighbor long, rating double, gap double, n_common long, correlation double"

_ROUNDING_SCALE = 10.0**SIMILARITY_DECIMALS
_RATER_BATCH_SIZE = 256


class _Packed(NamedTuple):
    """Packed ratings for one side of a tile, sorted by rater. ``places`` holds each rating's business row index."""

    raters: np.ndarray
    places: np.ndarray
    stars: np.ndarray

    @classmethod
    def of(cls, side: pa.Table, other_side: pa.Table) -> "_Packed":
        raters, stars = (
            pc.list_flatten(side[name]).to_numpy() for name in ("raters", "stars")
        )
        business_idx = np.repeat(
            np.arange(len(side)), pc.list_value_length(side["raters"]).fill_null(0)
        )
        common_idx = np.flatnonzero(
            np.isin(raters, pc.list_flatten(other_side["raters"]).to_numpy())
        )
        order = common_idx[np.argsort(raters[common_idx])]
        return cls(raters[order], business_idx[order], stars[order])

    def dense(self, rater_batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's business indices and business-by-rater matrices of indicators, stars and squared stars."""
        span = slice(
            self.raters.searchsorted(rater_batch[0]),
            self.raters.searchsorted(rater_batch[-1], "right"),
        )
        (business_idx, rows), stars = (
            np.unique(self.places[span], return_inverse=True),
            self.stars[span],
        )
        powers = np.zeros((3, len(business_idx), len(rater_batch)))
        # Replace infinite squares, which would produce NaN (inf * 0) for pairs that do not share this rater.
        powers[:, rows, rater_batch.searchsorted(self.raters[span])] = np.nan_to_num(
            [stars**0, stars, stars * stars]
        )
        return business_idx, powers


def select_tile_top_k(
    tile: pa.Table, k: int, min_overlaps: Sequence[int], gap_scale: float
) -> pa.Table:
    """Return the candidates in each request's top ``k`` for any of ``min_overlaps``, as ``TOP_CANDIDATES_SCHEMA``.

    A tile has three row types. Request rows have a ``business`` and history rows a ``neighbor``, each with its mean
    and packed ``raters`` and ``stars``. Rows that have both hold that pair's ``SUM_COLUMNS`` over unpacked ratings.
    """
    requests = tile.filter(pc.is_null(tile["neighbor"]))
    pair_sums = tile.filter(pc.is_valid(tile["n_common"]))
    history = tile.filter(pc.is_null(tile["business"])).sort_by(
        [("rating", "descending"), ("neighbor", "ascending")]
    )
    pair_idx = [
        pc.index_in(pair_sums[key], side[key]).to_numpy()
        for key, side in [("business", requests), ("neighbor", history)]
    ]
    with np.errstate(all="ignore"):
        sums = _compute_packed_sums(requests, history)
        sums[:, *pair_idx] += np.array(
            [pair_sums[name].to_numpy() for name in SUM_COLUMNS]
        )
        correlation = pearson_correlations(sums)
        gap = gap_similarities(
            requests["business_mean"].to_numpy()[:, None],
            history["neighbor_mean"].to_numpy(),
            gap_scale,
        )
    top_k_masks = [
        _top_k_mask(np.where(sums[0] >= min_overlap, correlation, gap), k)
        for min_overlap in min_overlaps
    ]
    rows, columns = np.nonzero(np.logical_or.reduce(top_k_masks))
    return pa.table(
        {name: requests[name].take(rows) for name in ("user", "business")}
        | {name: history[name].take(columns) for name in ("neighbor", "rating")}
        | {
            "gap": gap[rows, columns],
            "n_common": sums[0, rows, columns].astype(np.int64),
        }
        | {"correlation": correlation[rows, columns]}
    )


def pearson_correlations(sums: np.ndarray) -> np.ndarray:
    """Compute ``similarity.pearson`` on NumPy arrays of the six ``SUM_COLUMNS``."""
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    tolerance = n * ROUNDING_ERROR_PER_TERM * n
    denominator = np.sqrt(scaled_var_x * scaled_var_y)
    correlation = (n * sum_xy - sum_x * sum_y) / denominator
    is_defined = (
        (scaled_var_x > tolerance * sum_xx)
        & (scaled_var_y > tolerance * sum_yy)
        & (denominator > 0)
        & ~np.isnan(correlation)
    )
    return _round_similarities(np.where(is_defined, correlation, 0).clip(-1, 1))


def gap_similarities(
    means_a: np.ndarray, means_b: np.ndarray, scale: float
) -> np.ndarray:
    """Compute ``similarity.gap_similarity`` on NumPy arrays of means."""
    return _round_similarities((scale - np.abs(means_a - means_b)) / scale)


def _round_similarities(values: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(values) * _ROUNDING_SCALE
    return np.where(
        magnitudes < DOUBLE_INTEGRAL_THRESHOLD,
        np.copysign(np.floor(magnitudes + 0.5), values) / _ROUNDING_SCALE + 0.0,
        values,
    )


def _compute_packed_sums(requests: pa.Table, history: pa.Table) -> np.ndarray:
    sums = np.zeros((len(SUM_COLUMNS), len(requests), len(history)))
    left = _Packed.of(requests, history)
    right = _Packed.of(history, requests)
    raters = np.unique(left.raters)
    for start in range(0, len(raters), _RATER_BATCH_SIZE):
        rows, (has_x, x, xx) = left.dense(raters[start : start + _RATER_BATCH_SIZE])
        columns, (has_y, y, yy) = right.dense(raters[start : start + _RATER_BATCH_SIZE])
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (xx, has_y),
            (has_x, yy),
            (x, y),
        ]
        for total, (left_factor, right_factor) in zip(sums, factors, strict=True):
            total[np.ix_(rows, columns)] += left_factor @ right_factor.T
    return sums


def _top_k_mask(similarity: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` values, breaking ties by lowest index. Non-positive values all tie."""
    n_columns = similarity.shape[1]
    if n_columns <= k:
        return np.ones(similarity.shape, bool)
    sort_key = np.rint(np.fmax(similarity, 0) * _ROUNDING_SCALE).astype(
        np.int64
    ) * n_columns - np.arange(n_columns)
    return sort_key >= np.partition(sort_key, -k, axis=1)[:, -k, None]
