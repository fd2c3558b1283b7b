"""Similarity measures for pairs of businesses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.numbers import round_half_away
from stargauge.settings import SIMILARITY_DECIMALS

SUM_COLUMNS = ("n_common", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")

# Upper bound on the relative error that each term adds to a difference of floating-point sums.
ROUNDING_ERROR_PER_TERM = 2.0**-51


def pair_key(left: Column, right: Column) -> dict[str, Column]:
    """Return the canonical key columns ``a`` and ``b`` of an unordered pair, smaller value first."""
    return {"a": F.least(left, right), "b": F.greatest(left, right)}


def pearson_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return the contribution of one common rater's ratings ``x`` and ``y`` to each of the ``SUM_COLUMNS``."""
    return dict(zip(SUM_COLUMNS, [F.lit(1), x, y, x * x, y * y, x * y], strict=True))


def sum_pearson_terms() -> list[Column]:
    """Return aggregate expressions that sum ``pearson_terms`` or their partial sums."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def pearson() -> Column:
    """Compute the Pearson correlation from the ``SUM_COLUMNS``, returning 0 if either side is constant.

    Sums of whole and half stars are exact, so uncorrelated pairs yield exactly 0. Spark's ``corr`` leaves
    floating-point noise that could be mistaken for a positive similarity, and fails on a constant side. For
    ratings such as 3.7, a variance within the rounding error of the sums is treated as zero.
    """
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = map(F.col, SUM_COLUMNS)
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    tolerance = n * ROUNDING_ERROR_PER_TERM * n
    both_vary = (scaled_var_x > tolerance * sum_xx) & (
        scaled_var_y > tolerance * sum_yy
    )
    correlation = F.try_divide(
        n * sum_xy - sum_x * sum_y, F.sqrt(scaled_var_x * scaled_var_y)
    )
    correlation_or_zero = F.nanvl(
        F.coalesce(F.when(both_vary, correlation), F.lit(0.0)), F.lit(0.0)
    )
    return round_half_away(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation_or_zero)),
        SIMILARITY_DECIMALS,
    )


def gap_similarity(mean_a: Column, mean_b: Column, scale: float) -> Column:
    """Compute similarity from mean ratings: 1 for equal means, decreasing to 0 at a difference of ``scale``."""
    return round_half_away(
        (scale - F.abs(mean_a - mean_b)) / scale, SIMILARITY_DECIMALS
    )
