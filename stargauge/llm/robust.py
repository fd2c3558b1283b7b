"""Per-group minimum covariance determinant (MCD) estimation and Mahalanobis distances.

A group's estimate is the mean and covariance of its most concentrated subset, so outliers cannot mask themselves by
inflating the covariance. It is computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999),
initialized at the medians. As in Boudt et al. (2020), the covariance is regularized, here by adding the identity
matrix. Scale each feature so that one unit is the minimum spread to tolerate; it may then be constant within a group.

Every group gets its own estimate, regardless of size. Estimates from few points are unreliable, so they can be shrunk
toward that of a larger population, with a shrinkage weight that decreases smoothly with group size.
"""

import math
from dataclasses import dataclass
from itertools import product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.operators.grouping import skew_join, add_running_totals
from stargauge.workspace import RollingCheckpoint, materialize, materialize_with_cleanup


@dataclass(frozen=True)
class McdSettings:
    """MCD settings. ``support`` is the fraction of each group's points used for its estimate.

    A group converges once its log-determinant decreases by less than ``tolerance``. The log-determinant is bounded
    below by zero, so iteration always terminates. Shrinkage gives a group of ``half_weight_size`` points weight 0.5.
    """

    support: float = 0.75
    tolerance: float = 0.01
    half_weight_size: float = 15

    def __post_init__(self) -> None:
        if not (0 < self.support <= 1 and self.tolerance > 0):
            raise ValueError(
                "The support must be above 0 and at most 1, and the tolerance positive."
            )


def fit_mcd(
    points: DataFrame, n_dims: int, settings: McdSettings = McdSettings()
) -> DataFrame:
    """Fit an MCD estimate per group, returning ``group, n_points, center, covariance, precision, log_det``.

    Input rows need a non-null ``group`` and an array column ``point``. Matrices are flattened in row-major order, and
    ``precision`` is the inverse covariance. ``points`` is scanned twice, so it should be materialized. Later
    iterations only read the points of groups that have not converged.
    """
    dims, point = range(n_dims), F.col("point")
    # Round first to limit the number of distinct values that the exact median has to count.
    medians = F.array(*[F.median(F.round(point[i], 1)) for i in dims])
    identity = F.lit([float(i == j) for i, j in product(dims, dims)])
    initial_centers = points.groupBy("group").agg(
        F.count("*").alias("n_points"), medians.alias("center")
    )
    initial_state = {
        "covariance": identity,
        "precision": identity,
        "log_det": F.lit(math.inf),
        "moving": F.lit(True),
    }
    models, checkpoint = (
        materialize(initial_centers.withColumns(initial_state)),
        RollingCheckpoint(),
    )

    def update_models() -> DataFrame:
        return models.filter("not moving").unionByName(
            _run_concentration_step(points, n_dims, settings)
        )

    while not models.filter("moving").isEmpty():
        active_points = skew_join(
            points.select("group", "point"), models.filter("moving"), "group", "inner"
        )
        distance = squared_mahalanobis(n_dims).alias("distance")
        points = checkpoint.advance(
            active_points.select("group", "n_points", "log_det", "point", distance)
        )
        models = materialize_with_cleanup(points.sparkSession, update_models)
    return models.drop("moving")


def shrink_estimates(
    models: DataFrame,
    prior_group: str,
    n_dims: int,
    settings: McdSettings = McdSettings(),
) -> DataFrame:
    """Shrink each estimate toward that of ``prior_group``, returning ``group, center, precision``.

    A group of ``n`` points gives its own estimate the weight ``n**3 / (n**3 + half_weight_size**3)``. A handful of
    outliers therefore cannot define their own baseline, while a few dozen consistent points can.
    """
    prior_model = models.filter(F.col("group") == prior_group).first()
    group_weight = 1 / (1 + (settings.half_weight_size / F.col("n_points")) ** 3)

    def shrink(name: str) -> Column:
        prior = F.lit(prior_model[name]) if prior_model else F.col(name)
        return F.zip_with(
            name,
            prior,
            lambda value, prior_value: prior_value
            + group_weight * (value - prior_value),
        )

    precision = _invert_matrix(shrink("covariance"), n_dims)["matrix"]
    return materialize(
        models.select(
            "group", shrink("center").alias("center"), precision.alias("precision")
        )
    )


def squared_mahalanobis(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance computed from the ``point``, ``center`` and ``precision`` columns."""
    diffs = [f"(point[{i}] - center[{i}])" for i in range(n_dims)]
    rows = [
        " + ".join(
            f"precision[{i * n_dims + j}] * {diff}" for j, diff in enumerate(diffs)
        )
        for i in range(n_dims)
    ]
    return F.abs(
        F.expr(
            " + ".join(
                f"{diff} * ({row})" for diff, row in zip(diffs, rows, strict=True)
            )
        )
    )


def _run_concentration_step(
    points: DataFrame, n_dims: int, settings: McdSettings
) -> DataFrame:
    """Re-estimate each group from the points with the smallest ``distance``, including ties at the cutoff.

    Distances are ranked in balanced partitions and moments are aggregated map-side, so no group lands in a single task.
    """
    ranked = add_running_totals(
        points.select("group", "n_points", "distance"),
        ["group"],
        ["distance"],
        {"rank": F.lit(1)},
    )
    cutoffs = ranked.filter(
        F.col("rank") == F.ceil(settings.support * F.col("n_points"))
    )
    inliers = skew_join(
        points, cutoffs.selectExpr("group", "distance as border"), "group"
    ).filter("distance <= border")

    dims = range(n_dims)
    moments = [f"avg(point[{i}]) as m{i}" for i in dims]
    moments += [
        f"avg(point[{i}] * point[{j}]) as m{i}_{j}"
        for i, j in product(dims, dims)
        if i <= j
    ]
    factor = _consistency_factor(n_dims, settings.support)
    entries = [
        f"{factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {int(i == j)}"
        for i, j in product(dims, dims)
    ]
    return (
        inliers.groupBy("group", "n_points", "log_det")
        .agg(*map(F.expr, moments))
        .withColumn("covariance", F.expr(f"array({', '.join(entries)})"))
        .withColumn("inverse", _invert_matrix(F.col("covariance"), n_dims))
        .select(
            "group",
            "n_points",
            F.array(*[f"m{i}" for i in dims]).alias("center"),
            "covariance",
            F.col("inverse.matrix").alias("precision"),
            "inverse.log_det",
            (F.col("log_det") - F.col("inverse.log_det") >= settings.tolerance).alias(
                "moving"
            ),
        )
    )


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Returns a struct of the inverse (``matrix``) and the log-determinant of the input (``log_det``).
    """

    def apply_pivot(state: Column, k: Column) -> Column:
        current = state["matrix"]
        pivot = current[k * n_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            i = (index / n_dims).cast("int")
            j = index % n_dims
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(
                    value - current[i * n_dims + k] * current[k * n_dims + j] / pivot
                )
            )

        return F.struct(
            F.transform(current, update_entry).alias("matrix"),
            (state["log_det"] + F.ln(pivot)).alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(range(n_dims))), initial_state, apply_pivot)


def _consistency_factor(n_dims: int, support: float) -> float:
    """Return the ratio of a normal sample's covariance to that of its central ``support`` fraction.

    Chi-squared distributions are computed with the Wilson-Hilferty cube-root approximation.
    """

    def chi2_cube_root_dist(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof))) * math.cbrt(dof)

    return (
        support
        / chi2_cube_root_dist(n_dims + 2).cdf(
            chi2_cube_root_dist(n_dims).inv_cdf(support)
        )
        if support < 1
        else 1.0
    )
