"""Baseline predictor: the global mean plus a bias term for each user and each business."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import clamp
from stargauge.operators.grouping import skew_join
from stargauge.operators.matrix import RatingMatrix
from stargauge.settings import DEFAULT_RATING
from stargauge.workspace import materialize

# Iterations within one query plan reuse the shuffled ratings, but long plans are slow to optimize.
_ITERATIONS_PER_CHECKPOINT = 2


@dataclass(frozen=True)
class Offsets:
    """The ``mean`` current rating and a bias term (``user_offset`` or ``business_offset``) for each matrix index."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, matrix: RatingMatrix, n_sweeps: int = 10, damping: float = 5.0
    ) -> "Offsets":
        """Fit the biases from zero, updating all businesses and then all users in each of ``n_sweeps`` iterations.

        Each bias is the mean residual after subtracting the other side's biases, regularized as if there were
        ``damping`` additional ratings with zero residual.
        """
        if n_sweeps < 1:
            raise ValueError("n_sweeps must be at least 1")
        mean = matrix.cells.agg(
            F.coalesce(F.avg("rating"), F.lit(DEFAULT_RATING))
        ).first()[0]
        centered = matrix.cells.select(
            "user", "business", (F.col("rating") - mean).alias("excess")
        )

        def update_biases(
            side: str, other_side: str, other_biases: DataFrame | None
        ) -> DataFrame:
            df, residual = centered, F.col("excess")
            if other_biases is not None:
                df = skew_join(df, other_biases, other_side)
                residual = residual - F.col(f"{other_side}_offset")
            bias = F.sum(residual) / (F.count("*") + damping)
            return df.groupBy(side).agg(bias.alias(f"{side}_offset"))

        user_biases = None
        for iteration in range(1, n_sweeps):
            user_biases = update_biases(
                "user", "business", update_biases("business", "user", user_biases)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                user_biases = materialize(user_biases)
        business_biases = materialize(update_biases("business", "user", user_biases))
        return cls(
            mean,
            materialize(update_biases("user", "business", business_biases)),
            business_biases,
        )

    def attach(self, encoded: DataFrame) -> DataFrame:
        """Add the unclamped ``baseline`` to index-encoded rows. A null index gets zero bias."""
        df = skew_join(
            skew_join(encoded, self.users, "user"), self.businesses, "business"
        )
        df = df.fillna(0.0, subset=["user_offset", "business_offset"])
        return df.withColumn(
            "baseline", self.mean + F.col("user_offset") + F.col("business_offset")
        )


def predict_bias_baseline(
    ratings: DataFrame, requests: DataFrame, n_sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Add the baseline ``prediction`` to each request. Unknown users and businesses get zero bias."""
    matrix = RatingMatrix.build(ratings)
    scored = Offsets.fit(matrix, n_sweeps, damping).attach(matrix.encode(requests))
    return scored.select(
        *requests.columns, clamp(F.col("baseline")).alias("prediction")
    )
