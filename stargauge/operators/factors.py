"""Low-rank matrix factorization: collaborative filtering without pairwise business similarities."""

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.draws import uniform
from stargauge.functions.numbers import clamp, safe_divide
from stargauge.operators.grouping import (
    skew_join,
    add_running_totals,
    repartition_by_keys,
    top_k_per_group,
)
from stargauge.operators.least_squares import solve_ridge_by_key
from stargauge.operators.matrix import INDEX_COLUMNS, RatingMatrix
from stargauge.operators.offsets import Offsets
from stargauge.session import run_in_parallel
from stargauge.settings import DEFAULT_RATING, FactorSettings
from stargauge.workspace import materialize

# The recommendation search scans businesses in descending offset order. The first pass takes this many candidates
# per recommendation slot, and each later pass multiplies the search depth by the growth factor.
_INITIAL_CANDIDATES_PER_RANK = 3
_CANDIDATE_GROWTH_FACTOR = 16

# Broadcast the candidates when a pass has at most this many businesses, to avoid shuffling users and their scores.
_MAX_BROADCAST = 125_000

# Block granularity: the number of buckets per doubling of the offset rank, and across the range of vector norms.
_TIERS_PER_DOUBLING = 4
_NORM_STEPS = 16
_BOUND_TOLERANCE = 1e-9

# A rating and its vector are several times smaller than their normal equations, so keys with up to this many
# ratings are shuffled as raw rows and aggregated afterwards.
_MAX_COLLECTED_ROWS = 10_000


@dataclass(frozen=True)
class FactorModel:
    """Biased matrix factorization: a score is the ``mean`` plus both offsets plus the dot product of the vectors.

    Attributes:
        matrix: The training ratings.
        mean: The global mean rating.
        users: ``user``, ``user_offset`` and ``user_vector``.
        businesses: ``business``, ``business_offset`` and ``business_vector``.
        rank: The number of latent factors.
    """

    matrix: RatingMatrix
    mean: float
    users: DataFrame
    businesses: DataFrame
    rank: int

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        """Fit offsets to the deduplicated ratings, then fit vectors to the residuals by alternating least squares.

        Vectors are initialized from hashes of the ids, so the model is deterministic given the ratings and settings.
        """
        matrix = RatingMatrix.build(ratings)
        offsets = Offsets.fit(matrix, settings.offset_sweeps)
        hot_key_flags = (
            f"history_size > {_MAX_COLLECTED_ROWS} as is_hot_user",
            f"n_ratings > {_MAX_COLLECTED_ROWS} as is_hot_business",
        )
        cells = offsets.attach(
            matrix.cells.selectExpr(*INDEX_COLUMNS, "rating", *hot_key_flags)
        )
        residuals = cells.selectExpr(
            *INDEX_COLUMNS,
            "rating - baseline as residual",
            "is_hot_user",
            "is_hot_business",
        )
        residuals = materialize(residuals)

        def solve_vectors(
            side: str, fixed_side: str, fixed_vectors: DataFrame
        ) -> DataFrame:
            joined = skew_join(residuals, fixed_vectors, fixed_side, "inner")
            vector_col = f"{fixed_side}_vector"
            hot_rows = joined.filter(f"is_hot_{side}")
            regular_rows = joined.filter(f"not is_hot_{side}")
            repartitioned = repartition_by_keys(
                regular_rows, side, n_rows=matrix.n_cells
            )
            solved = solve_ridge_by_key(
                hot_rows,
                side,
                vector_col,
                "residual",
                settings.rank,
                settings.regularization,
                repartitioned,
            )
            return materialize(solved.toDF(side, f"{side}_vector"))

        initial_values = [
            uniform(F.lit(settings.seed), "business_id", F.lit(dim)) - 0.5
            for dim in range(settings.rank)
        ]
        unit_norm_scale = math.sqrt(12 / settings.rank)
        businesses = matrix.businesses.withColumn(
            "business_vector", F.array(*[unit_norm_scale * x for x in initial_values])
        )
        for _ in range(settings.n_sweeps):
            users = solve_vectors("user", "business", businesses)
            businesses = solve_vectors("business", "user", users)
        users, businesses = run_in_parallel(
            ratings.sparkSession,
            partial(materialize, offsets.users.join(users, "user")),
            partial(materialize, offsets.businesses.join(businesses, "business")),
        )
        return cls(matrix, offsets.mean, users, businesses, settings.rank)

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``is_cold`` and a ``prediction`` clamped to the star scale; cold-start requests get the default rating."""
        joined = skew_join(
            skew_join(self.matrix.encode(requests), self.users, "user"),
            self.businesses,
            "business",
        )
        is_cold = F.col("user").isNull() | F.col("business").isNull()
        prediction = F.nanvl(
            F.coalesce(self._score(), F.lit(DEFAULT_RATING)), F.lit(DEFAULT_RATING)
        )
        return joined.select(
            *requests.columns,
            is_cold.alias("is_cold"),
            clamp(prediction).alias("prediction"),
        )

    def recommend(self, list_size: int = 10) -> DataFrame:
        """Return each user's top-scoring unrated businesses from the full catalog, with unclamped scores.

        The result is exact but avoids a full cross join. The catalog is searched in passes by descending offset,
        and the score at rank ``list_size`` so far is the user's pruning threshold (``bar``) for the next pass.
        """
        catalog = materialize(self._in_blocks())
        n_businesses = catalog.count()
        rank = F.col("rank")
        users = self.users.withColumn("bar", F.lit(None).cast("double"))
        depth = _INITIAL_CANDIDATES_PER_RANK * list_size
        top_k = self._search(users, catalog.filter(rank <= depth), depth, list_size)
        while depth < n_businesses:
            top_k = materialize(top_k)
            thresholds = top_k.filter(F.col("list_rank") == list_size).select(
                "user", F.col("score").alias("bar")
            )
            candidates = catalog.filter(
                rank.between(depth + 1, depth * _CANDIDATE_GROWTH_FACTOR)
            )
            n_candidates = min(depth * _CANDIDATE_GROWTH_FACTOR, n_businesses) - depth
            pass_top_k = self._search(
                self.users.join(thresholds, "user", "left"),
                candidates,
                n_candidates,
                list_size,
            )
            top_k = _top_k_per_user(
                repartition_by_keys(
                    top_k.union(pass_top_k), "user", n_rows=self._n_users * list_size
                ),
                list_size,
            )
            depth *= _CANDIDATE_GROWTH_FACTOR
        decoded = self.matrix.with_business_ids(
            self.matrix.with_user_id(top_k), business_id="business"
        )
        return decoded.select("user_id", "list_rank", "business_id", "score")

    @cached_property
    def _n_users(self) -> int:
        return self.users.count()

    def _search(
        self, users: DataFrame, catalog: DataFrame, n_businesses: int, list_size: int
    ) -> DataFrame:
        """Return each user's top unrated businesses in a catalog slice that score at least the ``bar`` threshold."""
        n_rows = self._n_users * _INITIAL_CANDIDATES_PER_RANK * list_size
        rated = self.matrix.cells.select(*INDEX_COLUMNS)
        users = repartition_by_keys(users, "user", n_rows=n_rows)
        if n_businesses > _MAX_BROADCAST:
            return _top_k_per_user(
                self._contenders(users, catalog).join(
                    rated, list(INDEX_COLUMNS), "left_anti"
                ),
                list_size,
            )
        rated = rated.join(
            F.broadcast(catalog.select("business")), "business", "left_semi"
        )
        rated = (
            repartition_by_keys(rated, "user", n_rows=n_rows)
            .groupBy("user")
            .agg(F.collect_list("business").alias("rated"))
        )
        scored = self._contenders(
            users.join(rated.hint("merge"), "user", "left"), catalog, is_small=True
        )
        return _top_k_per_user(
            scored.filter(
                F.col("rated").isNull() | ~F.array_contains("rated", F.col("business"))
            ),
            list_size,
        )

    def _contenders(
        self, users: DataFrame, catalog: DataFrame, is_small: bool = False
    ) -> DataFrame:
        scored = self._visits(users, catalog, is_small).withColumn(
            "score", self._score()
        )
        return scored.filter(F.col("bar").isNull() | (F.col("score") >= F.col("bar")))

    def _visits(
        self, users: DataFrame, catalog: DataFrame, is_small: bool
    ) -> DataFrame:
        """Join users to candidate businesses, pruning blocks whose score upper bound is below the ``bar`` threshold.

        The bound uses the block's maximum offset and, by Cauchy-Schwarz, the product of the vector norms.
        """
        block_stats = catalog.groupBy("block").agg(
            F.max("business_offset").alias("offset"), F.max("length").alias("length")
        )

        def can_meet_threshold(block: Column) -> Column:
            upper_bound = (
                self.mean
                + F.col("user_offset")
                + block["offset"]
                + F.col("user_length") * block["length"]
            )
            return F.col("bar").isNull() | (
                upper_bound + _BOUND_TOLERANCE >= F.col("bar")
            )

        user_blocks = (
            users.withColumn("user_length", self._length("user_vector"))
            .withColumn("blocks", _collect_as_array(block_stats))
            .select(
                *users.columns,
                F.explode(F.filter("blocks", can_meet_threshold)["block"]).alias(
                    "block"
                ),
            )
        )
        return (
            user_blocks.join(F.broadcast(catalog), "block")
            if is_small
            else skew_join(user_blocks, catalog, "block", "inner")
        )

    def _in_blocks(self) -> DataFrame:
        """Assign each business a ``rank`` by offset and a ``block``, bucketed by log rank and vector norm.

        Each block is small relative to its rank, regardless of catalog size.
        """
        with_norms = self.businesses.withColumn(
            "length", self._length("business_vector")
        )
        max_norm = F.lit(with_norms.agg(F.max("length")).first()[0])
        ranked = add_running_totals(
            with_norms, [], [F.desc("business_offset"), "business"], {"rank": F.lit(1)}
        )
        rank_tier = F.floor(_TIERS_PER_DOUBLING * F.log2("rank"))
        norm_step = F.floor(_NORM_STEPS * safe_divide(F.col("length"), max_norm))
        return ranked.withColumn("block", rank_tier * (_NORM_STEPS + 1) + norm_step)

    def _score(self) -> Column:
        offsets = F.col("user_offset") + F.col("business_offset")
        return self.mean + offsets + self._dot("user_vector", "business_vector")

    def _length(self, vector_col: str) -> Column:
        return F.sqrt(self._dot(vector_col, vector_col))

    def _dot(self, left_col: str, right_col: str) -> Column:
        return sum(
            F.col(left_col)[dim] * F.col(right_col)[dim] for dim in range(self.rank)
        )


def _top_k_per_user(scored: DataFrame, list_size: int) -> DataFrame:
    return top_k_per_group(
        scored.select(*INDEX_COLUMNS, "score"),
        ["user"],
        [F.desc("score"), "business"],
        list_size,
        "list_rank",
    )


def _collect_as_array(df: DataFrame) -> Column:
    """Return the rows as an array of structs in a scalar subquery. The row count must be bounded by a constant."""
    return df.agg(F.collect_list(F.struct(*df.columns))).scalar()
