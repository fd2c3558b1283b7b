"""Item-based collaborative filtering: predict a rating from the user's ratings of similar businesses."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import round_half_away
from stargauge.functions.scoring import cf_prediction, fallback_score
from stargauge.functions.similarity import gap_similarity, pair_key, pearson
from stargauge.operators.candidates import (
    CANDIDATE_COLUMNS,
    candidate_sort_order,
    normalize_for_voting,
    neighbor_candidates,
)
from stargauge.operators.grouping import (
    skew_join,
    semi_join,
    repartition_by_keys,
    top_k_per_group,
)
from stargauge.operators.listings import requested_pairs
from stargauge.operators.matrix import INDEX_COLUMNS, RatingMatrix
from stargauge.operators.ratings import PAIR_KEYS
from stargauge.operators.similarity import BUSINESS_PAIR_KEYS, correlations
from stargauge.operators.winners import winning_candidates
from stargauge.session import run_in_parallel
from stargauge.settings import SCORE_DECIMALS, CfSettings
from stargauge.workspace import materialize, materialize_with_cleanup

# If a batch covers more than this fraction of all users or businesses, pre-filtering costs more than it saves.
_SMALL_BATCH_SHARE = 0.1


@dataclass(frozen=True)
class ItemCf:
    """A fitted item-based CF model. Its methods take requests with ``user_id`` and ``business_id`` columns.

    The similarity of two businesses with enough co-raters is their Pearson correlation over those raters.
    All other pairs use a similarity based on the gap between their mean ratings. It is computed on demand,
    so the full business-by-business matrix is never materialized.

    Attributes:
        matrix: The training ratings.
        correlations: ``n_common`` and ``correlation`` for the business index pairs ``a <= b`` that have a correlation.
        settings: The settings used for fitting.
        winners: The top candidates per request, if they were selected during fitting. In that case,
            ``correlations`` covers only their pairs.
        votes: ``n_votes`` and ``vote`` per request, if stored instead of ``winners`` and ``correlations``.
    """

    matrix: RatingMatrix
    correlations: DataFrame | None
    settings: CfSettings
    winners: DataFrame | None = None
    votes: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: CfSettings = CfSettings(),
        only_for: DataFrame | None = None,
        stricter_overlaps: Sequence[int] = (),
        scores_only: bool = False,
    ) -> "ItemCf":
        """Fit the model on a rating log.

        With ``only_for``, the model can serve only those requests, and its storage does not grow with their users'
        histories. Its ``candidates`` are then also valid for smaller ``neighbors`` values and for the given
        ``stricter_overlaps``. Adding ``scores_only`` reduces storage further, but supports only ``score`` and ``predict``.
        """
        matrix = RatingMatrix.build(ratings)
        if only_for is None or matrix.longest_history <= settings.page_size:
            return cls._correlated(
                matrix,
                settings,
                None if only_for is None else matrix.business_codes(only_for),
            )
        encoded_df = matrix.encode(only_for.select(*PAIR_KEYS))
        if scores_only:
            return cls.fit_encoded(matrix, encoded_df, settings)
        select_top_candidates = partial(
            winning_candidates,
            _materialize_warm_requests(encoded_df),
            matrix,
            settings,
            stricter_overlaps,
        )
        top_candidates_df = materialize_with_cleanup(
            ratings.sparkSession, select_top_candidates, compact=True
        )
        pairs_df = top_candidates_df.withColumns(
            pair_key(F.col("business"), F.col("neighbor"))
        ).dropna(subset="correlation")
        correlations_df = pairs_df.select(
            "a", "b", "n_common", "correlation"
        ).dropDuplicates(["a", "b"])
        return cls(matrix, correlations_df, settings, top_candidates_df)

    @classmethod
    def _correlated(
        cls,
        matrix: RatingMatrix,
        settings: CfSettings,
        target_businesses: DataFrame | None,
    ) -> "ItemCf":
        return cls(
            matrix,
            materialize(
                correlations(matrix, settings, target_businesses), compact=True
            ),
            settings,
        )

    @classmethod
    def fit_encoded(
        cls, matrix: RatingMatrix, encoded_df: DataFrame, settings: CfSettings
    ) -> "ItemCf":
        """Fit only what is needed to score the encoded requests. Top candidates are aggregated into votes, not stored."""
        if matrix.longest_history <= settings.page_size:
            return cls._correlated(
                matrix, settings, encoded_df.select("business").distinct()
            )

        def compute_votes() -> DataFrame:
            return _aggregate_votes(
                _select_voting_neighbors(
                    winning_candidates(
                        _materialize_warm_requests(encoded_df),
                        matrix,
                        settings,
                        votes_only=True,
                    ),
                    settings,
                )
            )

        return cls(
            matrix,
            None,
            settings,
            votes=materialize_with_cleanup(
                encoded_df.sparkSession, compute_votes, compact=True
            ),
        )

    def for_batch(self, requests: DataFrame) -> "ItemCf":
        """Filter the model to the rows needed to score a small batch, so the rest is scanned but not shuffled.

        Return the full model if the batch covers a large fraction of both users and businesses.
        """
        n_users = self.matrix.users.count()
        n_businesses = self.matrix.businesses.count()
        n_batch_users, n_batch_businesses = requests.agg(
            *map(F.approx_count_distinct, PAIR_KEYS)
        ).first()
        if (
            n_batch_users > _SMALL_BATCH_SHARE * n_users
            and n_batch_businesses > _SMALL_BATCH_SHARE * n_businesses
        ):
            return self
        users_df, businesses_df = run_in_parallel(
            requests.sparkSession,
            partial(materialize, semi_join(self.matrix.users, requests, "user_id")),
            partial(
                materialize, semi_join(self.matrix.businesses, requests, "business_id")
            ),
        )
        pairs_df = self.correlations
        cells_df = self.matrix.cells
        if businesses_df.count() <= _SMALL_BATCH_SHARE * n_businesses:
            for side in "ab":
                pairs_df = skew_join(
                    pairs_df,
                    businesses_df.select("business", F.lit(True)).toDF(
                        side, f"{side}_asked"
                    ),
                    side,
                )
            pairs_df = materialize(
                pairs_df.filter(F.col("a_asked") | F.col("b_asked")).select(
                    self.correlations.columns
                )
            )
        if users_df.count() <= _SMALL_BATCH_SHARE * n_users:
            cells_df = semi_join(cells_df, users_df, "user")
        return replace(
            self,
            matrix=RatingMatrix(users_df, businesses_df, cells_df),
            correlations=pairs_df,
        )

    def score(self, requests: DataFrame) -> DataFrame:
        """Add ``branch``, ``n_neighbors``, the fractional ``score`` and the whole-star ``prediction``.

        The branch is ``cold`` if the user or business has no ratings, ``no_neighbor`` if nothing that the
        user rated is similar to the business, and ``neighbors`` otherwise. Every request row is preserved.
        """
        encoded_df = self.matrix.encode(requests)
        if self.winners is None and self.votes is None:
            encoded_df = materialize(encoded_df, compact=True)
        return self.score_encoded(encoded_df, requests.columns)

    def score_encoded(self, encoded_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score requests already encoded by the matrix. Return the ``keep`` columns plus those that ``score`` adds."""
        votes_df = (
            _aggregate_votes(self._nearest(encoded_df))
            if self.votes is None
            else self.votes
        )
        is_cold_start = F.col("user").isNull() | F.col("business").isNull()
        branch = (
            F.when(is_cold_start, "cold")
            .when(F.col("vote").isNull(), "no_neighbor")
            .otherwise("neighbors")
        )
        return skew_join(encoded_df, votes_df, INDEX_COLUMNS).select(
            *keep,
            branch.alias("branch"),
            F.coalesce("n_votes", F.lit(0)).cast("int").alias("n_neighbors"),
            round_half_away(F.coalesce("vote", self.fallback()), SCORE_DECIMALS).alias(
                "score"
            ),
            cf_prediction(F.col("vote"), self.fallback(), self.settings).alias(
                "prediction"
            ),
        )

    def predict(self, requests: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add only the whole-star prediction."""
        return self.score(requests).select(
            *requests.columns, F.col("prediction").alias(output_col)
        )

    def neighbors(self, requests: DataFrame) -> DataFrame:
        """Return the rated businesses that contribute to each distinct request's score, ranked by similarity."""
        encoded_df = materialize(
            self.matrix.encode(requests.select(*PAIR_KEYS).distinct())
        )
        neighbors_df = self.matrix.with_business_ids(
            self._nearest(encoded_df), neighbor_id="neighbor"
        )
        decoded_df = skew_join(
            neighbors_df,
            encoded_df.select(*INDEX_COLUMNS, *PAIR_KEYS),
            INDEX_COLUMNS,
            "inner",
        )
        return decoded_df.select(
            *PAIR_KEYS, "neighbor_rank", "neighbor_id", "similarity", "rating"
        )

    def candidates(self, encoded_df: DataFrame) -> DataFrame:
        """Return the candidate neighbors of each distinct encoded request, with ``gap`` and nullable ``correlation``."""
        return reduce(DataFrame.unionByName, self.candidate_tables(encoded_df))

    def candidate_tables(self, encoded_df: DataFrame) -> list[DataFrame]:
        """Return ``candidates`` as DataFrames with disjoint requests. Ranking them separately avoids most of the shuffle."""
        if self.winners is None:
            return neighbor_candidates(
                _materialize_warm_requests(encoded_df),
                self.matrix,
                self.correlations,
                self.settings,
            )
        n_rows = self.winners.count()
        top_candidates_df, requests_df = (
            repartition_by_keys(df, *INDEX_COLUMNS, n_rows=n_rows)
            for df in (self.winners, _materialize_warm_requests(encoded_df))
        )
        return [
            top_candidates_df.join(
                requests_df.hint("merge"), list(INDEX_COLUMNS), "left_semi"
            ).select(*CANDIDATE_COLUMNS)
        ]

    def fallback(self) -> Column:
        """Return the fallback score for an encoded request that has no neighbors."""
        settings = self.settings
        means = F.col("user_mean"), F.col("business_mean")
        return fallback_score(
            *means, settings.cold_start, settings.default_rating, settings.user_weight
        )

    def _nearest(self, encoded_df: DataFrame) -> DataFrame:
        """Return the voting neighbors of the encoded requests. The result may include other requests too."""
        settings = self.settings
        if self.winners is not None:
            return _select_voting_neighbors(self.winners, settings)
        normalized_model = replace(
            self, correlations=normalize_for_voting(self.correlations, settings)
        )
        scored_dfs = map(
            _with_similarity, normalized_model.candidate_tables(encoded_df)
        )
        return reduce(
            DataFrame.unionByName,
            [select_top_neighbors(df, INDEX_COLUMNS, settings) for df in scored_dfs],
        )


def select_top_neighbors(
    scored_df: DataFrame, keys: tuple[str, ...], settings: CfSettings
) -> DataFrame:
    """Keep the most similar candidates per request and add ``neighbor_rank``. Ties go to the higher rating."""
    similar_df = scored_df.filter(F.col("similarity") > settings.min_similarity)
    return top_k_per_group(
        similar_df, keys, candidate_sort_order(), settings.neighbors, "neighbor_rank"
    )


def score_requests(
    ratings: DataFrame,
    requests: DataFrame,
    settings: CfSettings = CfSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Fit a model for one batch of requests and score them as ``ItemCf.score`` does, encoding their IDs only once.

    The result has all request columns, or only those in ``keep``, which may also include ``user_mean`` and
    ``business_mean``. ID columns not in ``keep`` are dropped immediately after encoding.
    """
    matrix, keep = RatingMatrix.build(ratings), (
        requests.columns if keep is None else keep
    )
    drop_cols = [name for name in requests.columns if name not in keep]
    encoded_df = materialize(matrix.encode(requests).drop(*drop_cols), compact=True)
    return ItemCf.fit_encoded(matrix, encoded_df, settings).score_encoded(
        encoded_df, keep
    )


def score_by_scenario(
    ratings: DataFrame,
    requests: DataFrame,
    scenario_col: str,
    settings: CfSettings = CfSettings(),
) -> DataFrame:
    """Score each request using only the ratings with the same integer ``scenario_col`` value, such as a fold.

    Prefixing IDs with the scenario isolates the training sets, so all of them are fitted in one run.
    """
    prefixed_ids = {
        name: F.concat(F.col(scenario_col).cast("string"), F.lit(":"), F.col(name))
        for name in PAIR_KEYS
    }
    prefixed_requests_df = requests.withColumn(
        "_ids", F.struct(*PAIR_KEYS)
    ).withColumns(prefixed_ids)
    scored_df = score_requests(
        ratings.withColumns(prefixed_ids), prefixed_requests_df, settings
    )
    return scored_df.withColumns(
        {name: F.col("_ids")[name] for name in PAIR_KEYS}
    ).drop("_ids")


def compute_requested_similarities(
    ratings: DataFrame, requests: DataFrame, settings: CfSettings = CfSettings()
) -> DataFrame:
    """Compute the similarity of each requested business to every business that its requesting users rated.

    ``method`` indicates whether it is a ``pearson`` correlation or based on the ``gap`` between mean ratings.
    Unlike scoring, this enumerates every such pair, so the output grows with requests times history size.
    """
    matrix = RatingMatrix.build(ratings)
    pairs_df = requested_pairs(
        _materialize_warm_requests(matrix.encode(requests.select(*PAIR_KEYS))),
        matrix,
        settings.page_size,
    )
    fallback_similarity = gap_similarity(
        F.col("mean_a"), F.col("mean_b"), settings.gap_scale
    )
    has_min_overlap = F.col("n_common") >= settings.min_overlap
    return pairs_df.select(
        *BUSINESS_PAIR_KEYS,
        F.coalesce("n_common", F.lit(0)).alias("n_common"),
        F.when(has_min_overlap, "pearson").otherwise("gap").alias("method"),
        F.when(has_min_overlap, pearson())
        .otherwise(fallback_similarity)
        .alias("similarity"),
    )


def _with_similarity(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("similarity", F.coalesce("correlation", "gap"))


def _select_voting_neighbors(
    top_candidates_df: DataFrame, settings: CfSettings
) -> DataFrame:
    top_k_df = _with_similarity(top_candidates_df).filter(
        F.col("neighbor_rank") <= settings.neighbors
    )
    return top_k_df.filter(F.col("similarity") > settings.min_similarity)


def _aggregate_votes(neighbors_df: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")
    return neighbors_df.groupBy(*INDEX_COLUMNS).agg(
        F.count("*").alias("n_votes"), weighted_mean.alias("vote")
    )


def _materialize_warm_requests(encoded_df: DataFrame) -> DataFrame:
    """Materialize the distinct encoded requests whose user and business both have ratings."""
    warm_df = encoded_df.filter(
        F.col("user").isNotNull() & F.col("business").isNotNull()
    )
    return materialize(
        warm_df.select(*INDEX_COLUMNS, "history_size", "business_mean").distinct()
    )
