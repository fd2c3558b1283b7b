"""Requests and users about which the ratings say little or nothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numbers import round_half_away, whole_stars
from stargauge.functions.scoring import fallback_score
from stargauge.operators.grouping import skew_join, top_k_per_group
from stargauge.operators.profiles import BUSINESS_PROFILE_KIND
from stargauge.operators.ratings import (
    PAIR_KEYS,
    business_means,
    deduplicate_ratings,
    filter_valid_ratings,
    compute_user_means,
)
from stargauge.settings import DEFAULT_RATING, SCORE_DECIMALS, CfSettings


def flag_known(requests: DataFrame, known: DataFrame, flag: str) -> DataFrame:
    """Add a flag that tells whether a request's ids occur in ``known``, a table of distinct id columns."""
    return skew_join(
        requests, known.withColumn(flag, F.lit(True)), known.columns
    ).fillna({flag: False})


def flag_cold_start(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``user_known``, ``business_known`` and ``pair_known``, judged by usable ratings, not profiles."""
    for flag, ids in {
        "user_known": ["user_id"],
        "business_known": ["business_id"],
        "pair_known": PAIR_KEYS,
    }.items():
        requests = flag_known(
            requests, filter_valid_ratings(ratings).select(*ids).distinct(), flag
        )
    return requests


def with_means(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``user_mean`` and ``business_mean``, each null for an id without ratings."""
    users = compute_user_means(ratings).select(
        "user_id", F.col("mean_rating").alias("user_mean")
    )
    businesses = business_means(ratings).select(
        "business_id", F.col("mean_rating").alias("business_mean")
    )
    return skew_join(skew_join(requests, users, "user_id"), businesses, "business_id")


def predict_cold_start(
    ratings: DataFrame, requests: DataFrame, settings: CfSettings = CfSettings()
) -> DataFrame:
    """The requests with a new user or business, with their ``tier`` and stars from the side that is known."""
    user_mean = F.col("user_mean")
    business_mean = F.col("business_mean")
    tier = (
        F.when(business_mean.isNotNull(), "new_user")
        .when(user_mean.isNotNull(), "new_business")
        .otherwise("both_new")
    )
    score = fallback_score(
        user_mean,
        business_mean,
        "tiered",
        settings.default_rating,
        settings.user_weight,
    )
    cold = with_means(requests, ratings).filter(
        user_mean.isNull() | business_mean.isNull()
    )
    return cold.select(
        *requests.columns, tier.alias("tier"), whole_stars(score).alias("prediction")
    )


def city_top_lists(
    ratings: DataFrame,
    business_profiles: DataFrame,
    list_size: int = 10,
    n_prior: int = 5,
) -> DataFrame:
    """Each city's best-rated businesses, to offer users who have no history.

    Every business starts with ``n_prior`` default ratings, so that a lone five-star rating cannot top a list.
    City names are compared without case and surrounding spaces.
    """
    cities = (
        BUSINESS_PROFILE_KIND.current(business_profiles, "city")
        .select("business_id", F.lower(F.trim("city")).alias("city"))
        .filter(F.col("city") != "")
    )
    score = (F.sum("rating") + n_prior * DEFAULT_RATING) / (F.count("*") + n_prior)
    rated = (
        deduplicate_ratings(ratings)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_ratings"),
            round_half_away(score, SCORE_DECIMALS).alias("score"),
        )
    )
    best_first = [F.desc("score"), F.desc("n_ratings"), "business_id"]
    lists = top_k_per_group(
        rated.join(cities, "business_id"), ["city"], best_first, list_size, "list_rank"
    )
    return lists.select("city", "list_rank", "business_id", "n_ratings", "score")
