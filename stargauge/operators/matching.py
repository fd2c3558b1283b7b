"""Joins between scores and ground-truth ratings.

A *match* is a scored row and a labelled row with the same user and business, so duplicates on both sides
multiply. Enumerating matches would be quadratic for a heavily duplicated pair. Instead, the labels are
pre-aggregated, and each result row represents ``weight`` matches.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.functions.metrics import root_mean_squared, squared_error
from stargauge.functions.numbers import is_finite
from stargauge.operators.grouping import skew_join, semi_join, add_running_totals
from stargauge.operators.ratings import PAIR_KEYS, is_valid_row, filter_valid_ratings
from stargauge.workspace import materialize


def join_scores_to_label_stats(
    scores: DataFrame, labels: DataFrame, score_col: str = "score"
) -> DataFrame:
    """Join each valid scored row to its pair's ``weight``, mean ``rating`` and ``rating_variance``.

    These statistics are sufficient for sums of errors and squared errors; see ``pooled_squared_error``.
    """
    return join_label_stats(scores, aggregate_label_stats(labels), score_col)


def aggregate_label_stats(labels: DataFrame) -> DataFrame:
    """Return one row per labelled pair, with its ``weight``, mean ``rating`` and ``rating_variance``."""
    return (
        filter_valid_ratings(labels)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("weight"),
            F.avg("rating").alias("rating"),
            F.var_pop("rating").alias("rating_variance"),
        )
    )


def join_label_stats(
    scores: DataFrame, label_stats: DataFrame, score_col: str = "score"
) -> DataFrame:
    """Inner-join valid scored rows to the output of ``aggregate_label_stats``, keeping all of its columns."""
    return skew_join(
        scores.filter(is_valid_row(score_col)), label_stats, PAIR_KEYS, "inner"
    )


def pooled_squared_error(prediction: Column) -> Column:
    """Return a prediction's mean squared error over the matches that an aggregated row represents."""
    return squared_error(prediction, F.col("rating")) + F.col("rating_variance")


def compute_abs_error_sums(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``scorer`` and ``abs_error_sum``, summed over its matches, for each valid scored row that has any.

    The sum is derived from the count and total of the pair's ratings below the score. Most scores fall outside
    the pair's rating range. The rest are sorted together with the ratings and use running totals.
    """
    score, rating = F.col("score"), F.col("rating")
    ratings_df = filter_valid_ratings(labels).select(*PAIR_KEYS, "line_no", "rating")
    ranges_df = _aggregate_rating_ranges(
        ratings_df, F.count("*").alias("n"), F.sum(rating).alias("total")
    )
    scored_df = skew_join(
        scores.filter(is_valid_row("score")).select(
            "scorer", "line_no", *PAIR_KEYS, "score"
        ),
        ranges_df,
        PAIR_KEYS,
        "inner",
    )
    is_above = score >= F.col("highest")
    is_below = score <= F.col("lowest")
    out_of_range_df = scored_df.filter(is_above | is_below).withColumns(
        {
            "n_below": F.when(is_above, F.col("n")).otherwise(0),
            "total_below": F.when(is_above, F.col("total")).otherwise(0.0),
        }
    )
    in_range_df = scored_df.filter(~is_above & ~is_below)
    combined_df = in_range_df.unionByName(
        semi_join(ratings_df, in_range_df, PAIR_KEYS), allowMissingColumns=True
    )
    increments = {"n_below": rating.isNotNull().cast("int"), "total_below": rating}
    cumulative_df = add_running_totals(
        combined_df, PAIR_KEYS, [F.coalesce(score, rating), "line_no"], increments
    ).filter(score.isNotNull())

    overestimate_sum = score * F.col("n_below") - F.col("total_below")
    underestimate_sum = (
        F.col("total") - F.col("total_below") - score * (F.col("n") - F.col("n_below"))
    )
    return out_of_range_df.union(cumulative_df.select(out_of_range_df.columns)).select(
        "scorer", (overestimate_sum + underestimate_sum).alias("abs_error_sum")
    )


def with_max_squared_error(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each valid scored row that has matches, with the maximum ``squared_error`` over them."""
    scored_df = skew_join(
        scores.filter(is_valid_row("score")),
        _aggregate_rating_ranges(filter_valid_ratings(labels)),
        PAIR_KEYS,
        "inner",
    )
    max_squared_error = F.greatest(
        *[
            squared_error(F.col("score"), F.col(bound))
            for bound in ("lowest", "highest")
        ]
    )
    return scored_df.select(*scores.columns, max_squared_error.alias("squared_error"))


def _aggregate_rating_ranges(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    return ratings.groupBy(*PAIR_KEYS).agg(
        F.min("rating").alias("lowest"), F.max("rating").alias("highest"), *extra_aggs
    )


def join_scores_by_rating(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each valid scored row to every distinct true ``rating`` of its pair, adding ``weight`` and ``error``.

    Star ratings have low cardinality. If a pair may have many distinct true ratings, count its ``Misses`` instead.
    """
    rating_counts_df = (
        filter_valid_ratings(labels)
        .groupBy(*PAIR_KEYS, "rating")
        .agg(F.count("*").alias("weight"))
    )
    matches_df = skew_join(
        scores.filter(is_valid_row("score")), rating_counts_df, PAIR_KEYS, "inner"
    )
    return matches_df.withColumn("error", F.col("score") - F.col("rating"))


def aggregate_squared_errors(
    scores: DataFrame, labels: DataFrame, max_listed: int = 64
) -> DataFrame:
    """Aggregate each ``scorer``'s matches into groups of ``weight`` matches, with their mean squared error as ``squares``.

    Most groups hold matches with the same squared error and have null IDs. If a scorer's scores for a pair and the
    pair's true ratings both have more than ``max_listed`` distinct values, all their matches form one group with the
    pair's IDs. Its ``dispersion``, the variance of the squared errors divided by their squared mean, is derived from
    the cumulants of both sides. This caps the join fan-out for a scorer and pair at ``max_listed`` rows per input row.
    """
    keys = ["scorer", *PAIR_KEYS]
    is_high_cardinality = F.col("count") > max_listed
    scores = scores.filter(is_valid_row("score"))
    labels = filter_valid_ratings(labels)
    score_counts_df = scores.groupBy(*keys, "score").agg(F.count("*").alias("n_scores"))
    high_cardinality_pairs_df = materialize(
        labels.select(*PAIR_KEYS, "rating")
        .distinct()
        .groupBy(*PAIR_KEYS)
        .count()
        .filter(is_high_cardinality)
    )
    hot_keys_df = materialize(
        semi_join(score_counts_df, high_cardinality_pairs_df, PAIR_KEYS)
        .groupBy(keys)
        .count()
        .filter(is_high_cardinality)
    )

    enumerated_df = (
        join_scores_by_rating(
            skew_join(score_counts_df, hot_keys_df, keys, "left_anti"), labels
        )
        .groupBy(
            "scorer", squared_error(F.col("score"), F.col("rating")).alias("squares")
        )
        .agg(F.sum(F.col("n_scores") * F.col("weight")).alias("weight"))
    )
    score_cumulants_df = (
        semi_join(scores, hot_keys_df, keys)
        .groupBy(keys)
        .agg(_aggregate_cumulants("score"))
    )
    rating_cumulants_df = (
        semi_join(labels, hot_keys_df, PAIR_KEYS)
        .groupBy(*PAIR_KEYS)
        .agg(_aggregate_cumulants("rating"))
    )
    summarized_df = skew_join(
        score_cumulants_df, rating_cumulants_df, PAIR_KEYS, "inner"
    ).select(*keys, *_combine_error_cumulants(F.col("score"), F.col("rating")))
    return summarized_df.unionByName(
        enumerated_df.withColumn("dispersion", F.lit(0.0)), allowMissingColumns=True
    )


def _aggregate_cumulants(col_name: str) -> Column:
    """Aggregate a column into a struct of the same name, holding its count ``n`` and first four cumulants."""
    variance = F.var_pop(col_name)
    cumulants = [
        F.avg(col_name),
        variance,
        F.skewness(col_name) * variance**1.5,
        F.kurtosis(col_name) * variance**2,
    ]
    cumulant_fields = [
        cumulant.alias(f"k{order}") for order, cumulant in enumerate(cumulants, 1)
    ]
    return F.struct(F.count("*").alias("n"), *cumulant_fields).alias(col_name)


def _combine_error_cumulants(score: Column, rating: Column) -> list[Column]:
    """Derive error statistics. Matches are a cross product, so both sides are independent and their cumulants add."""
    k1, k2, k3, k4 = (
        score[f"k{order}"] + (-1) ** order * rating[f"k{order}"]
        for order in range(1, 5)
    )
    mse = F.nanvl(k1**2 + k2, F.lit(math.inf))
    dispersion = F.try_divide(4 * k1**2 * k2 + 4 * k1 * k3 + 2 * k2**2 + k4, mse**2)
    return [
        (score["n"] * rating["n"]).alias("weight"),
        mse.alias("squares"),
        F.when(is_finite(dispersion), dispersion).otherwise(0.0).alias("dispersion"),
    ]


def match_count() -> Column:
    """Aggregate weighted rows into ``n``, the number of matches."""
    return F.coalesce(F.sum("weight"), F.lit(0)).alias("n")


def pooled_rmse(prediction: Column) -> Column:
    """Aggregate rows with label statistics into a prediction's root mean squared error."""
    return root_mean_squared(pooled_squared_error(prediction), F.col("weight"))


def compute_prediction_rmse(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the match count ``n`` and the ``rmse`` of ``prediction``, which is 0 if nothing matches."""
    matches_df = join_scores_to_label_stats(
        predictions.select(*PAIR_KEYS, "prediction"), labels, "prediction"
    )
    return matches_df.agg(match_count(), pooled_rmse(F.col("prediction")).alias("rmse"))
