"""Reports on prediction error against the ground-truth ratings.

``scores`` has ``scorer``, ``line_no``, the ids and ``score``; ``truth`` has ``line_no``, the ids and ``rating``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargauge.functions.metrics import mean, squared_error
from stargauge.functions.numbers import clamp, round_half_away
from stargauge.operators.grouping import skew_join, top_k_per_group
from stargauge.operators.matching import (
    match_count,
    join_scores_to_label_stats,
    pooled_rmse,
    compute_abs_error_sums,
    with_max_squared_error,
)
from stargauge.operators.misses import Misses, RankingSettings
from stargauge.operators.ratings import PAIR_KEYS, get_rated_pairs, filter_valid_ratings
from stargauge.settings import SCORE_DECIMALS, CfSettings


def leaderboard(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute each scorer's ``rmse``, ``mae``, ``bias`` and ``place``; ``place`` is null if it has no matches."""
    pooled_metrics = (
        join_scores_to_label_stats(scores, truth)
        .groupBy("scorer")
        .agg(
            match_count(),
            pooled_rmse(F.col("score")).alias("rmse"),
            mean(F.col("score") - F.col("rating"), F.col("weight")).alias("bias"),
        )
    )
    abs_error_sums = (
        compute_abs_error_sums(scores, truth)
        .groupBy("scorer")
        .agg(F.sum("abs_error_sum").alias("missed"))
    )
    metrics = pooled_metrics.join(abs_error_sums, "scorer").selectExpr(
        "scorer", "n", "rmse", "missed / n as mae", "bias"
    )
    scorers = (
        scores.groupBy("scorer")
        .agg(F.count("*").alias("n_scores"))
        .join(metrics, "scorer", "left")
    )
    has_matches = F.col("n") > 0
    # There is only one row per scorer at this point, so a plain window function is cheap.
    rank_window = Window.partitionBy(has_matches).orderBy(
        round_half_away(F.col("rmse"), SCORE_DECIMALS), "scorer"
    )
    return scorers.fillna(0).withColumn(
        "place", F.when(has_matches, F.row_number().over(rank_window))
    )


def worst_predictions(
    scores: DataFrame, truth: DataFrame, list_size: int = 100
) -> DataFrame:
    """Return each scorer's largest errors, ranked by ``miss_rank`` with ties broken by earliest line number.

    Only the ``list_size`` scored rows with the largest maximum error can appear in a scorer's result, so those
    candidates are selected first and only they are joined to the individual ratings.
    """
    order_by = [F.desc("squared_error"), "score_line_no"]
    scored = scores.select(
        "scorer", F.col("line_no").alias("score_line_no"), *PAIR_KEYS, "score"
    )
    candidates = top_k_per_group(
        with_max_squared_error(scored, truth), ["scorer"], order_by, list_size
    ).select(scored.columns)
    labels = filter_valid_ratings(truth).select(
        *PAIR_KEYS, "rating", F.col("line_no").alias("request_line_no")
    )
    matches = skew_join(labels, candidates, PAIR_KEYS, "inner").withColumn(
        "squared_error", squared_error(F.col("score"), F.col("rating"))
    )
    return top_k_per_group(
        matches, ["scorer"], [*order_by, "request_line_no"], list_size, "miss_rank"
    ).select(
        "scorer",
        "miss_rank",
        "score_line_no",
        "request_line_no",
        *PAIR_KEYS,
        "score",
        "rating",
        "squared_error",
    )


def error_bands(
    scores: DataFrame,
    truth: DataFrame,
    last_band: int = 4,
    ranking: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Compute each scorer's count and share of absolute errors per one-star ``band``; the last is open-ended."""
    band_counts = [
        F.sum(F.when(F.col("band") == band, F.col("weight")).otherwise(0))
        for band in range(last_band + 1)
    ]
    return (
        Misses.of(scores, truth, ranking)
        .by_band(last_band)
        .groupBy("scorer")
        .agg(F.array(*band_counts).alias("counts"), F.sum("weight").alias("total"))
        .select("scorer", "total", F.posexplode("counts").alias("band", "n"))
        .select("scorer", "band", "n", (F.col("n") / F.col("total")).alias("share"))
    )


def error_by_segment(
    scores: DataFrame,
    truth: DataFrame,
    ratings: DataFrame,
    settings: CfSettings = CfSettings(),
) -> DataFrame:
    """Compute error metrics segmented by user and business rating count, with subtotals under ``all``.

    A ``heavy`` user has enough ratings to fill a neighbor list, and an ``established`` business has enough to meet
    the minimum overlap for a correlation.
    """
    matches = join_scores_to_label_stats(scores, truth)
    segment_rules = {
        "user": (settings.neighbors, "light", "heavy"),
        "business": (settings.min_overlap, "thin", "established"),
    }
    for kind, (threshold, low_label, high_label) in segment_rules.items():
        degree = F.col("count")
        segment = (
            F.when(degree.isNull(), "cold")
            .when(degree < threshold, low_label)
            .otherwise(high_label)
        )
        matches = skew_join(
            matches,
            get_rated_pairs(ratings).groupBy(f"{kind}_id").count(),
            f"{kind}_id",
        )
        matches = matches.withColumn(f"{kind}_segment", segment).drop("count")
    for col_name in ("user_segment", "business_segment"):
        matches = matches.withColumn(
            col_name, F.explode(F.array(col_name, F.lit("all")))
        )
    return matches.groupBy("scorer", "user_segment", "business_segment").agg(
        match_count(),
        pooled_rmse(F.col("score")).alias("rmse"),
        mean(F.col("score") - F.col("rating"), F.col("weight")).alias("bias"),
    )


def calibration(
    scores: DataFrame, truth: DataFrame, bin_width: float = 0.5
) -> DataFrame:
    """Compute the mean score and the mean true rating for each scorer and score bin."""
    bin_low = F.floor(clamp(F.col("score")) / bin_width) * bin_width
    return (
        join_scores_to_label_stats(scores, truth)
        .groupBy("scorer", bin_low.alias("bin_low"))
        .agg(
            match_count(),
            mean(F.col("score"), F.col("weight")).alias("mean_score"),
            mean(F.col("rating"), F.col("weight")).alias("mean_rating"),
        )
    )


def error_quantiles(
    scores: DataFrame,
    truth: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    ranking: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Compute each scorer's ``abs_error`` at each ``percentile`` of its matches, using the nearest-rank method.

    Spark's quantile sketches do not support weights, so this uses a distributed ranking of the errors instead,
    which also makes the result exact.
    """
    return Misses.of(scores, truth, ranking).quantiles(percentiles)
