"""Scorer comparison: ranking metrics, paired significance tests and bootstrap confidence intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.draws import log_normal, poisson
from stargauge.functions.metrics import root_mean_squared, squared_error
from stargauge.functions.numbers import clamp
from stargauge.operators.grids import explode_param_grid
from stargauge.operators.grouping import repartition_by_keys, top_k_per_group
from stargauge.operators.matching import aggregate_squared_errors
from stargauge.operators.ratings import PAIR_KEYS, get_latest_per_pair

# Differences in squared error below this tolerance are treated as floating-point noise.
_TIE_TOLERANCE = 1e-9


def ranking_quality(scores: DataFrame, truth: DataFrame, k: int = 10) -> DataFrame:
    """Compute each scorer's mean NDCG@k and top-1 hit rate over its per-user business rankings.

    Only users with at least two businesses that have both a score and a rating are included.
    """
    labeled = _join_latest_scores(scores, truth).withColumn(
        "gain", clamp(F.col("rating"))
    )
    is_ideal, gain = F.col("ideal"), F.col("gain")
    order_by = [F.when(is_ideal, gain).otherwise(F.col("score")).desc(), "business_id"]
    both_orderings = labeled.select("*", explode_param_grid(ideal=[False, True]))
    top_k = top_k_per_group(
        both_orderings, ["scorer", "user_id", "ideal"], order_by, max(k, 2)
    )

    discounted_gain = F.when(F.col("rank") <= k, gain / F.log2(F.col("rank") + 1))
    user_metrics = top_k.groupBy("scorer", "user_id").agg(
        F.max("rank").alias("n_ranked"),
        (
            F.sum(F.when(~is_ideal, discounted_gain))
            / F.sum(F.when(is_ideal, discounted_gain))
        ).alias("ndcg"),
        (F.max(F.when(~is_ideal & (F.col("rank") == 1), gain)) == F.max(gain))
        .cast("int")
        .alias("top_hit"),
    )
    return (
        user_metrics.filter(F.col("n_ranked") >= 2)
        .groupBy("scorer")
        .agg(
            F.count("*").alias("n_users"),
            F.avg("ndcg").alias("ndcg"),
            F.avg("top_hit").alias("top_hit_rate"),
        )
    )


def compare_scorers_pairwise(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute RMSE, win counts and a paired t-statistic for every two scorers, on the rated pairs both scored.

    A negative ``t_stat`` favors ``scorer_a``. It is null when the error differences have no variance.
    """
    errors = _join_latest_scores(scores, truth).select(
        *PAIR_KEYS, "scorer", squared_error(F.col("score"), F.col("rating"))
    )
    paired_errors = errors.toDF(*PAIR_KEYS, "scorer_a", "error_a").join(
        errors.toDF(*PAIR_KEYS, "scorer_b", "error_b"), list(PAIR_KEYS)
    )
    error_diff = F.col("error_a") - F.col("error_b")
    diff_stddev = F.stddev_samp(error_diff)
    return (
        paired_errors.filter(F.col("scorer_a") < F.col("scorer_b"))
        .groupBy("scorer_a", "scorer_b")
        .agg(
            F.count("*").alias("n"),
            root_mean_squared(F.col("error_a")).alias("rmse_a"),
            root_mean_squared(F.col("error_b")).alias("rmse_b"),
            F.count_if(error_diff < -_TIE_TOLERANCE).alias("wins_a"),
            F.count_if(error_diff > _TIE_TOLERANCE).alias("wins_b"),
            F.when(
                diff_stddev >= _TIE_TOLERANCE,
                F.avg(error_diff) / (diff_stddev / F.sqrt(F.count("*"))),
            ).alias("t_stat"),
        )
    )


def rmse_interval(
    scores: DataFrame,
    truth: DataFrame,
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each scorer's ``rmse`` with a bootstrap confidence interval from ``rmse_low`` to ``rmse_high``.

    Uses a single-pass Poisson bootstrap: each match gets a Poisson-distributed count in each resample. Random
    draws are derived from hashes of the data, so they are deterministic across partitionings and task retries.

    A pair with very many distinct scores and true ratings is resampled in aggregate. Its match count is drawn as
    usual, but its mean squared error, an average over thousands of matches, is a single near-normal draw with
    exactly the mean and variance of sampling them individually. ``n`` and ``rmse`` are always exact.
    """
    weight, resample, sample_count, mse, dispersion = map(
        F.col, ["weight", "resample", "times", "squares", "dispersion"]
    )
    # Key an aggregated pair by its ids, because the last digits of its mean depend on summation order.
    pool_key = F.xxhash64(
        F.lit(seed), "scorer", F.when(F.col("user_id").isNull(), mse), *PAIR_KEYS
    )
    # A sum of Poisson variables is Poisson, so one draw per pool is enough. Resample 0 is the original data.
    samples = (
        repartition_by_keys(
            aggregate_squared_errors(scores, truth)
            .withColumn("pool", pool_key)
            .drop(*PAIR_KEYS),
            "pool",
        )
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn(
            "times",
            F.when(resample == 0, weight).otherwise(
                poisson(weight, "pool", "resample")
            ),
        )
    )
    has_variance = (resample > 0) & (dispersion > 0) & (sample_count > 0)
    sampled_mse = F.when(
        has_variance, mse * log_normal(dispersion / sample_count, "pool", "resample")
    ).otherwise(mse)
    resample_metrics = samples.groupBy("scorer", "resample").agg(
        F.sum(sample_count).alias("n"),
        root_mean_squared(sampled_mse, sample_count).alias("rmse"),
    )
    bootstrap_rmse = F.when((resample > 0) & (F.col("n") > 0), F.col("rmse"))
    observed_rmse = F.min_by("rmse", resample)
    return resample_metrics.groupBy("scorer").agg(
        F.min_by("n", resample).alias("n"),
        observed_rmse.alias("rmse"),
        F.coalesce(
            F.percentile(bootstrap_rmse, (1 - confidence) / 2), observed_rmse
        ).alias("rmse_low"),
        F.coalesce(
            F.percentile(bootstrap_rmse, (1 + confidence) / 2), observed_rmse
        ).alias("rmse_high"),
    )


def _join_latest_scores(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Join each scorer's latest ``score`` for a pair to that pair's latest ``rating``."""
    return get_latest_per_pair(scores, "score", "scorer").join(
        get_latest_per_pair(truth, "rating"), list(PAIR_KEYS)
    )
