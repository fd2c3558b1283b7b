"""Tests that estimates stay within their error bounds and that duplicate pairs do not cause a join explosion."""

import math
import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stargauge.functions.draws import poisson
from stargauge.operators import comparison, evaluation
from stargauge.operators.matching import compute_prediction_rmse
from stargauge.plans import evaluation as evaluation_plans
from stargauge.plans import ratings
from stargauge.plans.common_sql import MATCHES, VALID_RATINGS
from stargauge.sources.tables import read_tables
from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, run_sql


def test_approx_rater_counts_are_within_five_percent(spark, tmp_path):
    rng = random.Random(5)
    timestamps = [None, datetime(2022, 12, 31, 23, 59, 59), datetime(2023, 1, 1)]
    skewed_rows = [
        (
            10_000 + i,
            f"u{rng.randrange(40_000)}",
            f"b{int(rng.paretovariate(0.7))}",
            4.0,
            rng.choice(timestamps),
        )
        for i in range(80_000)
    ]
    empty_user_id_row = (-10_000, "", "quiet", 1.0, None)
    data_dir = write_tables(
        tmp_path,
        ratings=[
            *generate_edge_case_tables(seed=2)["ratings"],
            *skewed_rows,
            empty_user_id_row,
        ],
    )
    query = f"""
        SELECT business_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['all', coalesce(year(rated_at)::TEXT, 'unknown')]) AS period FROM {VALID_RATINGS})
        GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in run_sql(query, data_dir)}
    estimates = {
        row[:3]: row[3]
        for row in ratings.approx_rater_counts(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize("decimals", [0, 6])
def test_bootstrap_interval_matches_normal_approximation(spark, tmp_path, decimals):
    rng = random.Random(9)
    requests = [(i, f"u{i % 1500}", "b", rng.randint(1, 5), None) for i in range(2000)]
    scores = [
        (i, "s", f"u{i % 1500}", "b", round(rng.gauss(3, 1), decimals), None)
        for i in range(1800)
    ]
    data_dir = write_tables(tmp_path, requests=requests, outside_scores=scores)
    squared_errors = [
        value for (value,) in run_sql(f"SELECT miss * miss FROM {MATCHES}", data_dir)
    ]
    rmse = math.sqrt(statistics.fmean(squared_errors))
    half_width = (
        0.98
        * statistics.stdev(squared_errors)
        / (rmse * math.sqrt(len(squared_errors)))
    )

    (row,) = evaluation_plans.rmse_interval(spark, data_dir).collect()
    assert (row.n, row.rmse) == (len(squared_errors), pytest.approx(rmse))
    assert [rmse - row.rmse_low, row.rmse_high - rmse] == pytest.approx(
        [half_width] * 2, rel=0.3
    )


@pytest.mark.parametrize("mean", [1, 2, 30, 400])
def test_poisson_samples_match_expected_distribution(spark, mean):
    n = 200_000
    observed = dict(
        spark.range(n).groupBy(poisson(F.lit(mean), "id")).count().collect()
    )
    expected = {
        k: n * math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(3 * mean + 10)
    }
    chi_square_terms = [
        (observed.get(k, 0) - count) ** 2 / count
        for k, count in expected.items()
        if count > 5
    ]
    assert sum(chi_square_terms) < len(chi_square_terms) + 4 * math.sqrt(
        2 * len(chi_square_terms)
    )


def test_poisson_samples_have_expected_moments_for_large_mean(spark):
    mean = 4 * 10**10
    z_scores_df = spark.range(20_000).select(
        ((poisson(F.lit(mean), "id") - mean) / math.sqrt(mean)).alias("z")
    )
    assert z_scores_df.select(F.avg("z"), F.stddev("z")).first() == pytest.approx(
        (0, 1), abs=0.03
    )


def test_bootstrap_is_independent_of_partitioning(spark, awkward_dir):
    scores_df, labels_df = read_tables(spark, awkward_dir, "outside_scores", "requests")
    rows = comparison.rmse_interval(scores_df, labels_df).collect()
    assert all(0 <= row.rmse_low <= row.rmse_high for row in rows)
    assert_same_rows(
        comparison.rmse_interval(scores_df.repartition(5), labels_df.repartition(3)),
        rows,
    )
    reference_sql = (
        f"SELECT scorer, count(*), sqrt(avg(miss * miss)) FROM {MATCHES} GROUP BY ALL"
    )
    assert_same_rows([row[:3] for row in rows], run_sql(reference_sql, awkward_dir))


def test_metrics_are_exact_for_forty_billion_matches_on_one_key(spark):
    duplicates_df = spark.range(200_000).select(
        F.col("id").alias("line_no"),
        F.lit("u").alias("user_id"),
        F.lit("b").alias("business_id"),
    )
    labels_df = duplicates_df.withColumn("rating", 1.0 + 2 * (F.col("line_no") % 2))
    scores_df = duplicates_df.withColumns(
        {"scorer": F.lit("s"), "score": F.lit(3.0), "prediction": F.lit(3.0)}
    )
    n = 200_000**2

    assert_same_rows(compute_prediction_rmse(scores_df, labels_df), [(n, math.sqrt(2))])
    assert_same_rows(
        evaluation.leaderboard(scores_df, labels_df),
        [("s", 200_000, n, math.sqrt(2), 1.0, 1.0, 1)],
    )
    assert_same_rows(
        evaluation.error_quantiles(scores_df, labels_df, [50, 51]),
        [("s", 50, n, 0.0), ("s", 51, n, 2.0)],
    )
    worst_df = evaluation.worst_predictions(scores_df, labels_df).select(
        "miss_rank", "score_line_no", "request_line_no"
    )
    assert_same_rows(worst_df, [(i + 1, 0, 2 * i) for i in range(100)])
