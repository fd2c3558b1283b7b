"""Tests for evaluation reports on one hot join key whose scores and ratings are distinct, so no matches collapse."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.operators.comparison import rmse_interval
from stargauge.operators.evaluation import (
    error_bands,
    error_quantiles,
    leaderboard,
    worst_predictions,
)
from stargauge.operators.matching import aggregate_squared_errors
from stargauge.operators.misses import RankingSettings
from stargauge.plans.evaluation_sql import ERROR_BANDS, ERROR_QUANTILES
from stargauge.sources.tables import read_tables
from tests.awkward import write_tables
from tests.building import make_ratings_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.metering import metered

# The join would produce ten billion rows, far too many to materialize.
SIZE = 100_000


@pytest.fixture
def scores_and_truth(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(SIZE).selectExpr(
        "id as line_no", "'u' as user_id", "'b' as business_id", "double(id) as rating"
    )
    return df.withColumnRenamed("rating", "score").withColumn("scorer", F.lit("s")), df


def test_leaderboard_matches_closed_form(scores_and_truth):
    (row,) = leaderboard(*scores_and_truth).collect()
    assert (row.n_scores, row.n, row.place) == (SIZE, SIZE**2, 1)
    assert (row.rmse, row.mae) == pytest.approx(
        (math.sqrt((SIZE**2 - 1) / 6), (SIZE**2 - 1) / (3 * SIZE)), rel=1e-11
    )
    assert row.bias == pytest.approx(0, abs=1e-9)


def test_worst_predictions_pair_opposite_extremes(scores_and_truth):
    extremes = [*range(100), *range(SIZE - 100, SIZE)]
    expected = sorted(
        (-abs(score - rating), score, rating)
        for score in extremes
        for rating in extremes
    )[:100]
    worst = sorted(worst_predictions(*scores_and_truth).collect())
    assert [(row.score_line_no, row.request_line_no) for row in worst] == [
        match[1:] for match in expected
    ]


def count_matches_within(max_error):
    """Return the number of matches whose absolute error is at most the integer `max_error`."""
    return SIZE**2 - (SIZE - max_error) * (SIZE - max_error - 1)


def test_error_bands_match_closed_form(scores_and_truth):
    counts = [
        SIZE,
        2 * (SIZE - 1),
        2 * (SIZE - 2),
        2 * (SIZE - 3),
        SIZE**2 - count_matches_within(3),
    ]
    assert_same_rows(
        error_bands(*scores_and_truth),
        [("s", band, n, n / SIZE**2) for band, n in enumerate(counts)],
    )


def test_error_quantiles_match_closed_form(scores_and_truth):
    expected = [
        (
            "s",
            percent,
            SIZE**2,
            float(
                next(
                    error
                    for error in range(SIZE)
                    if 100 * count_matches_within(error) >= percent * SIZE**2
                )
            ),
        )
        for percent in (50, 90, 99)
    ]
    assert_same_rows(error_quantiles(*scores_and_truth), expected)


def test_mix_of_ranked_and_enumerated_pairs_matches_sql(spark, tmp_path):
    rng = random.Random(5)

    def draw_value():
        """Draw a score or rating. Tenths can differ by an integer plus a rounding error that decides the error band."""
        return rng.choice(
            [rng.randrange(60) / 10] * 3
            + [rng.uniform(0, 6), 3.0, 1e-17, -0.0, None, math.nan]
        )

    def draw_user():
        return rng.choice(["hot", "hot", "warm", f"u{rng.randrange(80)}", None])

    truth = [(i, draw_user(), "b", draw_value(), None) for i in range(400)] + [
        (-1, "hot", "b", -1.7e308, None)
    ]
    scores = [
        (i, rng.choice("xy"), draw_user(), "b", draw_value(), None) for i in range(200)
    ]
    scores += [
        (-1, "x", "hot", "b", 1.7e308, None),
        (-2, "ranked only", "warm", "b", 3.0, None),
    ]
    scores += [(-3 - i, "listed only", f"u{i}", "b", 2.0, None) for i in range(80)]
    data_dir = write_tables(tmp_path, outside_scores=scores, requests=truth)
    tables = read_tables(spark, data_dir, "outside_scores", "requests")
    small_settings = RankingSettings(max_listed=4, node_bits=3, n_probes=400)
    assert_matches_sql(
        error_bands(*tables, ranking=small_settings), ERROR_BANDS, data_dir
    )
    assert_matches_sql(
        error_quantiles(*tables, ranking=small_settings), ERROR_QUANTILES, data_dir
    )


def make_scores_and_truth(spark, scores, ratings):
    scored, truth = (
        make_ratings_df(spark, [("u", "b", value) for value in values])
        for values in (scores, ratings)
    )
    return (
        scored.withColumnRenamed("rating", "score").withColumn("scorer", F.lit("s")),
        truth,
    )


def test_rmse_interval_matches_closed_form_with_low_shuffle_volume(
    spark, scores_and_truth, tmp_path
):
    with metered(spark, tmp_path) as metrics:
        (row,) = rmse_interval(*scores_and_truth).collect()
    mse = (SIZE**2 - 1) / 6
    fourth_moment = (SIZE**2 - 1) * (2 * SIZE**2 - 3) / 30
    half_width = 0.98 * math.sqrt((fourth_moment - mse**2) / mse) / SIZE
    assert (row.n, row.rmse) == (SIZE**2, pytest.approx(math.sqrt(mse), rel=1e-11))
    assert [row.rmse - row.rmse_low, row.rmse_high - row.rmse] == pytest.approx(
        [half_width] * 2, rel=0.3
    )
    assert metrics.shuffled_rows < 10 * SIZE


@pytest.mark.parametrize(
    ("n_scores", "n_ratings", "n_pools"), [(5, 5, 1), (4, 30, 120), (30, 4, 120)]
)
def test_aggregated_squared_errors_preserve_moments(
    spark, n_scores, n_ratings, n_pools
):
    rng = np.random.default_rng(3)
    scores, ratings = (
        1 + rng.exponential(size=n).repeat(rng.integers(1, 4, n))
        for n in (n_scores, n_ratings)
    )
    sq_errors = np.subtract.outer(scores, ratings) ** 2
    tables = make_scores_and_truth(
        spark, [*scores, None, math.inf], [*ratings, math.nan]
    )
    moments = aggregate_squared_errors(*tables, max_listed=4).selectExpr(
        "count(*)",
        "sum(weight)",
        "sum(weight * squares)",
        "sum(weight * squares * squares * (1 + dispersion))",
    )
    assert moments.first() == pytest.approx(
        (n_pools, sq_errors.size, sq_errors.sum(), (sq_errors**2).sum()), rel=1e-10
    )


def test_aggregated_bootstrap_agrees_with_per_match_bootstrap_despite_outlier(spark):
    rng = np.random.default_rng(4)
    scores = rng.normal(3, 1, 70)
    ratings = [*rng.uniform(1, 5, 69), 1000.0]
    sq_errors = np.subtract.outer(scores, ratings).ravel() ** 2
    weights = rng.poisson(size=(3000, sq_errors.size))
    expected = np.percentile(
        np.sqrt(weights @ sq_errors / weights.sum(axis=1)), [2.5, 97.5]
    ) - math.sqrt(sq_errors.mean())

    scored, truth = make_scores_and_truth(spark, scores, ratings)
    (row,) = rmse_interval(scored, truth, n_resamples=3000).collect()
    assert [row.rmse_low - row.rmse, row.rmse_high - row.rmse] == pytest.approx(
        list(expected), rel=0.15
    )
    assert_same_rows(
        rmse_interval(scored.repartition(5), truth.repartition(3), n_resamples=3000),
        [row],
    )
