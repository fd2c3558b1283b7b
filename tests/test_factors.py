"""Tests for matrix factorization training and the exactness of its pruned top-k search."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge.functions.metrics import rmse
from stargauge.operators.factors import FactorModel
from stargauge.operators.least_squares import solve_ridge_by_key
from stargauge.operators.matrix import RatingMatrix
from stargauge.operators.offsets import predict_bias_baseline
from stargauge.operators.ratings import filter_labelled_requests
from stargauge.settings import FactorSettings
from stargauge.sources.tables import read_tables
from tests.awkward import write_tables
from tests.comparing import assert_same_rows
from tests.metering import metered
from tests.tastes import generate_preference_tables

# Weak regularization produces factor vectors with large norms.
LOW_REGULARIZATION_SETTINGS = FactorSettings(rank=3, regularization=0.05)


@pytest.fixture(scope="module")
def two_tastes_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tastes"), **generate_preference_tables(taste=0.8)
    )


def test_latent_factors_outperform_bias_baseline(spark, two_tastes_dir):
    ratings, requests = read_tables(spark, two_tastes_dir, "ratings", "requests")
    rmse_expr = rmse(F.col("prediction"), F.col("rating"))
    (factor_rmse,) = (
        FactorModel.fit(ratings, LOW_REGULARIZATION_SETTINGS)
        .predict(filter_labelled_requests(requests))
        .agg(rmse_expr)
        .first()
    )
    (baseline_rmse,) = (
        predict_bias_baseline(ratings, filter_labelled_requests(requests), n_sweeps=3)
        .agg(rmse_expr)
        .first()
    )
    assert factor_rmse < 0.8 * baseline_rmse


@pytest.mark.parametrize("length", [1, 8])
def test_ridge_solution_matches_numpy_for_key_spanning_partitions(spark, length):
    vector = F.array(*[F.randn(axis) for axis in range(length)]).alias("vector")
    df = spark.range(600, numPartitions=7).select(
        F.least("id", F.lit(2)).alias("key"), vector, F.rand(9).alias("y")
    )
    for key, solution in solve_ridge_by_key(
        df, "key", "vector", "y", length, 0.1
    ).collect():
        key_rows = df.filter(F.col("key") == key).collect()
        x = np.array([row.vector for row in key_rows])
        y = np.array([row.y for row in key_rows])
        assert solution == pytest.approx(
            np.linalg.solve(x.T @ x + 0.1 * len(x) * np.eye(length), x.T @ y)
        )


def test_model_is_independent_of_partitioning(spark, two_tastes_dir, configure):
    ratings, requests = read_tables(spark, two_tastes_dir, "ratings", "requests")
    settings = FactorSettings(rank=3, n_sweeps=2, regularization=0.05, offset_sweeps=1)
    expected = (
        FactorModel.fit(ratings, settings).predict(requests.drop("rating")).collect()
    )
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert_same_rows(
        FactorModel.fit(ratings.repartition(7), settings).predict(
            requests.drop("rating")
        ),
        expected,
    )


def test_als_iteration_shuffles_vectors_instead_of_normal_equations(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    n_ratings = 20_000
    settings = FactorSettings(n_sweeps=1, offset_sweeps=1)
    ratings = spark.range(n_ratings).selectExpr(
        "id as line_no",
        "id div 3 as user_id",
        "hash(id) % 3000 as business_id",
        "xxhash64(id) % 3 + 3d as rating",
    )
    with metered(spark, tmp_path) as metrics:
        FactorModel.fit(ratings, settings)
    equation_bytes = 8 * settings.rank * (settings.rank + 3) / 2
    assert metrics.shuffled_bytes < 2 * n_ratings * equation_bytes


@pytest.mark.parametrize("folder", ["two_tastes_dir", "awkward_dir"])
def test_recommendations_match_brute_force(spark, request, folder):
    model = FactorModel.fit(
        *read_tables(spark, request.getfixturevalue(folder), "ratings"),
        LOW_REGULARIZATION_SETTINGS,
    )
    businesses = model.businesses.join(model.matrix.businesses, "business").collect()
    rated_pairs = {(cell.user, cell.business) for cell in model.matrix.cells.collect()}
    expected = []
    for user in model.matrix.with_user_id(model.users).collect():
        scores = {
            item.business_id: item.business_offset
            + float(np.dot(user.user_vector, item.business_vector))
            for item in businesses
            if (user.user, item.business) not in rated_pairs
        }
        for rank, business_id in enumerate(
            sorted(scores, key=scores.get, reverse=True)[:10], start=1
        ):
            expected.append(
                (
                    user.user_id,
                    rank,
                    business_id,
                    model.mean + user.user_offset + scores[business_id],
                )
            )
    assert_same_rows(model.recommend(), expected)


def test_scored_pair_count_grows_slowly_with_catalogue_size(spark, monkeypatch):
    original_visits = FactorModel._visits
    pair_counts = Counter()

    def make_factors_df(entity, count):
        vector = F.array(*[0.1 * F.randn(axis) for axis in range(3)])
        df = spark.range(count).select("id", "id", 0.5 * F.randn(9), vector)
        return df.toDF(entity, f"{entity}_id", f"{entity}_offset", f"{entity}_vector")

    def visits_spy(model, *tables):
        pair_counts[model.businesses.count()] += (
            pairs := original_visits(model, *tables)
        ).count()
        return pairs

    monkeypatch.setattr(FactorModel, "_visits", visits_spy)
    for n_businesses in (400, 40_000):
        users = make_factors_df("user", 100)
        businesses = make_factors_df("business", n_businesses)
        matrix = RatingMatrix(
            users, businesses, spark.range(0).selectExpr("id as user", "id as business")
        )
        assert (
            FactorModel(matrix, 3.0, users, businesses, 3).recommend().count() == 1000
        )
    assert pair_counts[40_000] < 1.5 * pair_counts[400] < 100 * 60


def test_recommendations_are_unchanged_above_broadcast_threshold(
    spark, two_tastes_dir, monkeypatch
):
    settings = FactorSettings(rank=3, n_sweeps=1, regularization=0.05, offset_sweeps=1)
    model = FactorModel.fit(*read_tables(spark, two_tastes_dir, "ratings"), settings)
    broadcast_result = model.recommend(list_size=3).collect()
    monkeypatch.setattr("stargauge.operators.factors._MAX_BROADCAST", 9)
    assert_same_rows(model.recommend(list_size=3), broadcast_result)
