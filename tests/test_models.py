"""Tests for queries that use a fitted model: accuracy on held-out ratings and output invariants."""

import math
from itertools import permutations
from statistics import fmean

import pytest
from stargauge.operators.ratings import filter_labelled_requests
from stargauge.plans import (
    collaborative_sql,
    delivery,
    delivery_sql,
)
from stargauge.plans.common_sql import VALID_RATINGS
from stargauge.settings import TreeSettings
from stargauge.sources.tables import read_tables
from tests.comparing import assert_same_rows, run_sql

TYPED_SOURCE_SQL = {
    "train": VALID_RATINGS,
    "test": "requests",
    "cf": collaborative_sql.ITEM_CF_SCORES,
}
FILE_SOURCE_SQL = {
    "train": delivery_sql.TRAINING_RATINGS,
    "test": delivery_sql.TEST_PAIRS,
    "cf": delivery_sql.CF_PREDICTIONS,
}
SMALL_TREE_SETTINGS = TreeSettings(n_trees=3, max_depth=3)


def rmse(errors):
    return math.sqrt(fmean(error * error for error in errors))


def assert_valid_and_beats_baseline(rows, source, data_dir, column="prediction"):
    """Assert one finite score per request, equal scores for duplicate pairs, and RMSE 5% below the mean baseline."""
    requests = run_sql(
        f"SELECT line_no, user_id, business_id, rating FROM {source['test']}", data_dir
    )
    assert_same_rows([row[:3] for row in rows], [request[:3] for request in requests])
    assert all(math.isfinite(row[column]) for row in rows)
    assert len({(*row[1:3], row[column]) for row in rows}) == len(
        {row[1:3] for row in rows}
    )

    [(mean,)] = run_sql(f"SELECT avg(rating) FROM {source['train']}", data_dir)
    labels = {
        line_no: rating
        for line_no, *_, rating in requests
        if rating is not None and math.isfinite(rating)
    }
    model_rmse = rmse(
        row[column] - labels[row.line_no] for row in rows if row.line_no in labels
    )
    assert model_rmse <= 0.95 * rmse(mean - rating for rating in labels.values())


def assert_blended(rows):
    for row in rows:
        assert row.prediction == round(
            min(5.0, max(1.0, 0.01 * row.cf_score + 0.99 * row.model_score)), 2
        )


@pytest.mark.parametrize(("query", "source"), [(delivery.model_job, FILE_SOURCE_SQL)])
def test_tree_model_beats_mean_baseline(spark, tasteful_dir, query, source):
    assert_valid_and_beats_baseline(
        query(spark, tasteful_dir).collect(), source, tasteful_dir
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [(delivery.hybrid_job, FILE_SOURCE_SQL)],
)
def test_hybrid_blends_exact_cf_predictions_with_accurate_tree_scores(
    spark, tasteful_dir, query, source
):
    rows = query(spark, tasteful_dir).collect()
    assert_valid_and_beats_baseline(rows, source, tasteful_dir, "model_score")
    assert_blended(rows)
    cf_predictions = run_sql(
        f"SELECT line_no, prediction FROM {source['cf']}", tasteful_dir
    )
    assert_same_rows([(row.line_no, row.cf_score) for row in rows], cf_predictions)


def test_rmse_report_matches_written_predictions(spark, tasteful_dir, tmp_path):
    (report,) = delivery.hybrid_rmse_job(
        spark, tasteful_dir, str(tmp_path / "out")
    ).collect()
    mean_sql = f"(SELECT avg(rating) FROM {FILE_SOURCE_SQL['train']})"
    for predictor in ("cf", "model", "hybrid"):
        expected_sql = f"""
            SELECT count(*), sqrt(avg(({mean_sql} - rating) ** 2)), sqrt(avg((prediction - rating) ** 2))
            FROM read_csv('{tmp_path}/out/{predictor}/part-*')
            JOIN {FILE_SOURCE_SQL["test"]} USING (user_id, business_id) WHERE rating IS NOT NULL"""
        actual = (report.n, report.baseline_rmse, report[f"{predictor}_rmse"])
        assert_same_rows([actual], run_sql(expected_sql, tasteful_dir))
    assert max(report.model_rmse, report.hybrid_rmse) <= 0.95 * report.baseline_rmse
    assert report.hybrid_rmse <= report.model_rmse + 0.02


def compute_baseline_error(spark, data_dir):
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    mean = fmean(
        row.rating
        for row in filter_labelled_requests(ratings)
        .dropna(subset=["user_id", "business_id"])
        .collect()
    )
    labels = [row.rating for row in filter_labelled_requests(requests).collect()]
    return len(labels), rmse(mean - rating for rating in labels)
