"""Test reports on small datasets against hand-calculated results."""

import math
from datetime import datetime

from stargauge.operators import comparison, tuning
from stargauge.operators.features import FEATURES, feature_drift
from stargauge.operators.offsets import predict_bias_baseline
from stargauge.operators.past import build_point_in_time_features
from stargauge.sources.tables import SCHEMAS
from tests.building import make_df, make_ratings_df, make_requests_df
from tests.comparing import assert_same_rows


def create_external_scores_df(spark, scores):
    return make_df(
        spark,
        SCHEMAS["outside_scores"],
        [(line_no, *score, None) for line_no, score in enumerate(scores)],
    )


def create_yearly_ratings_df(spark, ratings):
    rows = [
        (line_no, *rating, datetime(year, 6, 1))
        for line_no, (*rating, year) in enumerate(ratings)
    ]
    return make_df(spark, SCHEMAS["ratings"], rows)


def test_feature_drift(spark):
    # The bin edges are 1 and 2. With add-one smoothing, the counts are 3, 3, 1 (training) and 1, 2, 4 (scoring).
    training_df, scoring_df = (
        make_df(
            spark,
            ", ".join(f"{name} double" for name in FEATURES),
            [[value] * 5 for value in values],
        )
        for values in ([1, 1, 2, 2], [2, 3, 3, 3])
    )
    psi = (2 * math.log(3) + math.log(1.5) + 3 * math.log(4)) / 7
    assert_same_rows(
        feature_drift(training_df, scoring_df), [(name, 3, psi) for name in FEATURES]
    )


def test_ranking_quality(spark):
    # User u's ranking is reversed, v's is correct, and w has only one item, so there is nothing to rank.
    truth_df = make_ratings_df(
        spark,
        [
            ("u", "a", 5.0),
            ("u", "b", 1.0),
            ("v", "a", 2.0),
            ("v", "b", 4.0),
            ("w", "a", 3.0),
        ],
    )
    scores_df = create_external_scores_df(
        spark,
        [
            ("s", user, *item_score)
            for user in "uvw"
            for item_score in [("a", 1.0), ("b", 2.0)]
        ],
    )
    reversed_ndcg = (1 + 5 / math.log2(3)) / (5 + 1 / math.log2(3))
    assert_same_rows(
        comparison.ranking_quality(scores_df, truth_df),
        [("s", 2, (reversed_ndcg + 1) / 2, 0.5)],
    )


def test_pairwise_scorer_comparison(spark):
    # The squared errors are 0, 1, 1 and 4, 1, 0. The paired differences have mean -1 and sample variance 7.
    truth_df = make_ratings_df(spark, [(user, "b", 3.0) for user in "uvw"])
    predictions = {"first": [3.0, 4.0, 2.0], "second": [5.0, 2.0, 3.0]}
    scores = [
        (scorer, user, "b", stars[i])
        for scorer, stars in predictions.items()
        for i, user in enumerate("uvw")
    ]
    expected = (
        "first",
        "second",
        3,
        math.sqrt(2 / 3),
        math.sqrt(5 / 3),
        1,
        1,
        -math.sqrt(3 / 7),
    )
    assert_same_rows(
        comparison.compare_scorers_pairwise(
            create_external_scores_df(spark, scores), truth_df
        ),
        [expected],
    )


def test_bias_baseline(spark):
    # The global mean is 3. Business biases: a = 2/3, b = -1. User biases: u = (4/3 - 1) / 3 = 1/9, v = -1/3.
    ratings_df = make_ratings_df(
        spark, [("u", "a", 5.0), ("v", "a", 3.0), ("u", "b", 1.0)]
    )
    requests_df = make_requests_df(
        spark, [("v", "b"), ("u", "new"), ("new", "a"), ("new", "new")]
    )
    predictions_df = predict_bias_baseline(
        ratings_df, requests_df, n_sweeps=1, damping=1.0
    ).select("line_no", "prediction")
    assert_same_rows(predictions_df, enumerate([5 / 3, 28 / 9, 11 / 3, 3.0]))


def test_fitted_blend_weight(spark):
    # Both cold-start users default to three stars: alpha = (-2 * -1 + 1 * 0) / (4 + 1), giving blends of 4.2 and 2.4.
    ratings_df = make_ratings_df(spark, [("w", "b", 1.0)])
    truth_df = make_ratings_df(spark, [("u", "b", 4.0), ("v", "b", 2.0)])
    scores_df = create_external_scores_df(
        spark, [("s", "u", "b", 5.0), ("s", "v", "b", 2.0)]
    )
    expected = ("s", "none", 2, 0.4, math.sqrt(0.1), math.sqrt((0.98**2 + 0.01**2) / 2))
    assert_same_rows(
        tuning.fit_blend_weight(scores_df, truth_df, ratings_df), [expected]
    )


def test_point_in_time_features(spark, configure):
    # Line 1 arrived late: it has the earliest event time but supersedes line 0. Lines 2 and 3 share a timestamp.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history = [
        ("a", 1.0, 2021),
        ("a", 5.0, 2020),
        ("a", 3.0, 2022),
        ("b", 2.0, 2022),
        ("a", 4.0, 2023),
    ]
    features_df = build_point_in_time_features(
        create_yearly_ratings_df(spark, [("u", *rating) for rating in history])
    )
    expected = [
        (1, 5.0, 1, 5.0),
        (0, 0.0, 0, 0.0),
        (1, 5.0, 2, 3.0),
        (1, 5.0, 0, 0.0),
        (2, 2.5, 3, 3.0),
    ]
    assert_same_rows(
        features_df.drop("user_id", "business_id", "rating"),
        [(line_no, *row) for line_no, row in enumerate(expected)],
    )
