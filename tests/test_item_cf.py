"""Collaborative filtering on ratings worked by hand, and its handling of long histories."""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from stargauge.operators import similarity, tuning
from stargauge.operators.item_cf import (
    ItemCf,
    compute_requested_similarities,
    score_requests,
)
from stargauge.plans import collaborative_sql, tuning_sql
from stargauge.plans.common_sql import REQUESTED_PAIRS, VALID_RATINGS, item_cf_sql
from stargauge.settings import CfSettings
from stargauge.sources.tables import read_tables
from tests.awkward import write_tables
from tests.building import collect_in_line_order, make_ratings_df, make_requests_df
from tests.comparing import assert_matches_sql, assert_same_rows

RATINGS_BY_USER = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 3, "G": 2},
    "u2": {"A": 3, "B": 3, "C": 3, "D": 3, "G": 5},
    "u3": {"A": 1, "B": 2, "C": 5, "D": 3, "G": 2},
    "u4": {"C": 5, "D": 5, "G": 4},
    "u5": {"E": 2, "F": 3},
    "u6": {"E": 4, "F": 3},
    "u7": {"B": 5, "H": 2},
}
RATINGS = [
    (user, business, stars)
    for user, history in RATINGS_BY_USER.items()
    for business, stars in history.items()
]
REQUESTS = [
    ("u7", "A"),
    ("u5", "A"),
    ("u6", "A"),
    ("u1", "A"),
    ("u4", "A"),
    ("u9", "A"),
    ("u1", "Z"),
]


@pytest.fixture
def by_hand(spark):
    return ItemCf.fit(make_ratings_df(spark, RATINGS))


def with_settings(cf, **overrides):
    return replace(cf, settings=replace(cf.settings, **overrides))


def test_each_branch_matches_hand_computed_score(spark, by_hand):
    expected = [
        ("neighbors", 2, 11 / 3, 4.0),
        ("neighbors", 2, 2.5, 2.0),
        ("neighbors", 2, 3.5, 4.0),
        ("neighbors", 2, 4.5, 4.0),
        ("no_neighbor", 0, 13 / 3, 4.0),
        ("cold", 0, 3.0, 3.0),
        ("cold", 0, 3.0, 3.0),
    ]
    scored = by_hand.score(make_requests_df(spark, REQUESTS))
    assert_same_rows(
        scored, [(i, *REQUESTS[i], *result) for i, result in enumerate(expected)]
    )


def test_neighbor_ties_are_broken_by_higher_rating(spark, by_hand):
    predicted = with_settings(by_hand, neighbors=1).predict(
        make_requests_df(spark, REQUESTS)
    )
    assert collect_in_line_order(predicted, "prediction") == [5, 3, 4, 5, 4, 3, 3]


def test_duplicate_requests_do_not_duplicate_neighbors(spark, by_hand):
    predicted = with_settings(by_hand, neighbors=2).predict(
        make_requests_df(spark, [("u7", "A")] * 2)
    )
    assert collect_in_line_order(predicted, "prediction") == [4, 4]


def test_tiered_cold_start_falls_back_to_known_user_or_business(spark, by_hand):
    requests = make_requests_df(
        spark, [("u9", "H"), ("u4", "Z"), ("u9", "Z"), (None, None)]
    )
    assert collect_in_line_order(
        with_settings(by_hand, cold_start="tiered").predict(requests), "prediction"
    ) == [2, 4, 3, 3]


def test_similarities_match_hand_computed_values(spark):
    requests = make_requests_df(
        spark, [("u4", "A"), ("u7", "A"), ("u5", "F"), ("u4", "D")]
    )
    assert_same_rows(
        compute_requested_similarities(make_ratings_df(spark, RATINGS), requests),
        [
            ("A", "B", 3, "pearson", 1.0),
            ("A", "C", 3, "pearson", -1.0),
            ("A", "D", 3, "pearson", 0.0),
            ("A", "G", 3, "pearson", 0.0),
            ("A", "H", 0, "gap", 0.8),
            ("C", "D", 4, "pearson", 3 / 33**0.5),
            ("D", "D", 4, "pearson", 1.0),
            ("D", "G", 4, "pearson", 1 / 3),
            ("E", "F", 2, "gap", 1.0),
            ("F", "F", 2, "gap", 1.0),
        ],
    )


def test_supports_numeric_ids(spark):
    numeric_ids = {
        "user_id": F.xxhash64("user_id"),
        "business_id": F.ascii("business_id"),
    }
    ratings = make_ratings_df(spark, RATINGS)
    requests = make_requests_df(spark, REQUESTS)
    scored = score_requests(
        ratings.withColumns(numeric_ids), requests.withColumns(numeric_ids)
    )
    assert collect_in_line_order(scored, "prediction") == [4, 2, 4, 4, 4, 3, 3]


@pytest.fixture(scope="module")
def long_history_dir(tmp_path_factory):
    """Write tables for many light users and five with long, overlapping histories who request every business."""
    rng = random.Random(7)
    catalogue = [f"b{i}" for i in range(150)]
    histories = {
        f"heavy{size}": rng.sample(catalogue, size) for size in (149, 90, 50, 30, 25)
    }
    for i in range(70):
        histories[f"light{i}"] = rng.sample(catalogue[:12], 2) + rng.sample(
            catalogue, 2
        )
    rated = [
        (user, business) for user, history in histories.items() for business in history
    ]
    requested = [
        (user, business) for user in list(histories)[:8] for business in catalogue
    ]
    tables = {
        name: [
            (line_no, *pair, rng.choice([1, 2, 3, 4, 4, 5, 5, 10]), None)
            for line_no, pair in enumerate(pairs)
        ]
        for name, pairs in {
            "ratings": rated + rng.sample(rated, 30),
            "requests": requested,
        }.items()
    }
    return write_tables(tmp_path_factory.mktemp("long"), **tables)


@pytest.mark.parametrize(
    ("page_size", "k", "min_overlap"), [(10, 18, 3), (3, 2, 3), (40, 5, 2), (10, 5, 4)]
)
def test_long_history_neighbors_match_sql(
    spark, long_history_dir, page_size, k, min_overlap
):
    ratings, requests = read_tables(spark, long_history_dir, "ratings", "requests")
    cf = ItemCf.fit(
        ratings, CfSettings(neighbors=k, min_overlap=min_overlap, page_size=page_size)
    )
    neighbors_sql = "SELECT user_id, business_id, neighbor_rank, neighbor_id, similarity, rating FROM neighbors"
    expected_sql = item_cf_sql(
        VALID_RATINGS, REQUESTED_PAIRS, neighbors_sql, k, min_overlap
    )
    assert_matches_sql(cf.neighbors(requests), expected_sql, long_history_dir)


@pytest.mark.parametrize(("page_size", "k", "min_overlap"), [(1, 1, 2), (4, 2, 3)])
def test_scores_match_sql_on_small_random_matrices(
    spark, tmp_path, page_size, k, min_overlap
):
    rng = random.Random(page_size)
    ratings, requests = [], []
    for matrix_id in range(300):
        users, businesses = (
            [f"{matrix_id}/{i}" for i in range(rng.randint(1, max_size))]
            for max_size in (7, 12)
        )
        pairs, stars = list(product(users, businesses)), rng.sample(
            [0.0, 1.0, 2.0, 3.5, 3.7, 5.0, 10.0], 3
        )
        ratings += [
            (*pair, rng.choice(stars))
            for pair in rng.choices(pairs, k=rng.randint(1, len(pairs)))
        ]
        requests += [(*pair, None) for pair in pairs]
    tables = {"ratings": ratings, "requests": requests}
    numbered_tables = {
        name: [(i, *row, None) for i, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    data_dir = write_tables(tmp_path, **numbered_tables)

    ratings_df, requests_df = read_tables(spark, data_dir, *tables)
    settings = CfSettings(neighbors=k, min_overlap=min_overlap, page_size=page_size)
    scored = score_requests(
        ratings_df, requests_df.select("line_no", "user_id", "business_id"), settings
    )
    assert_matches_sql(
        scored,
        item_cf_sql(VALID_RATINGS, REQUESTED_PAIRS, k=k, min_overlap=min_overlap),
        data_dir,
    )


def test_tuning_grid_with_shared_candidates_matches_sql(spark, long_history_dir):
    tables = read_tables(spark, long_history_dir, "ratings", "requests")
    errors = tuning.tune_item_cf(*tables, settings=CfSettings(page_size=10))
    assert_matches_sql(errors, tuning_sql.CF_SETTING_ERRORS, long_history_dir)


def test_candidate_selection_tolerates_floating_point_noise_in_means(spark):
    # All twenty means round to the same similarity, so the rating tie-break picks the business with the farthest mean.
    ratings = [("other", "target", 3.0)]
    for step in range(20):
        ratings += [
            ("heavy", f"b{step}", step / 4),
            ("other", f"b{step}", 8 - step / 4 + step * 1e-14),
        ]
    cf = ItemCf.fit(
        make_ratings_df(spark, ratings), CfSettings(neighbors=1, page_size=5)
    )
    (neighbor,) = cf.neighbors(make_requests_df(spark, [("heavy", "target")])).collect()
    assert neighbor.neighbor_id == "b19"


def test_two_full_catalogue_users_scale_linearly(spark):
    # Self-joining these histories would produce 3.6 billion rows, as would joining them to the requests.
    size = 60_000
    light_user = 2 + F.floor(F.col("id") / 12)
    ratings = spark.range(3 * size).select(
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 < 2, F.col("id") % 3)
        .otherwise(light_user)
        .alias("user_id"),
        F.floor(F.col("id") / 3).alias("business_id"),
        (F.pmod(F.xxhash64("id"), 5) + 1.0).alias("rating"),
    )
    requests = ratings.filter("user_id = 0").drop("rating")
    cf = ItemCf.fit(ratings)
    # Each light user brings all pairs among four businesses, including self-pairs, up to the minimum overlap.
    assert (
        cf.correlations.filter("n_common = 3").count()
        == cf.correlations.count()
        == size // 4 * 10
    )
    assert (
        size * 18
        <= cf.candidates(cf.matrix.encode(requests)).count()
        <= size * (4 + 2 * (18 + 4))
    )


@pytest.mark.parametrize(
    ("n_heavy", "heavy_users_ask"), [(3, False), (10, False), (5, True)]
)
def test_full_catalogue_users_add_only_pairs_needed_by_requests(
    spark, tmp_path, n_heavy, heavy_users_ask
):
    def fit_model(size):
        rng = random.Random(size)
        rated = [
            (f"heavy{user}", business)
            for user in range(n_heavy)
            for business in range(size)
        ]
        rated += [(f"light{business // 4}", business) for business in range(size)]
        requested = [(f"light{user}", rng.randrange(size)) for user in range(size // 4)]
        requested += [
            (f"heavy{user}", rng.randrange(size))
            for user in range(n_heavy)
            if heavy_users_ask
        ]
        tables = {
            name: [
                (i, user, f"b{business}", rng.randint(1, 5), None)
                for i, (user, business) in enumerate(pairs)
            ]
            for name, pairs in {"ratings": rated, "requests": requested}.items()
        }
        (data_dir := tmp_path / str(size)).mkdir()
        ratings, requests = read_tables(
            spark, write_tables(data_dir, **tables), *tables
        )
        return (
            ItemCf.fit(ratings, CfSettings(page_size=100), only_for=requests),
            requests,
        )

    # Every pair of businesses has a correlation here: 32 million pairs in the larger catalogue.
    for size in (8000, 200):
        cf, requests = fit_model(size)
        assert (
            0.9 * size
            <= cf.correlations.count()
            <= size + 18 * n_heavy * heavy_users_ask
        )
    scored = cf.score(requests.select("line_no", "user_id", "business_id"))
    assert_matches_sql(scored, collaborative_sql.ITEM_CF_SCORES, str(tmp_path / "200"))


def test_skewed_user_requests_are_spread_across_partitions(spark):
    catalogue = [f"b{i}" for i in range(800)]
    ratings = [(f"u{business}", business, 3.0) for business in catalogue] + [
        ("busy", "b1", 5.0),
        ("busy", "b2", 1.0),
    ]
    cf = ItemCf.fit(make_ratings_df(spark, ratings), CfSettings(page_size=10))
    requests = cf.matrix.encode(
        make_requests_df(spark, [("busy", business) for business in catalogue])
    )
    partition_sizes = [
        n
        for _, n in cf.candidates(requests)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1600
    assert max(partition_sizes) < 500
