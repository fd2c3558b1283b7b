"""Tests for the shuffle and storage volume of batch scoring, with long ids and some long user histories."""

import random
from string import ascii_letters

import pytest

from stargauge.operators import overlaps, tuning
from stargauge.operators.item_cf import ItemCf, score_requests
from stargauge.operators.matrix import RatingMatrix
from stargauge.operators.ratings import PAIR_KEYS
from stargauge.plans import collaborative_sql, tuning_sql
from stargauge.settings import CfSettings
from stargauge.sources.tables import read_tables
from tests.awkward import write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.metering import metered

N_USERS = 500
N_BUSINESSES = 600
HISTORY_SIZE = 12
N_ASKED = 30
N_REQUESTS = N_USERS * N_ASKED
PAGED_SETTINGS = CfSettings(page_size=200)
PREDICTIONS_SQL = f"SELECT line_no, user_id, business_id, prediction FROM {collaborative_sql.ITEM_CF_SCORES}"


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Users who ask about more than they rated, and two long histories. The 22-letter ids are made up for the test."""
    rng = random.Random(9)
    ids = [
        "".join(rng.choices(ascii_letters, k=22)) for _ in range(N_USERS + N_BUSINESSES)
    ]
    users, businesses = ids[:N_USERS], ids[N_USERS:]

    def generate_rows(sizes):
        pairs = [
            (user, business)
            for user, size in zip(users, sizes, strict=True)
            for business in rng.sample(businesses, size)
        ]
        rng.shuffle(pairs)
        return [
            (i, *pair, rng.randint(2, 10) / 2, None) for i, pair in enumerate(pairs)
        ]

    tables = {
        "ratings": generate_rows([500, 400, 1] + [HISTORY_SIZE] * (N_USERS - 3)),
        "requests": generate_rows([N_ASKED] * N_USERS),
    }
    scores = [
        (line_no, "trees", *pair, rng.randint(1, 5), None)
        for line_no, *pair, _, _ in tables["requests"]
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"), outside_scores=scores, **tables
    )


@pytest.fixture
def tables(spark, busy_dir):
    return read_tables(spark, busy_dir, "ratings", "requests")


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def bytes_per_request(metrics):
    return (metrics.shuffled_bytes + metrics.stored_bytes) / N_REQUESTS


def test_blend_weight_fitting_aggregates_labels_once(
    spark, busy_dir, tmp_path, no_broadcasts
):
    inputs = read_tables(spark, busy_dir, "outside_scores", "requests", "ratings")
    with metered(spark, tmp_path) as metrics:
        assert_matches_sql(
            tuning.fit_blend_weight(*inputs, PAGED_SETTINGS),
            tuning_sql.FITTED_BLEND_WEIGHTS,
            busy_dir,
        )
    assert bytes_per_request(metrics) < 750


def test_requests_are_encoded_once(spark, busy_dir, tables, tmp_path, no_broadcasts):
    ratings, requests = tables
    with metered(spark, tmp_path) as metrics:
        scored = score_requests(
            ratings, requests.select("line_no", *PAIR_KEYS), PAGED_SETTINGS
        )
        assert_matches_sql(scored, collaborative_sql.ITEM_CF_SCORES, busy_dir)
    assert bytes_per_request(metrics) < 560
    assert not set(requests.inputFiles()) & set(scored.inputFiles())


def test_overlap_sums_avoid_regrouping_pairs_with_few_heavy_users(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlaps, "_SMALL_PACK", 1)
    matrix = RatingMatrix.build(tables[0])
    with metered(spark, tmp_path) as metrics:
        sums = overlaps.compute_overlap_sums(matrix, PAGED_SETTINGS).collect()
    assert_same_rows(
        overlaps.compute_overlap_sums(matrix, CfSettings()), list(map(tuple, sums))
    )
    assert metrics.shuffled_rows < 3 * matrix.n_cells


def test_fallback_tuning_avoids_repeated_id_lookups(
    spark, busy_dir, tables, tmp_path, no_broadcasts
):
    with metered(spark, tmp_path) as metrics:
        assert_matches_sql(
            tuning.tune_fallbacks(*tables, settings=PAGED_SETTINGS),
            tuning_sql.FALLBACK_ERRORS,
            busy_dir,
        )
    assert bytes_per_request(metrics) < 500


def test_id_lookup_is_copied_only_for_small_batches(
    spark, busy_dir, tables, tmp_path, no_broadcasts
):
    cf = ItemCf.fit(tables[0], PAGED_SETTINGS)
    requests = tables[1].select("line_no", *PAIR_KEYS)
    with metered(spark, tmp_path) as metrics:
        full_batch_cf = cf.for_batch(requests)
    assert metrics.stored_rows == 0
    assert_matches_sql(full_batch_cf.predict(requests), PREDICTIONS_SQL, busy_dir)
    assert cf.for_batch(requests.filter("line_no = 0")).matrix.users.count() == 1
