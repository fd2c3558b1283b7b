"""Tests that sharing pair generation across periods gives the same scores as per-period fits, at lower cost."""

import random

import pytest
from pyspark.sql import functions as F

from stargauge.operators.grids import explode_param_grid
from stargauge.operators.item_cf import score_by_scenario
from stargauge.operators.periods import score_walk_forward
from stargauge.settings import CfSettings
from tests.building import make_ratings_df
from tests.comparing import assert_same_rows
from tests.metering import metered


@pytest.fixture(autouse=True)
def carry_forward_however_few_the_periods(monkeypatch):
    monkeypatch.setattr("stargauge.operators.periods._CHEAP_COPIES", 0)


def generate_dated_ratings(spark, pairs, years):
    """Generate a random rating for each pair, assigning years by hash so they do not follow row order."""
    rng = random.Random(2)
    ratings = make_ratings_df(
        spark, [(*pair, float(rng.randint(1, 5))) for pair in pairs]
    )
    return ratings.withColumn(
        "year", F.lit(list(years))[F.pmod(F.hash("line_no"), len(years))]
    )


@pytest.mark.parametrize(
    "page_size", [1000, 8], ids=["short histories", "long histories"]
)
def test_walk_forward_scores_match_per_year_fits(spark, monkeypatch, page_size):
    rng = random.Random(1)
    years = [1999, 2020, 2021, 2024]
    pairs = [(f"u{rng.randrange(60)}", f"b{rng.randrange(25)}") for _ in range(600)]
    pairs += [
        (f"heavy{user}", f"b{business % 30}")
        for user in range(3)
        for business in range(45)
    ]
    ratings = generate_dated_ratings(spark, pairs, [*years, None])

    prior_ratings = (
        ratings.withColumnRenamed("year", "own")
        .select("*", explode_param_grid(year=years))
        .filter("own < year")
    )
    expected = score_by_scenario(
        prior_ratings, ratings.dropna(subset="year"), "year", CfSettings(neighbors=4)
    )
    monkeypatch.delattr("stargauge.operators.periods.score_by_scenario")
    assert_same_rows(
        score_walk_forward(
            ratings, "year", CfSettings(neighbors=4, page_size=page_size)
        ),
        expected,
    )


def test_shuffle_volume_grows_sublinearly_with_year_count(spark, tmp_path):
    rng, shuffled_rows = random.Random(3), []
    pairs = [(f"u{i // 4}", f"b{rng.randrange(500)}") for i in range(12_000)]
    for n_years in (3, 30):
        with metered(spark, tmp_path) as metrics:
            scored = score_walk_forward(
                generate_dated_ratings(spark, pairs, range(n_years)), "year"
            ).collect()
        assert len(scored) == len(pairs)
        shuffled_rows.append(metrics.shuffled_rows)
    assert shuffled_rows[1] < 2 * shuffled_rows[0]


def test_all_pairs_table_is_not_persisted_for_full_catalogue_users(spark, tmp_path):
    size = 1200
    pairs = [
        (f"heavy{user}", f"{business}") for user in range(3) for business in range(size)
    ]
    ratings = generate_dated_ratings(spark, pairs * 2, [0]).withColumn(
        "year", F.floor(F.col("line_no") / len(pairs))
    )
    with metered(spark, tmp_path) as metrics:
        scored = score_walk_forward(ratings, "year", CfSettings(neighbors=4)).collect()
    assert sorted((row.year, row.branch == "cold") for row in scored) == sorted(
        [(0, True), (1, False)] * len(pairs)
    )
    assert metrics.stored_rows < size**2 / 10
