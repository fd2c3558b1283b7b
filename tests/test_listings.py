"""The pairs of long histories are listed whole and once, without being shuffled or stored."""

import random

import pytest

from stargauge.operators import item_cf, similarity
from stargauge.plans import collaborative_sql
from stargauge.settings import CfSettings
from stargauge.sources.tables import read_tables
from tests.awkward import write_tables
from tests.comparing import assert_matches_sql, run_sql
from tests.metering import metered

PAGED_SETTINGS = CfSettings(page_size=150)


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    """Write tables for three heavy users who each rate and request 300 of 700 businesses, plus 100 light users."""
    rng = random.Random(4)
    sizes = [300] * 3 + [3] * 100

    def generate_rows():
        pairs = [
            (f"u{user}", f"b{i}")
            for user, size in enumerate(sizes)
            for i in rng.sample(range(700), size)
        ]
        return [
            (i, *pair, rng.choice([1, 2.5, 4, 5]), None) for i, pair in enumerate(pairs)
        ]

    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        ratings=generate_rows(),
        requests=generate_rows(),
    )


def assert_low_shuffle_volume(pairs_sql, data_dir, metrics):
    ((n_pairs,),) = run_sql(f"SELECT count(*) FROM ({pairs_sql})", data_dir)
    assert metrics.shuffled_rows + metrics.stored_rows < n_pairs / 2


def test_corating_stats_match_sql_with_low_shuffle_volume(spark, heavy_dir, tmp_path):
    with metered(spark, tmp_path) as metrics:
        pairs = similarity.compute_corating_stats(
            *read_tables(spark, heavy_dir, "ratings"), PAGED_SETTINGS
        )
        assert_matches_sql(pairs, collaborative_sql.CORATING_SUMS, heavy_dir)
    assert_low_shuffle_volume(collaborative_sql.CORATING_SUMS, heavy_dir, metrics)


def test_requested_similarities_match_sql_with_low_shuffle_volume(
    spark, heavy_dir, tmp_path
):
    with metered(spark, tmp_path) as metrics:
        pairs = item_cf.compute_requested_similarities(
            *read_tables(spark, heavy_dir, "ratings", "requests"), PAGED_SETTINGS
        )
        assert_matches_sql(pairs, collaborative_sql.REQUESTED_SIMILARITIES, heavy_dir)
    assert_low_shuffle_volume(
        collaborative_sql.REQUESTED_SIMILARITIES, heavy_dir, metrics
    )
