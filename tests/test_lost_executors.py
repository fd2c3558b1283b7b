"""Tests that results stay exact when shuffle output is lost mid-run and Spark has to recompute it."""

import pytest

from stargauge.operators.item_cf import score_requests
from stargauge.plans import collaborative_sql, ratings, ratings_sql
from stargauge.settings import CfSettings
from stargauge.sources.tables import read_tables
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.usefixtures("unreliable_executor")


def test_id_encoding_and_candidates_tolerate_shuffle_loss(spark, awkward_dir):
    ratings_df, requests_df = read_tables(spark, awkward_dir, "ratings", "requests")
    scored = score_requests(
        ratings_df,
        requests_df.select("line_no", "user_id", "business_id"),
        CfSettings(page_size=6),
    )
    assert_matches_sql(scored, collaborative_sql.ITEM_CF_SCORES, awkward_dir)


def test_partitioned_running_counts_tolerate_shuffle_loss(spark, sample_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_matches_sql(
        ratings.business_raters(spark, sample_dir),
        ratings_sql.BUSINESS_RATER_PAGES,
        sample_dir,
    )
