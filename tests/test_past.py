"""Tests that point-in-time means use only the ratings current at that time, regardless of superseded values."""

from datetime import datetime

from stargauge.operators.past import build_point_in_time_features
from stargauge.sources.tables import SCHEMAS
from tests.building import make_df, collect_in_line_order


def test_superseded_rating_does_not_affect_later_means(spark):
    rows = [
        (f"u{old_rating}", business, stars, datetime(2024, 1, day))
        for old_rating in (1e17, -1.7e308, 5e-324, 3.7)
        for day, (business, stars) in enumerate(
            [("a", 3.0), ("b", old_rating), ("b", 4.0), ("c", 1.0)], 1
        )
    ]
    features = build_point_in_time_features(
        make_df(spark, SCHEMAS["ratings"], [(i, *row) for i, row in enumerate(rows)])
    )
    means = collect_in_line_order(features, "user_mean")
    assert means[2::4] == [
        (3 + old_rating) / 2 for old_rating in (1e17, -1.7e308, 5e-324, 3.7)
    ]
    assert means[3::4] == [3.5] * 4
