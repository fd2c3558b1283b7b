"""Tests that encoded ids are compact and order-preserving, and that bundles round-trip every code and rating."""

import pytest
from pyspark.sql import functions as F
from stargauge.operators import matrix
from stargauge.operators.bundles import RatingBundles
from stargauge.operators.matrix import RatingMatrix
from stargauge.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows


def get_cells_with_ids(rating_matrix):
    return rating_matrix.with_business_ids(
        rating_matrix.with_user_id(rating_matrix.cells), business_id="business"
    ).drop("user", "business")


def test_salting_long_histories_does_not_change_matrix(
    spark, awkward_dir, monkeypatch, configure
):
    ratings = read_table(spark, awkward_dir, "ratings")
    unsalted = RatingMatrix.build(ratings)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(matrix, "_ROWS_PER_SHARE", 8)
    monkeypatch.setattr(matrix, "_COUNTED_ONE_IN", 2)
    salted = RatingMatrix.build(ratings)
    assert 0 < len(matrix._estimate_salt_counts(ratings)) < salted.users.count()
    assert_same_rows(get_cells_with_ids(salted), get_cells_with_ids(unsalted))
    assert_same_rows(salted.users.drop("user"), unsalted.users.drop("user"))
    for table, code_col in [(salted.users, "user"), (salted.businesses, "business")]:
        codes = [row[code_col] for row in table.orderBy(f"{code_col}_id").collect()]
        assert codes == sorted(set(codes))
        assert codes[-1] < salted.n_cells


@pytest.mark.parametrize("highest", [15, 16, 2**20, 2**59])
def test_bundle_round_trip_is_lossless(spark, highest):
    stars = [-2.0, 0.0, 1e-170, 0.25, 0.5, 3.0, 3.7, 7.5, 8.0, 1.7e308]
    rows = [
        (i // 2, code, rating)
        for i, rating in enumerate(stars)
        for code in (0, highest)
    ]
    cells = make_df(spark, "user bigint, business bigint, rating double", rows)
    codec = RatingBundles.of(cells, "business")
    grouped = cells.groupBy("user").agg(
        F.collect_list(F.struct(*codec.fields())).alias("list")
    )
    assert sorted(
        codec.unbundled(grouped.select("user", *codec.bundle("list"))).collect()
    ) == sorted(rows)
