"""Incremental updates to stored business means and correlations after deleting some users' ratings.

Only the aggregates affected by the deleted ratings are returned. Both results hold the previous values as ``old_n``
and ``old_value``, alongside the stored table's columns with their updated values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.similarity import SUM_COLUMNS, pearson
from stargauge.operators.grouping import skew_join, semi_join
from stargauge.operators.ratings import (
    business_means,
    deduplicate_ratings,
    filter_valid_ratings,
)
from stargauge.operators.updates import compared_cells, updated_sums
from stargauge.settings import CfSettings
from stargauge.workspace import materialize


def filter_closed_account_ratings(ratings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ratings, valid or not, whose user has no profile row. Rows with a null ``user_id`` are excluded."""
    accounts = profiles.select("user_id").distinct()
    return skew_join(
        ratings.filter(F.col("user_id").isNotNull()), accounts, "user_id", "left_anti"
    )


def update_means_after_deletion(
    means: DataFrame, deleted: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Recompute the affected stored means. A business with no ratings left has ``n_ratings`` 0 and a null mean."""
    affected_means = semi_join(
        means, filter_valid_ratings(deleted), "business_id"
    ).toDF("business_id", "old_n", "old_value")
    new_means = business_means(
        semi_join(remaining, filter_valid_ratings(deleted), "business_id")
    )
    return affected_means.join(new_means, "business_id", "left").fillna(
        {"n_ratings": 0}
    )


def update_sums_after_deletion(
    sums: DataFrame, deleted: DataFrame, remaining: DataFrame, settings: CfSettings
) -> DataFrame:
    """Update the stored sums that lose a common rater, however few remain. ``deleted`` must hold full user histories."""
    deduplicated = materialize(deduplicate_ratings(deleted))
    histories = compared_cells(deduplicated, deduplicated.limit(0))
    new_sums = updated_sums(
        sums,
        histories,
        deduplicate_ratings(remaining),
        settings,
        count_ratings=remaining.count,
    )
    affected_sums = new_sums.filter(F.col("n_common") < F.col("old.n_common"))
    old_and_new = affected_sums.select(
        "a", "b", "old.*", F.struct(*SUM_COLUMNS).alias("new")
    )
    return old_and_new.select(
        "a",
        "b",
        F.col("n_common").alias("old_n"),
        pearson().alias("old_value"),
        "new.*",
    )
