"""Data profiling and data quality reports for checking the training data before a run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.operators.profiles import BUSINESS_PROFILE_KIND, USER_PROFILE_KIND
from stargauge.operators.ratings import (
    PAIR_KEYS,
    explode_by_entity,
    deduplicate_ratings,
    is_valid_row,
    get_rated_pairs,
    filter_valid_ratings,
)
from stargauge.settings import MAX_STARS, MIN_STARS


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of the ratings' size, sparsity, skew and data quality, using a single scan."""
    pair_stats = ratings.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_valid_row()).alias("n_usable"),
        F.max_by("rating", F.when(is_valid_row(), F.col("line_no"))).alias("rating"),
    )
    entity_stats = (
        explode_by_entity(pair_stats)
        .groupBy("kind", "entity_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_usable").alias("n_usable"),
            F.count("rating").alias("n_current"),
            F.count_if(~F.col("rating").between(MIN_STARS, MAX_STARS)).alias(
                "n_out_of_range"
            ),
            F.sum("rating").alias("rating_sum"),
        )
    )
    is_business = F.col("kind") == "business"
    is_rated = F.col("n_current") > 0

    def total(col_name: str) -> Column:
        return F.coalesce(F.sum(F.when(is_business, F.col(col_name))), F.lit(0))

    n_current = total("n_current")
    n_users = F.count_if(is_rated & ~is_business)
    n_businesses = F.count_if(is_rated & is_business)
    return entity_stats.agg(
        total("n_rows").alias("n_rows"),
        (total("n_rows") - total("n_usable")).alias("n_unusable"),
        (total("n_usable") - n_current).alias("n_superseded"),
        n_current.alias("n_current"),
        n_users.alias("n_users"),
        n_businesses.alias("n_businesses"),
        total("n_out_of_range").alias("n_out_of_range"),
        F.try_divide(total("rating_sum"), n_current).alias("mean_rating"),
        F.try_divide(n_current, n_users.cast("double") * n_businesses).alias("density"),
        F.try_divide(F.max(F.when(is_business, F.col("n_current"))), n_current).alias(
            "top_business_share"
        ),
    )


def activity_histogram(ratings: DataFrame) -> DataFrame:
    """Bucket users and businesses by rating count (powers of two) and count each bucket's co-rating pairs."""
    degrees = (
        explode_by_entity(get_rated_pairs(ratings))
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("degree"))
    )
    return degrees.groupBy(
        "kind", F.expr("shiftleft(1L, length(bin(degree)) - 1)").alias("bucket_low")
    ).agg(
        F.count("*").alias("n_ids"),
        F.sum("degree").alias("n_ratings"),
        F.sum(F.expr("cast(degree as decimal(19, 0)) * (degree - 1) div 2")).alias(
            "n_pairs"
        ),
    )


def profile_audit(
    ratings: DataFrame, user_profiles: DataFrame, business_profiles: DataFrame
) -> DataFrame:
    """Reconcile user and business profiles against the ratings, reporting id coverage and consistency."""
    rating_stats = (
        explode_by_entity(deduplicate_ratings(ratings))
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )
    profiles = USER_PROFILE_KIND.in_common_form(
        USER_PROFILE_KIND.current(user_profiles)
    ).unionByName(
        BUSINESS_PROFILE_KIND.in_common_form(
            BUSINESS_PROFILE_KIND.current(business_profiles)
        )
    )
    has_profile = F.col("stars").isNotNull()
    has_ratings = F.col("n_ratings").isNotNull()

    def build_audit(kind: str) -> Column:
        is_kind = F.col("kind") == kind
        return F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(is_kind & has_profile & has_ratings).alias("n_both"),
            F.count_if(is_kind & ~has_profile).alias("n_no_profile"),
            F.count_if(is_kind & ~has_ratings).alias("n_no_ratings"),
            F.count_if(is_kind & (F.col("review_count") < F.col("n_ratings"))).alias(
                "n_undercounted"
            ),
            F.avg(F.when(is_kind, F.abs(F.col("stars") - F.col("mean_rating")))).alias(
                "mean_abs_gap"
            ),
        )

    joined = rating_stats.join(profiles, ["kind", "entity_id"], "full")
    return joined.agg(
        F.array(
            build_audit(USER_PROFILE_KIND.name), build_audit(BUSINESS_PROFILE_KIND.name)
        ).alias("audits")
    ).select(F.inline("audits"))


def business_mean_history(ratings: DataFrame) -> DataFrame:
    """Compute each business's monthly and cumulative rating count and mean, for months in which it was rated."""
    monthly_stats = (
        filter_valid_ratings(ratings)
        .filter(F.col("rated_at").isNotNull())
        .groupBy(
            "business_id", F.trunc(F.to_date("rated_at"), "month").alias("month_start")
        )
        .agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )
    cumulative_window = Window.partitionBy("business_id").orderBy("month_start")
    return monthly_stats.select(
        "business_id",
        "month_start",
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("month_mean"),
        F.sum("n_ratings").over(cumulative_window).alias("n_to_date"),
        (
            F.sum("rating_sum").over(cumulative_window)
            / F.sum("n_ratings").over(cumulative_window)
        ).alias("mean_to_date"),
    )


def approx_rater_counts(ratings: DataFrame, precision: int = 13) -> DataFrame:
    """Compute each business's exact ``n_ratings`` and approximate distinct raters, per year and over ``all`` years.

    HyperLogLog sketches with ``2 ** precision`` registers are built before the shuffle, and the yearly sketches are
    merged for the total. The default precision gives a standard error of about 1%; small counts are nearly exact.
    """
    year = F.coalesce(F.year("rated_at").cast("string"), F.lit("unknown"))
    # Hash the id first: sketches ignore the empty string, which is a valid id.
    rater_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision)
    return (
        filter_valid_ratings(ratings)
        .groupBy("business_id", year.alias("year"))
        .agg(F.count("*").alias("n_ratings"), rater_sketch.alias("raters"))
        .withColumn("period", F.explode(F.array("year", F.lit("all"))))
        .groupBy("business_id", "period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg("raters")), F.sum("n_ratings")
            ).alias("approx_raters"),
        )
    )
