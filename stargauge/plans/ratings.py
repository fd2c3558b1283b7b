"""Views and data quality reports for the training ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.numbers import whole_stars
from stargauge.functions.scoring import blend_scores
from stargauge.operators import cold_start, diagnostics, graphs, ratings
from stargauge.operators.ratings import PAIR_KEYS
from stargauge.settings import CfSettings
from stargauge.sources.tables import read_table, read_tables


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating and the version count for each user-business pair."""
    return ratings.deduplicate_ratings(read_table(spark, data_dir, "ratings"))


def business_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's raters and their ratings in pages of 1,000."""
    return ratings.paginate_ratings(
        read_table(spark, data_dir, "ratings"), "business_id"
    )


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated businesses and ratings into one row."""
    return ratings.collect_user_histories(read_table(spark, data_dir, "ratings"))


def user_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated businesses and ratings in pages of 100 to keep row size bounded."""
    return ratings.paginate_ratings(
        read_table(spark, data_dir, "ratings"), "user_id", page_size=100
    )


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean over all its valid ratings, without deduplication."""
    return ratings.business_means(read_table(spark, data_dir, "ratings"))


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean over deduplicated ratings and the fallback prediction when no neighbor qualifies."""
    settings = CfSettings()
    fallback_score = blend_scores(
        settings.user_weight, F.col("mean_rating"), settings.default_rating
    )
    means_df = ratings.compute_user_means(read_table(spark, data_dir, "ratings"))
    return means_df.withColumn("fallback_stars", whole_stars(fallback_score))


def business_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly and cumulative mean rating."""
    return diagnostics.business_mean_history(read_table(spark, data_dir, "ratings"))


def cold_start_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's user, business and user-business pair appear in the ratings."""
    ratings_df, requests_df = read_tables(spark, data_dir, "ratings", "requests")
    return cold_start.flag_cold_start(
        requests_df.select("line_no", *PAIR_KEYS), ratings_df
    )


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, sparsity, skew and data quality of the rating matrix in one row."""
    return diagnostics.matrix_summary(read_table(spark, data_dir, "ratings"))


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users and businesses by rating count, and count the ratings and generated pairs in each bucket."""
    return diagnostics.activity_histogram(read_table(spark, data_dir, "ratings"))


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profile coverage and consistency with the ratings; missing profiles yield zero-filled features."""
    tables = read_tables(
        spark, data_dir, "ratings", "user_profiles", "business_profiles"
    )
    return diagnostics.profile_audit(*tables)


def approx_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's distinct rater count, per year and overall."""
    return diagnostics.approx_rater_counts(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k=5): the largest subgraph in which every user and business has at least five ratings."""
    return graphs.compute_k_core(read_table(spark, data_dir, "ratings"))
