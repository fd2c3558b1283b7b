"""Evaluate scores from external systems against the requests' ground-truth ratings."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.operators import comparison, evaluation
from stargauge.sources.tables import read_table, read_tables


def scorer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scorers by RMSE."""
    return evaluation.leaderboard(*_read_scores_and_labels(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 predictions with the largest errors for each scorer."""
    return evaluation.worst_predictions(*_read_scores_and_labels(spark, data_dir))


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scorer's predictions by absolute error, in one-star buckets."""
    return evaluation.error_bands(*_read_scores_and_labels(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's error by user and business activity segment, with subtotals."""
    ratings_df = read_table(spark, data_dir, "ratings")
    return evaluation.error_by_segment(
        *_read_scores_and_labels(spark, data_dir), ratings_df
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the mean actual rating for each scorer and half-star score bin."""
    return evaluation.calibration(*_read_scores_and_labels(spark, data_dir))


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's median, 90th and 99th percentile absolute error."""
    return evaluation.error_quantiles(*_read_scores_and_labels(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's NDCG and top-1 hit rate over per-user rankings of the requested businesses."""
    return comparison.ranking_quality(*_read_scores_and_labels(spark, data_dir))


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of every pair of scorers, including a paired t-statistic."""
    return comparison.compare_scorers_pairwise(
        *_read_scores_and_labels(spark, data_dir)
    )


def rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's RMSE with a 95% bootstrap confidence interval."""
    return comparison.rmse_interval(*_read_scores_and_labels(spark, data_dir))


def _read_scores_and_labels(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "outside_scores", "requests")
