"""File-based jobs that run on a data folder stored as tables of raw lines.

Queries that write take an optional ``output``; without one they write to a unique path in the shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from stargauge.jobs import predict
from stargauge.jobs.export import ExportNames, export_folder
from stargauge.jobs.load import load_folder
from stargauge.jobs.options import JobOptions
from stargauge.operators.profiles import BUSINESS_PROFILE_KIND, USER_PROFILE_KIND
from stargauge.sources.delivery import FileNames, take_in
from stargauge.sources.store import Table
from stargauge.sources.tables import read_tables, table_file, table_path
from stargauge.workspace import generate_unique_path

_OPTIONS = JobOptions(
    names=FileNames(*map(table_file, ["train_lines", "user_lines", "business_lines"]))
)


def item_cf_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a whole-star rating for every test line by collaborative filtering, and write the prediction file."""
    output = output or generate_unique_path(spark, "item-cf")
    return predict.run_item_cf(
        spark,
        _get_input_path(data_dir, "train"),
        _get_input_path(data_dir, "test"),
        output,
    )


def model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every test line with boosted trees on the profile features, and write the prediction file."""
    output = output or generate_unique_path(spark, "model")
    return predict.run_model(
        spark, data_dir, _get_input_path(data_dir, "test"), output, _OPTIONS
    )


def hybrid_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend both predictors for every test line, write the prediction file and log its RMSE."""
    output = output or generate_unique_path(spark, "hybrid")
    return predict.run_hybrid(
        spark, data_dir, _get_input_path(data_dir, "test"), output, _OPTIONS
    ).predictions


def rmse_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the RMSE of the input prediction file against the labelled test lines."""
    quarantine = output or generate_unique_path(spark, "rejected")
    return predict.run_rmse(
        spark,
        _get_input_path(data_dir, "score"),
        _get_input_path(data_dir, "test"),
        quarantine,
    )


def hybrid_rmse_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prediction files for both predictors and their blend, and compute the RMSE of each."""
    output = output or generate_unique_path(spark, "comparison")
    return predict.run_comparison(
        spark, data_dir, _get_input_path(data_dir, "test"), output, _OPTIONS
    )


def load_data_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the folder's four files into typed tables, and reconcile the line counts."""
    output = output or generate_unique_path(spark, "loaded")
    return load_folder(
        spark, data_dir, _get_input_path(data_dir, "test"), output, _OPTIONS
    )


def export_data_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: ExportNames = ExportNames(),
) -> DataFrame:
    """Write the stored ratings and profiles as a data folder, with each user's latest rating in a test file."""
    tables = read_tables(
        spark, data_dir, "ratings", "user_profiles", "business_profiles"
    )
    return export_folder(
        *tables, output or generate_unique_path(spark, "export"), names
    )


def read_ratings_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the accepted lines of the training file as typed ratings, and quarantine the rejected lines."""
    return _read_accepted_rows(spark, data_dir, "train", output)


def read_pairs_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the accepted lines of the test file as pairs to score, with their rating if present."""
    return _read_accepted_rows(spark, data_dir, "test", output)


def read_predictions_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the accepted lines of the input prediction file as typed predictions."""
    return _read_accepted_rows(spark, data_dir, "score", output)


def read_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the latest accepted profile per user from the JSON Lines user file."""
    return USER_PROFILE_KIND.current(
        _read_accepted_rows(spark, data_dir, "user", output)
    )


def read_business_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the latest accepted profile per business from the JSON Lines business file."""
    return BUSINESS_PROFILE_KIND.current(
        _read_accepted_rows(spark, data_dir, "business", output)
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return every line of the five input files that would fail a strict run, with the reason."""
    quarantine = output or generate_unique_path(spark, "rejected")
    roles = ("train", "test", "score", "user", "business")
    take_in(
        spark, quarantine, **{role: _get_input_path(data_dir, role) for role in roles}
    )
    return Table(spark, quarantine).read()


def _get_input_path(data_dir: str, role: str) -> str:
    return table_path(data_dir, f"{role}_lines")


def _read_accepted_rows(
    spark: SparkSession, data_dir: str, role: str, quarantine: str | None
) -> DataFrame:
    quarantine = quarantine or generate_unique_path(spark, "rejected")
    return take_in(
        spark, quarantine, **{role: _get_input_path(data_dir, role)}
    ).accepted(role)
