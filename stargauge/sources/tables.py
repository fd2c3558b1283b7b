"""Schemas and readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_no bigint, line string"

# ``line_no`` and ``seq_no`` give the arrival order. Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "ratings": "line_no bigint, user_id string, business_id string, rating double, rated_at timestamp_ntz",
    "new_ratings": "seq_no bigint, user_id string, business_id string, rating double, rated_at timestamp_ntz",
    "requests": (
        "line_no bigint, user_id string, business_id string, rating double, requested_at timestamp_ntz"
    ),
    "user_profiles": "line_no bigint, user_id string, average_stars double, review_count double, fans double",
    "business_profiles": "line_no bigint, business_id string, stars double, review_count double, city string",
    "outside_scores": (
        "line_no bigint, scorer string, user_id string, business_id string, score double,"
        " scored_at timestamp_ntz"
    ),
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "score_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
}


def table_file(name: str) -> str:
    """Return a table's filename within the data directory."""
    return f"{name}.parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``."""
    return f"{data_dir}/{table_file(name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
