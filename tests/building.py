"""Test helpers for building small DataFrames and simulating failures."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema such as ``"a bigint, b string"``."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ratings_df(spark: SparkSession, ratings: Iterable[tuple]) -> DataFrame:
    """Build a ratings DataFrame from ``(user, business, rating)`` tuples, numbered in input order."""
    rows = [(line_no, *rating) for line_no, rating in enumerate(ratings)]
    return make_df(
        spark, "line_no bigint, user_id string, business_id string, rating double", rows
    )


def make_requests_df(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """Build a requests DataFrame from ``(user, business)`` pairs, numbered in input order."""
    return make_ratings_df(spark, [(*pair, None) for pair in pairs]).drop("rating")


def collect_in_line_order(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``line_no``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row["line_no"])]
