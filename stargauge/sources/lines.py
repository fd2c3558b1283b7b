"""Read text files with line numbers, which are used for last-write-wins deduplication and output ordering."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.files import Location
from stargauge.operators.grouping import add_running_totals
from stargauge.sources.tables import LINES_SCHEMA
from stargauge.workspace import materialize

_SPLIT_KEYS = ["file", "block"]

# At Spark's default split size, this corresponds to over 100 TB of text.
_MAX_BROADCAST_SPLITS = 1_000_000

# This marker file is non-empty while a directory's part files are being replaced.
PROGRESS_MARKER = "_PROGRESS"


class UnfinishedOutputError(OSError):
    """Raised when an incomplete write may have left a mix of old and new part files in a directory."""


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob into a ``line`` column. Raise if the directory has an incomplete write."""
    marker = Location(spark, f"{path}/{PROGRESS_MARKER}")
    if marker.is_file() and marker.size():
        raise UnfinishedOutputError(
            f"{path} is being replaced, or its writer was stopped and must be run again."
        )
    return spark.read.schema("line string").text(path)


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read a text file, directory or glob once, returning ``line_no``, ``line`` and the columns added by ``parse``.

    A path ending in ``.parquet`` is read as a table that already has ``line_no`` and ``line``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return materialize(parse(spark.read.schema(LINES_SCHEMA).parquet(path)))
    text_df = with_arrival_order(with_input_split(read_text(spark, path)))
    return assign_line_numbers(materialize(parse(text_df)))


def with_input_split(df: DataFrame) -> DataFrame:
    """Add the ``file`` and ``block`` columns that identify each line's input split."""
    return df.withColumns(
        {
            "file": F.col("_metadata.file_path"),
            "block": F.col("_metadata.file_block_start"),
        }
    )


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add an ``arrival`` ID that is consecutive within each input split. Must be called before any shuffle."""
    return df.withColumn("arrival", F.monotonically_increasing_id())


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Derive a 1-based ``line_no`` across files in path order from materialized split and arrival columns."""
    splits = df.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("n_lines"), F.max("arrival").alias("last_arrival")
    )
    totals = add_running_totals(
        splits, [], _SPLIT_KEYS, {"last_line_no": F.col("n_lines")}
    )
    offsets = materialize(
        totals.select(
            *_SPLIT_KEYS, (F.col("last_line_no") - F.col("last_arrival")).alias("shift")
        )
    )
    if offsets.count() <= _MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    line_no = (F.col("arrival") + F.col("shift")).alias("line_no")
    return df.join(offsets, _SPLIT_KEYS).select(
        line_no, *df.drop(*_SPLIT_KEYS, "arrival").columns
    )
