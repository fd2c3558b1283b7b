"""Materialize intermediate tables in the cluster's shared directory.

A result that is reused, or whose row numbers must stay stable across task retries, is written to
the directory set by ``spark.checkpoint.dir``. It survives executor loss, and Spark plans downstream
joins from its actual size rather than from an estimate.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stargauge.files import Location

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[Location] | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='stargauge-')}"


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/stargauge/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, hidden_in: str | None = None) -> str:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.

    It is created in the shared directory, or in ``hidden_in`` with an underscore prefix so Spark's readers skip it.
    """
    path = (
        f"{hidden_in}/_scratch-{uuid.uuid4().hex}"
        if hidden_in
        else generate_unique_path(spark, "scratch")
    )
    scratch_dir = Location(spark, path)
    scratch_dir.make_folder()
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    else:
        scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return scratch_dir.path


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch directory and read them back (in another session, if given).

    ``compact`` enables zstd compression, which is worthwhile for large tables of codes and ratings.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(spark, rows, create_scratch_dir(spark), compact)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], compact: bool = False
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate scratch tables it created."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        return _write_and_reload(spark, build_df(), output_dir, compact)


class RollingCheckpoint:
    """Checkpointed state of an iterative job. Each checkpoint replaces the previous one, so at most two exist at once."""

    def __init__(self) -> None:
        self._last: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous checkpoint, then delete that checkpoint."""
        spark = rows.sparkSession
        checkpoint_dir = create_scratch_dir(spark)
        checkpoint_df = _write_and_reload(spark, rows, checkpoint_dir)
        if self._last:
            self._last.file_system.delete(self._last.hadoop_path, True)
        self._last = Location(spark, checkpoint_dir)
        return checkpoint_df


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, path: str, compact: bool = False
) -> DataFrame:
    writer = rows.write.option("compression", "zstd") if compact else rows.write
    writer.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Required for long-running jobs."""
    scoped_dirs: list[Location] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)
