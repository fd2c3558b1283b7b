"""Load an input data folder into typed tables for downstream jobs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.jobs.merge import profile_table
from stargauge.jobs.options import JobOptions
from stargauge.operators.profiles import BUSINESS_PROFILE_KIND, USER_PROFILE_KIND
from stargauge.session import run_in_parallel
from stargauge.sources.store import Table


def load_folder(
    spark: SparkSession,
    folder: str,
    test_file: str,
    output: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Overwrite the ``train``, ``test``, ``user`` and ``business`` tables under ``output``.

    Ratings and pairs keep every accepted line; profiles are deduplicated to the last record per id. Returns the
    header, accepted and rejected line counts for each file, along with the number of rows written.
    """
    ingested = options.take_in(
        spark, output, test=test_file, **options.names.paths(spark, folder)
    )
    dfs = {name: ingested.accepted(name) for name in ingested.parsed}
    tables = {name: Table(spark, f"{output}/{name}") for name in dfs}
    for kind in (USER_PROFILE_KIND, BUSINESS_PROFILE_KIND):
        dfs[kind.name], tables[kind.name] = kind.current(dfs[kind.name]), profile_table(
            spark, output, kind
        )

    def write_table(name: str) -> Column:
        n_stored = tables[name].replace(dfs[name]).count()
        return F.when(F.col("file_name") == name, n_stored)

    n_stored = F.coalesce(
        *run_in_parallel(spark, *[partial(write_table, name) for name in dfs])
    )
    return ingested.line_counts().withColumn("n_stored", n_stored.cast("long"))
