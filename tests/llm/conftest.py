"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

_FORBIDDEN_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|Python|Pandas|Arrow|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture
def scattered(configure):
    """Return a function that forces multiple shuffle partitions and shuffle joins, even for tiny tables."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return lambda: configure(settings)


@pytest.fixture
def natively(monkeypatch, capsys):
    """Check the plans of a result and its intermediate writes for Python UDFs, cross joins and single-partition windows."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def assert_native_plan(df):
        df.explain()
        assert not _FORBIDDEN_PLAN_PATTERN.findall(capsys.readouterr().out)
        return df

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return assert_native_plan
