"""Tests for stored tables, committed parts and scratch tables."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stargauge.files import Location
from stargauge.session import run_in_parallel
from stargauge.sources.store import BatchToken, Table, TableMismatchError
from stargauge.workspace import materialize, scratch_scope, get_shared_dir
from tests.building import make_df
from tests.comparing import assert_same_rows


def entries(spark, *rows):
    return make_df(spark, "key string, line_no bigint", rows)


def test_latest_merge_takes_precedence_across_snapshots(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], max_pending=2)
    expected = {}
    for step in range(6):
        changes = {f"k{step % 2}": -step, f"only{step}": step}
        expected |= changes
        table.merge(entries(spark, *changes.items()))
        assert_same_rows(table.read(), expected.items())
        assert len(table.live_paths()) == step % 3 + 1


def test_order_column_takes_precedence_over_merge_order(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], order="line_no")
    for rows in ([("a", 9), ("b", 1)], [("a", 2), ("b", 5)], [("b", 3)]):
        table.merge(entries(spark, *rows))
    assert_same_rows(table.read(), [("a", 9), ("b", 5)])


def test_batch_merge_is_idempotent_across_interleaved_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    table.merge(entries(spark, ("a", 1)), BatchToken("stream", 0))
    table.merge(entries(spark, ("a", 2)), BatchToken("stream", 0))
    table.replace(table.read())
    table.merge(entries(spark, ("b", 1)), BatchToken("other", 0))
    table.merge(entries(spark, ("a", 3)), BatchToken("stream", 0))
    table.merge(entries(spark, ("c", 1)), BatchToken("stream", 1))
    assert_same_rows(table.read(), [("a", 1), ("b", 1), ("c", 1)])


def test_key_or_schema_mismatch_is_rejected_before_writing(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"], "line_no")
    df = entries(spark, ("a", 2))
    table.merge(df)
    for invalid_operation in [
        lambda: table.merge(df.withColumn("line_no", F.lit("1"))),
        lambda: table.merge(df.withColumn("more", F.lit(1))),
        lambda: table.replace(df.drop("key")),
        lambda: Table(spark, str(tmp_path), ["key"]).merge(df),
        lambda: Table(spark, str(tmp_path), ["line_no"], "line_no").read(),
    ]:
        with pytest.raises(TableMismatchError):
            invalid_operation()
    assert len(list(tmp_path.iterdir())) == 1

    table.merge(entries(spark, ("a", 1), ("b", 1)).select("line_no", "key"))
    assert_same_rows(Table(spark, str(tmp_path)).read(), [("a", 2), ("b", 1)])


def test_small_merges_preserve_large_snapshot_and_keep_listing_cost_bounded(
    spark, tmp_path, monkeypatch
):
    original_glob = Location.glob
    listed_path_counts = []

    def counting_glob(location, pattern):
        listed_path_counts[-1] += len(matches := original_glob(location, pattern))
        return matches

    table = Table(spark, str(tmp_path), ["key"], max_pending=2)
    table.replace(spark.range(50_000).selectExpr("string(id) as key", "id as line_no"))
    (snapshot_path,) = table.live_paths()
    monkeypatch.setattr(Location, "glob", counting_glob)
    for step in range(50):
        listed_path_counts.append(0)
        table.merge(
            entries(spark, ("0", -step), (f"new{step}", -1)), BatchToken("stream", step)
        )
    assert max(listed_path_counts[-3:]) <= max(listed_path_counts[:3])
    assert table.live_paths()[0] == snapshot_path
    assert len(table.live_paths()) <= 3
    assert_same_rows(
        table.read().filter("line_no < 0"),
        [("0", -49), *((f"new{step}", -1) for step in range(50))],
    )
    before_df, after_df = table.differing(48, 50)
    assert_same_rows(
        after_df.subtract(before_df), [("0", -49), ("new48", -1), ("new49", -1)]
    )


@pytest.mark.parametrize(
    ("order", "late_value"),
    [(None, 3), ("line_no", 1)],
    ids=["last merge", "highest order"],
)
def test_filtered_reads_and_version_diffs_are_correct_after_compaction(
    spark, tmp_path, order, late_value
):
    def make_items_df(*rows):
        return make_df(
            spark, "owner bigint, item bigint, line_no bigint, value bigint", rows
        )

    table = Table(spark, str(tmp_path), ["owner", "item"], order, max_pending=2)
    table.replace(
        spark.range(50_000).selectExpr(
            "id div 2 as owner", "id % 2 as item", "0L as line_no", "id as value"
        )
    )
    for changes in [[(5, 0, 9, 1), (6, 0, 1, 1)], [(7, 2, 1, 2)], [(5, 0, 2, 3)]]:
        table.merge(make_items_df(*changes))
    assert (len(table.live_paths()), table.count_stored(), table.count_stored(0)) == (
        2,
        50_003,
        50_000,
    )

    owner_df = make_items_df((5, 0, 0, 0))
    for version, value in [(0, 10), (2, 1), (3, late_value)]:
        assert_same_rows(
            table.read_for(owner_df, "owner", version).drop("line_no"),
            [(5, 0, value), (5, 1, 11)],
        )
    owner_7_rows = [(7, 0, 14, 14), (7, 1, 15, 15), (7, 2, None, 2)]
    assert_same_rows(table.compared(1, 2, "owner", "value"), owner_7_rows)
    compaction_diff_df = table.compared(1, 3, "owner", "value").filter(
        "owner != 6 or old != new"
    )
    assert_same_rows(
        compaction_diff_df, [(5, 0, 1, late_value), (5, 1, 11, 11), *owner_7_rows]
    )
    table.replace(owner_df)
    replacement_diff_df = table.compared(3, 4, "owner", "value").filter("owner = 5")
    assert_same_rows(replacement_diff_df, [(5, 0, late_value, 0), (5, 1, 11, None)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    original_df = table.replace(entries(spark, ("a", 1)))
    failing_col = F.when(F.col("id") < 9, F.col("id")).otherwise(
        F.raise_error("the disk is full")
    )
    with pytest.raises(PySparkException, match="the disk is full"):
        table.merge(
            spark.range(10).select(
                F.col("id").cast("string").alias("key"), failing_col.alias("line_no")
            )
        )
    assert_same_rows(table.read(), [("a", 1)])

    table.replace(entries(spark, ("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(original_df, [("a", 1)])


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file():
        return urlparse(materialize(spark.range(1)).inputFiles()[0]).path

    unscoped_path = create_scratch_file()
    with scratch_scope():
        scoped_paths = [
            create_scratch_file(),
            *run_in_parallel(spark, create_scratch_file),
        ]
        assert all(map(os.path.exists, scoped_paths))
    assert unscoped_path.startswith(urlparse(get_shared_dir(spark)).path)
    assert os.path.exists(unscoped_path)
    assert not any(map(os.path.exists, scoped_paths))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
