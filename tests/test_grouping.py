"""Tests that joins, rankings and running totals return correct results and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stargauge.operators.grouping import (
    explode_range,
    get_latest_records,
    skew_join,
    add_running_totals,
    top_k_per_group,
)
from tests.building import make_df
from tests.comparing import assert_same_rows

# Scale Spark's size thresholds down so that test data triggers large-data execution plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_rows(spark, configure):
    configure(LARGE_DATA_CONF)
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(100_000, numPartitions=16).select("id", key.alias("key"))


def largest_task_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_skew_join_splits_hot_key_across_partitions(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert largest_task_share(hot_rows.join(counts_df, "key", "left")) >= 0.5
    assert largest_task_share(skew_join(hot_rows, counts_df, "key")) < 0.2


def test_running_totals_split_hot_key_across_partitions(hot_rows):
    assert (
        largest_task_share(
            add_running_totals(hot_rows, ["key"], ["id"], {"n": F.lit(1)})
        )
        < 0.4
    )


def test_top_k_applies_partial_limit_before_shuffle(hot_rows, capsys):
    top_k_df = top_k_per_group(hot_rows, ["key"], [F.desc("id")], 2)
    top_k_df.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert_same_rows(top_k_df.filter("key = 0"), [(99_998, 0, 1), (99_996, 0, 2)])


def test_null_join_keys_do_not_match(spark):
    df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    lookup_df = make_df(spark, "key string, value bigint", [(None, 1), ("", 2)])
    assert_same_rows(
        skew_join(df, lookup_df, "key"), [(None, None), ("", 2), ("a", None)]
    )
    assert_same_rows(skew_join(df, lookup_df, "key", "left_anti"), [(None,), ("a",)])


def test_get_latest_records_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, line_no bigint, city string",
        [("a", 2, None), ("a", 1, "x"), ("b", 3, "y")],
    )
    assert_same_rows(get_latest_records(df, ["key"]), [("a", 2, None), ("b", 3, "y")])


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure(LARGE_DATA_CONF)
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabcd"), position, rng.randint(-3, 9)) for position in range(500)
    ]
    totals, expected = Counter(), []
    for key, position, amount in reversed(rows):
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))
    df = make_df(spark, "key string, position bigint, amount bigint", rows)
    assert_same_rows(
        add_running_totals(
            df, ["key"], [F.desc("position")], {"total": F.col("amount")}
        ),
        expected,
    )


def test_explode_range_emits_each_value_once_across_chunks(spark):
    ranges_df = make_df(
        spark, "first bigint, last bigint", [(5, 5), (1, 10_000), (-3, 25_000)]
    )
    exploded_df = explode_range(ranges_df, F.col("first"), F.col("last"), "n")
    summary_df = exploded_df.groupBy("first").agg(
        F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")
    )
    assert_same_rows(
        summary_df,
        [
            (5, 1, 1, 5, 5),
            (1, 10_000, 10_000, 1, 10_000),
            (-3, 25_004, 25_004, -3, 25_000),
        ],
    )
