"""Tests that shards contain every row exactly once, in a reproducible random order."""

import random
from collections import Counter
from statistics import correlation

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stargauge.llm.sharding import ShardSettings, shuffle_into_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    make_document_rows,
    generate_text,
)

ROWS = make_document_rows(
    ["a copy"] * 1000 + [generate_text(random.Random(seed), 10) for seed in range(2003)]
)
SMALL_BUCKET_SETTINGS = ShardSettings(bucket_bytes=20_000)


def assert_shards_balanced_and_contiguous(rows, n_shards=8):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] - len(rows) // n_shards for shard in range(n_shards)} <= {0, 1}
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path, natively):
    path = tmp_path / "shards"
    rows = natively(
        write_shards(documents(spark, ROWS), str(path), SMALL_BUCKET_SETTINGS)
    ).collect()
    assert_same_rows([row[:5] for row in rows], ROWS)
    assert_shards_balanced_and_contiguous(rows)
    for shard_dir in path.glob("shard=*"):
        slots = [
            slot
            for part_file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(part_file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(documents(spark, []), str(path))


def test_order_is_well_shuffled_and_determined_by_seed(spark, scattered, request):
    def get_shuffled_ids(docs_df, settings):
        sharded_df = shuffle_into_shards(docs_df, settings).select(
            "shard", "slot", "doc_id"
        )
        return [row.doc_id for row in sorted(sharded_df.collect())]

    docs_df = documents(spark, ROWS)
    ids = get_shuffled_ids(docs_df, SMALL_BUCKET_SETTINGS)
    reseeded_ids = get_shuffled_ids(docs_df, ShardSettings(bucket_bytes=20_000, seed=1))
    for other_ids in (range(len(ids)), [*ids[1:], ids[0]], reseeded_ids):
        assert abs(correlation(ids, list(other_ids))) < 0.06
    assert all(
        95 < sum(doc_id < 1000 for doc_id in ids[start : start + 375]) < 155
        for start in range(0, 3000, 375)
    )

    scattered()
    request.getfixturevalue("unreliable_executor")
    assert (
        get_shuffled_ids(docs_df.repartition(5, "text"), SMALL_BUCKET_SETTINGS) == ids
    )


def test_duplicate_rows_do_not_skew_buckets(spark, natively):
    rows = [(None,) * 5] * 1000 + ROWS[1000:3000]
    docs_df = documents(spark, rows)
    settings = ShardSettings(bucket_rows=300)
    sharded_rows = (
        natively(shuffle_into_shards(docs_df, settings))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:5] for row in sharded_rows], rows)
    assert_shards_balanced_and_contiguous(sharded_rows)
    assert max(Counter(row.task for row in sharded_rows).values()) < 350
    duplicates_per_shard = Counter(
        row.shard for row in sharded_rows if row.doc_id is None
    )
    assert all(95 < duplicates_per_shard[shard] < 155 for shard in range(8))
    assert_same_rows(
        shuffle_into_shards(docs_df.repartition(7), settings),
        [row[:-1] for row in sharded_rows],
    )


def test_document_epochs_are_sharded_independently(spark):
    epochs_df = documents(spark, ROWS[1000:]).withColumn(
        "epoch", F.explode(F.lit([0, 1]))
    )
    sharded_df = shuffle_into_shards(
        epochs_df.withColumn("tags", F.create_map("epoch", "lang")),
        SMALL_BUCKET_SETTINGS,
    )
    n_colocated = (
        sharded_df.groupBy("doc_id", "shard").count().filter("count = 2").count()
    )
    assert n_colocated == pytest.approx(2003 / 8, rel=0.2)


@pytest.mark.parametrize("n_shards", [3, 20])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, "bucket", "rank", "SHARD")
    rows = shuffle_into_shards(
        docs_df, ShardSettings(n_shards, bucket_bytes=300_000)
    ).collect()
    assert_same_rows([row[:5] for row in rows], EDGE_CASE_DOCUMENTS)
    assert_shards_balanced_and_contiguous(rows, n_shards)
    assert_extra_columns_preserved(rows, "bucket", "rank")


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"))
        .select("shard", "slot")
        .collect()
        == []
    )


def test_order_matches_reference_bucketed_shuffle(spark):
    docs_df = documents(spark, ROWS[900:1500]).select("doc_id", "text")
    hashes = dict(
        docs_df.selectExpr("doc_id", "xxhash64(42, 0, doc_id, 1, text)").collect()
    )
    n_buckets, expected = len(hashes) // 250 + 1, []
    for bucket in range(n_buckets):
        bucket_doc_ids = sorted(
            (doc_id for doc_id in hashes if hashes[doc_id] % n_buckets == bucket),
            key=hashes.get,
        )
        # Spark seeds a Mersenne Twister with a long and uses it for an inside-out Fisher-Yates shuffle.
        rng = spark.sparkContext._jvm.org.apache.commons.math3.random.MersenneTwister()
        seed_words = spark.sparkContext._gateway.new_array(
            spark.sparkContext._jvm.int, 2
        )
        seed_words[1] = 42 + bucket
        rng.setSeed(seed_words)
        positions = list(range(len(bucket_doc_ids)))
        for i in range(len(bucket_doc_ids)):
            j = rng.nextInt(i + 1)
            positions[i], positions[j] = positions[j], i
        expected += [
            doc_id for _, doc_id in sorted(zip(positions, bucket_doc_ids, strict=True))
        ]
    sharded_df = shuffle_into_shards(docs_df, ShardSettings(bucket_rows=250)).select(
        "shard", "slot", "doc_id"
    )
    assert [row.doc_id for row in sorted(sharded_df.collect())] == expected
