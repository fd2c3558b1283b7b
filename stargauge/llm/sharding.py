"""Shuffle a corpus into shards of equal row counts with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation of the corpus (Sanders, 1998), which is
split into equal contiguous shards. Rows cross the network once, and there is no global sort.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.rows import broadcast_if_small, nest_columns, unnest_columns
from stargauge.llm.text import text_or_empty
from stargauge.operators.grouping import add_running_totals
from stargauge.workspace import materialize


@dataclass(frozen=True)
class ShardSettings:
    """The shard count, and the average bucket size in text bytes and rows that one task shuffles in memory."""

    n_shards: int = 8
    bucket_bytes: int = 32 << 20
    bucket_rows: int = 1 << 20
    seed: int = 42


def record_size() -> Column:
    """Return the size of a row's text in UTF-8 bytes, plus one for its separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def shuffle_into_shards(
    docs_df: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign each ``doc_id, text`` row a ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    Shard sizes differ by at most one row. The order depends only on the rows and the settings, not on the input
    partitioning. Every row gets its own slot, even with null, empty, long or duplicate values, and duplicate rows
    are shuffled like any others. Empty input gives empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    nested_df = nest_columns(docs_df, size=record_size())
    nested_df, key_sizes_df = _with_shuffle_keys(
        nested_df.withColumn("draw", _row_hash(nested_df, settings.seed))
    )
    n_rows, n_bytes = key_sizes_df.select(F.count("*"), F.sum("size")).first()
    n_buckets = (
        max((n_bytes or 0) // settings.bucket_bytes, n_rows // settings.bucket_rows) + 1
    )
    bucket = F.pmod("draw", F.lit(n_buckets)).cast("int")

    bucketed_df = nested_df.select(
        "row", "draw", bucket.alias("bucket")
    ).repartitionById(n_buckets, "bucket")
    # Row order within a bucket is nondeterministic, so rank the rows before permuting them.
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy("draw", "row.doc_id")
    )
    permutations_df = _compute_bucket_permutations(
        key_sizes_df.groupBy(bucket.alias("bucket")).count(), n_buckets, settings.seed
    )
    # Prevent a broadcast: the permutations grow with the corpus, which Spark cannot tell from their low row count.
    positioned_df = (
        bucketed_df.withColumn("rank", rank)
        .join(permutations_df.hint("merge"), "bucket")
        .select(
            "row",
            (F.col("first") + F.element_at("order", F.col("rank"))).alias("position"),
        )
    )
    n_rows = max(n_rows, 1)
    shard = F.expr(f"cast(position * {settings.n_shards} div {n_rows} as int)")
    shard_start = F.expr(
        f"(shard * {n_rows}L + {settings.n_shards - 1}) div {settings.n_shards}"
    )
    sharded_df = positioned_df.withColumn("shard", shard).withColumn(
        "slot", F.col("position") - shard_start
    )
    return unnest_columns(sharded_df, "shard", "slot")


def _row_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded hash of all fields in ``row``. Maps and variants, which Spark cannot hash, are cast to strings."""
    hash_inputs = [F.lit(seed)]
    for position, field in enumerate(df.schema["row"].dataType):
        value = F.col("row")[field.name]
        unhashable = re.search("map<|variant", field.dataType.simpleString())
        # The hash skips nulls, so include the position to identify each value's column.
        hash_inputs += [F.lit(position), value.cast("string") if unhashable else value]
    return F.xxhash64(*hash_inputs)


def _with_shuffle_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique shuffle key ``draw``, and a materialized projection of ``draw`` and ``size``.

    Duplicate rows share a hash and would skew one bucket, so they are numbered, in evenly sized slices, and rehashed
    with that number as a salt. Which duplicate gets which number does not affect the result.
    """
    key_sizes_df = materialize(df.select("draw", "size"))
    duplicate_keys_df = broadcast_if_small(
        key_sizes_df.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    if duplicate_keys_df.isEmpty():
        return df, key_sizes_df
    duplicates_df = materialize(
        df.join(duplicate_keys_df, "draw", "left_semi").withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    numbered_df = add_running_totals(
        duplicates_df, ["draw"], ["tie"], {"copy": F.lit(1)}
    )
    rehashed_df = materialize(
        numbered_df.withColumn("draw", F.xxhash64("draw", "copy")).select(df.columns)
    )

    def replace_duplicate_keys(target_df: DataFrame) -> DataFrame:
        return target_df.join(duplicate_keys_df, "draw", "left_anti").unionByName(
            rehashed_df.select(target_df.columns)
        )

    return replace_duplicate_keys(df), replace_duplicate_keys(key_sizes_df)


def _compute_bucket_permutations(
    counts_df: DataFrame, n_buckets: int, seed: int
) -> DataFrame:
    """Return each bucket's start offset in the corpus (``first``) and the permutation of its rows (``order``).

    Spark's ``shuffle`` is a Fisher-Yates shuffle seeded per partition. Using the bucket as the partition id ensures
    that a retried task produces the same permutation.
    """
    end_offsets_df = materialize(
        add_running_totals(counts_df, [], ["bucket"], {"end": F.col("count")})
    )
    return end_offsets_df.repartitionById(n_buckets, "bucket").select(
        "bucket",
        (F.col("end") - F.col("count")).alias("first"),
        F.shuffle(F.sequence(F.lit(0), F.col("count").cast("int") - 1), seed).alias(
            "order"
        ),
    )


def write_shards(
    docs_df: DataFrame, path: str, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Write the shuffled rows to new Parquet partitions ``path/shard=N`` and read them back.

    Reading a shard's files in part-number order yields its rows in slot order.
    """
    shuffled_df = shuffle_into_shards(docs_df, settings)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs_df.sparkSession.read.schema(shuffled_df.schema).parquet(path)
