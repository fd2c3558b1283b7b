"""Skew-tolerant joins, rankings and running totals for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargauge.workspace import materialize

_RANGE_CHUNK_SIZE = 10_000
_MAX_PUSHDOWN_KEYS = 1000

# This many narrow rows can be grouped and sorted within a few hundred megabytes.
_ROWS_PER_TASK = 500_000


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled specifically for
    the join and no later stage reuses that partitioning. Grouping by the join key just before or after a plain
    join silently disables the optimization. Null-safe equality hashes keys differently, so this join always
    qualifies.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    for key in keys:
        lookup_df = lookup_df.filter(F.col(key).isNotNull())
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys appear in ``keys_df``.

    If ``keys_df`` is small, Spark broadcasts its keys and only scans ``df``. Applying this before a
    left ``skew_join`` avoids shuffling a large table for a small batch.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return skew_join(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def semi_join_with_pushdown(
    stored_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join a stored table on one key. Small key sets are pushed down to the scan to skip files and pages."""
    values = [
        value
        for (value,) in keys_df.select(key)
        .distinct()
        .limit(_MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]
    return (
        stored_df.filter(F.col(key).isin(values))
        if len(values) <= _MAX_PUSHDOWN_KEYS
        else semi_join(stored_df, keys_df, key)
    )


def repartition_by_keys(
    df: DataFrame, *keys: str | Column, n_rows: int = 0
) -> DataFrame:
    """Hash-partition rows into at least ``get_partition_count`` partitions ahead of a step that multiplies them.

    AQE sizes tasks by their input, so it would coalesce these partitions without the explicit count. Given an
    estimated output size ``n_rows``, the count is raised as needed for each partition to fit in memory.
    """
    return df.repartition(
        max(get_partition_count(df.sparkSession), n_rows // _ROWS_PER_TASK), *keys
    )


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if it is not set."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def bundle(array_col: str, names: Sequence[str]) -> list[Column]:
    """Split an array of structs into one array per field, which shuffles far less data than rows or structs."""
    return [F.col(array_col)[name].alias(name) for name in names]


def unbundled(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode the parallel arrays from ``bundle`` into one row per position, replacing each array with its element."""
    # A plain explode would make Spark evaluate the arrays a second time just to check whether they are empty.
    exploded_df = df.select(
        "*", F.posexplode_outer(names[0]).alias("_at", "_first")
    ).filter(F.col("_at").isNotNull())
    return exploded_df.withColumns(
        {name: F.col(name)[F.col("_at")] for name in names}
    ).drop("_at", "_first")


def salt_join_sides(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    hash_col: str,
    group_size: Column,
    page_size: int,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``salt_col`` to both sides of a join to split up the large groups in ``skewed_df``.

    Each group is hashed on ``hash_col`` into buckets of about ``page_size`` rows, and the other side's rows
    are replicated for every bucket. ``group_size`` must resolve on both sides.
    """
    n_buckets = F.ceil(group_size / page_size)
    return (
        skewed_df.withColumn(salt_col, F.pmod(F.xxhash64(hash_col), n_buckets)),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        ),
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: str = "line_no"
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in keys and name != order_by]
    latest_values = [F.max_by(name, order_by).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.max(order_by).alias(order_by), *latest_values)
        .select(df.columns)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to 1,000, Spark limits each task to ``k`` rows per group before the shuffle, so a skewed group
    is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its cumulative sum per group, including the current row.

    A plain window sorts an entire group in one task. This instead range-partitions the rows evenly, sums
    within each partition, and adds the group's total from the preceding partitions. Keys must not be
    null, and ``order_by`` should be unique within a group.
    """
    return _add_running_aggregates(
        df, keys, order_by, values, F.sum, _null_safe_add, Window.currentRow
    )


def add_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Like ``add_running_totals``, but exclude the current row. The first row of each group gets 0."""
    return _add_running_aggregates(
        df, keys, order_by, values, F.sum, _null_safe_add, -1
    )


def add_preceding_maxima(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Like ``add_preceding_totals``, but take the maximum. The first row of each group gets null."""
    return _add_running_aggregates(df, keys, order_by, values, F.max, F.greatest, -1)


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one, F.lit(0)) + F.coalesce(other, F.lit(0))


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    aggregate: Callable[[str | Column], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    if not keys:
        # A constant key avoids Spark's unpartitioned-window warning for the small window over partition totals.
        keyed_df = df.withColumn("_all", F.lit(0))
        return _add_running_aggregates(
            keyed_df, ["_all"], order_by, values, aggregate, combine, frame_end
        ).drop("_all")
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    offset_cols = {name: f"_carried_{name}" for name in values}
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            *partition_keys,
            F.count("*").over(preceding_window).alias("_earlier_slices"),
            *[
                aggregate(name).over(preceding_window).alias(offset_cols[name])
                for name in values
            ],
        )
        .filter(F.col("_earlier_slices") > 0)
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    running_aggs = {
        name: combine(aggregate(value).over(running_window), F.col(offset_cols[name]))
        for name, value in values.items()
    }
    # At most one group spans each partition boundary, so there are fewer offset rows than partitions to broadcast.
    return (
        partitioned_df.join(F.broadcast(offsets_df), partition_keys, "left")
        .withColumns(running_aggs)
        .drop("_slice", "_earlier_slices", *offset_cols.values())
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, splitting long ranges across tasks."""
    chunks_df = df.withColumn("_last", end).withColumn(
        "_first", F.explode(F.sequence(start, F.col("_last"), F.lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_values = F.sequence(
        "_first", F.least(F.col("_first") + _RANGE_CHUNK_SIZE - 1, F.col("_last"))
    )
    return (
        repartition_by_keys(chunks_df, *chunks_df.columns)
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_first", "_last")
    )
