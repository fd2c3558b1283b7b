"""The sparse user-by-business rating matrix used by the collaborative filtering models."""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stargauge.operators.grouping import skew_join, semi_join
from stargauge.operators.ratings import (
    PAIR_KEYS,
    business_means,
    deduplicate_ratings,
    filter_valid_ratings,
)
from stargauge.session import run_in_parallel
from stargauge.workspace import materialize

INDEX_COLUMNS = ("user", "business")

# Histories longer than this are salted across tasks. Such users are detected from a one-in-N sample of pairs.
_ROWS_PER_SHARE = 100_000
_COUNTED_ONE_IN = 500

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID in the rest.
_ROW_BITS = 33


@dataclass(frozen=True)
class RatingMatrix:
    """The latest ratings with IDs replaced by 64-bit indices, which greatly reduces the size of large shuffles.

    Indices are unique and preserve the sort order of their IDs, so they can also be used as tie-breakers.

    Attributes:
        users: ``user_id``, its index ``user``, ``history_size`` and ``user_mean``.
        businesses: ``business_id``, its index ``business``, ``n_ratings`` and ``business_mean``.
        cells: ``user``, ``business`` and ``rating``, with ``history_size``, ``n_ratings`` and
            ``business_mean`` denormalized onto every row.
    """

    users: DataFrame
    businesses: DataFrame
    cells: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame, **extra_aggs: Column) -> "RatingMatrix":
        """Clean, deduplicate and encode a rating log.

        If ``extra_aggs`` are given, each cell also gets these aggregates of its rows, plus ``n_versions`` and ``rating_sum``.
        """
        salt_counts = _estimate_salt_counts(ratings)
        latest_df = _index_user_histories(
            ratings, salt_counts, rating_sum=F.sum("rating"), **extra_aggs
        )
        users_df, businesses_df = run_in_parallel(
            ratings.sparkSession,
            partial(
                materialize,
                _aggregate_user_stats(latest_df, F.min("user").alias("user")),
            ),
            partial(
                _assign_indices,
                latest_df.groupBy("business_id").agg(*business_stat_aggregates()),
                "business",
            ),
        )
        if salt_counts:
            is_salted = F.col("user_id").isin(*salt_counts)
            reindexed_df = skew_join(
                latest_df.filter(is_salted).drop("user", "history_size"),
                users_df.filter(is_salted),
                "user_id",
            )
            latest_df = latest_df.filter(~is_salted).unionByName(
                reindexed_df.drop("user_mean")
            )
        extra_cols = [*extra_aggs, "n_versions", "rating_sum"] if extra_aggs else []
        return cls(
            users_df,
            businesses_df,
            _build_matrix_entries(latest_df, businesses_df, *extra_cols),
        )

    @classmethod
    def of_users(cls, ratings: DataFrame, user_ids_df: DataFrame) -> "RatingMatrix":
        """Build a matrix with only the histories of the users in ``user_ids_df``, but with all business means."""
        latest_df = materialize(
            deduplicate_ratings(semi_join(ratings, user_ids_df, "user_id"))
        )
        business_means_df = business_means(ratings).toDF(
            "business_id", "n_ratings", "business_mean"
        )
        users_df = _assign_indices(_aggregate_user_stats(latest_df), "user")
        businesses_df = _assign_indices(business_means_df, "business")
        return cls(
            users_df,
            businesses_df,
            _build_matrix_entries(
                skew_join(latest_df, users_df, "user_id"), businesses_df
            ),
        )

    @cached_property
    def _users_by_size(self) -> dict[int, int]:
        """The user count per ``history_size``. With ``n`` ratings there are fewer than ``sqrt(2 n)`` distinct sizes."""
        return dict(self.users.groupBy("history_size").count().collect())

    @property
    def longest_history(self) -> int:
        """The maximum number of businesses rated by a single user."""
        return max(self._users_by_size, default=0)

    @property
    def n_cells(self) -> int:
        """The total number of ratings across all user histories."""
        return sum(size * n_users for size, n_users in self._users_by_size.items())

    def n_short_pairs(self, page_size: int) -> int:
        """Count the rating pairs, including self-pairs, within histories of at most ``page_size`` ratings."""
        return sum(
            n_users * size * (size + 1) // 2
            for size, n_users in self._users_by_size.items()
            if size <= page_size
        )

    def encode(self, pairs_df: DataFrame) -> DataFrame:
        """Add the columns of ``users`` and ``businesses``; they are null for IDs without ratings."""
        return skew_join(
            skew_join(pairs_df, self.users, "user_id"), self.businesses, "business_id"
        )

    def under_codes(self) -> "RatingMatrix":
        """Return the matrix with indices in place of IDs, so a shuffle-heavy job only has to decode its final result."""
        users_df = self.users.withColumn("user_id", F.col("user"))
        return RatingMatrix(
            users_df,
            self.businesses.withColumn("business_id", F.col("business")),
            self.cells,
        )

    def business_codes(self, df: DataFrame) -> DataFrame:
        """Return the ``business`` index of every rated ``business_id`` in ``df``."""
        return semi_join(self.businesses, df, "business_id").select("business")

    def with_user_id(self, df: DataFrame) -> DataFrame:
        """Add the ``user_id`` for the index in ``user``."""
        return skew_join(df, self.users.select("user", "user_id"), "user")

    def with_business_ids(self, df: DataFrame, **index_cols: str) -> DataFrame:
        """Decode business indices to IDs. Each keyword maps an output column name to an index column."""
        for output_col, index_col in index_cols.items():
            df = skew_join(
                df,
                self.businesses.select("business", "business_id").toDF(
                    index_col, output_col
                ),
                index_col,
            )
        return df


def is_long_history(page_size: int) -> Column:
    """Return whether a row's ``history_size`` exceeds ``page_size``."""
    return F.col("history_size") > page_size


def business_stat_aggregates() -> list[Column]:
    """Aggregate per-pair ``n_versions`` and ``rating_sum`` into ``n_ratings`` and ``business_mean``."""
    return [
        F.sum("n_versions").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_versions")).alias("business_mean"),
    ]


def _estimate_salt_counts(ratings: DataFrame) -> dict[object, int]:
    """Into how many shares each of the few very long histories is cut. This estimate affects cost only."""
    sample_df = (
        filter_valid_ratings(ratings)
        .filter(F.xxhash64(*PAIR_KEYS) % _COUNTED_ONE_IN == 0)
        .select(*PAIR_KEYS)
        .distinct()
    )
    salt_counts_df = sample_df.groupBy("user_id").agg(
        F.ceil(F.count("*") * _COUNTED_ONE_IN / _ROWS_PER_SHARE).alias("n_shares")
    )
    return dict(salt_counts_df.filter("n_shares > 1").collect())


def _index_user_histories(
    ratings: DataFrame, salt_counts: dict[object, int], **extra_aggs: Column
) -> DataFrame:
    """Return the latest ratings with each user salt bucket's row count as ``history_size`` and first row number as ``user``.

    The single shuffle that deduplicates the ratings therefore also indexes every user whose history is not salted.
    """
    valid_df = filter_valid_ratings(ratings)
    keys = ["user_id"]
    if salt_counts:
        salted_user_ids = F.lit(list(salt_counts)).cast(
            ArrayType(ratings.schema["user_id"].dataType)
        )
        salt_count = F.map_from_arrays(
            salted_user_ids, F.lit(list(salt_counts.values()))
        )[F.col("user_id")]
        valid_df = valid_df.withColumn(
            "share", F.pmod(F.hash("business_id"), F.coalesce(salt_count, F.lit(1)))
        )
        keys.append("share")
    partitioned_df = valid_df.repartitionByRange(*keys)
    latest_df = deduplicate_ratings(partitioned_df, *keys[1:], **extra_aggs).drop(
        "line_no"
    )
    history_window = Window.partitionBy(*keys)
    indexed_df = latest_df.sortWithinPartitions(*keys).withColumn(
        "user", F.monotonically_increasing_id()
    )
    history_cols = {
        "user": F.min("user").over(history_window),
        "history_size": F.count("*").over(history_window),
    }
    return _compact_indices(
        materialize(indexed_df.withColumns(history_cols).drop("share"), compact=True),
        "user",
    )


def _aggregate_user_stats(latest_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return latest_df.groupBy("user_id").agg(
        F.count("*").alias("history_size"),
        F.avg("rating").alias("user_mean"),
        *extra_aggs,
    )


def _build_matrix_entries(
    latest_df: DataFrame, businesses_df: DataFrame, *extra_cols: str
) -> DataFrame:
    columns = [
        *INDEX_COLUMNS,
        "rating",
        "history_size",
        "n_ratings",
        "business_mean",
        *extra_cols,
    ]
    return materialize(
        skew_join(latest_df, businesses_df, "business_id").select(columns), compact=True
    )


def _assign_indices(entities: DataFrame, kind: str) -> DataFrame:
    indexed_df = entities.orderBy(f"{kind}_id").withColumn(
        kind, F.monotonically_increasing_id()
    )
    return _compact_indices(materialize(indexed_df), kind)


def _compact_indices(materialized_df: DataFrame, code: str) -> DataFrame:
    """Remove the gaps that ``monotonically_increasing_id`` leaves between partitions, preserving index order."""
    partition_id = F.shiftright(code, _ROW_BITS).cast("int")
    row_offset = F.col(code).bitwiseAND(2**_ROW_BITS - 1)
    partition_sizes = dict(
        materialized_df.groupBy(partition_id).agg(F.max(row_offset) + 1).collect()
    )
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return materialized_df.withColumn(
        code, F.get(F.lit(list(partition_offsets)), partition_id) + row_offset
    )
