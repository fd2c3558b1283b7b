"""Streaming monitors for prediction error and cold-start rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators.cold_start import flag_known
from stargauge.operators.grids import explode_param_grid
from stargauge.operators.grouping import semi_join, add_running_totals
from stargauge.operators.ratings import PAIR_KEYS, is_valid_row, filter_valid_ratings
from stargauge.sources.store import (
    BatchToken,
    PartitionStore,
    Table,
    format_partition_name,
)
from stargauge.streaming.base import StreamJob, accumulate


class DailyErrorMonitor(StreamJob):
    """Track RMSE per scorer and request day from streams of scores and labelled requests.

    A score matches requests for the same user-business pair in the preceding 24 hours, bounds inclusive. Either side
    may arrive first, with unbounded lateness. A stream-stream join would keep both streams in state indefinitely
    and enumerate all matches for a hot key in one task, so events are stored in files instead, partitioned by
    batch and day, with a table that indexes the partitions by day.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.events = PartitionStore(spark, f"{output}/events")
        self._folders = Table(spark, f"{output}/event-folders", ["day", "part"])
        self.errors = Table(spark, f"{output}/errors", ["scorer", "request_day"])

    def transform(self, scores: DataFrame, requests: DataFrame) -> DataFrame:
        """Union both streams and keep valid, timestamped events. Requests have a null ``scorer``."""
        scores = scores.select(
            *PAIR_KEYS,
            "scorer",
            F.col("score").alias("stars"),
            F.col("scored_at").alias("time"),
        )
        requests = requests.select(
            *PAIR_KEYS,
            F.col("rating").alias("stars"),
            F.col("requested_at").alias("time"),
        )
        events = scores.unionByName(requests, allowMissingColumns=True)
        return events.filter(is_valid_row("stars") & F.col("time").isNotNull())

    def apply(self, df: DataFrame, batch: BatchToken) -> None:
        """Accumulate errors for matches involving this batch, reading only events from the same or adjacent days."""
        name = format_partition_name(batch.number, batch.sender)
        dated_df = df.withColumn("day", F.unix_date(F.to_date("time")))
        batch_dir = self.events.ensure(
            name, dated_df.hint("rebalance", "day").write.partitionBy("day").parquet
        )
        part = f"{name}/{batch_dir.rpartition('/')[2]}"
        days = dated_df.select("day").distinct()
        self._folders.merge(days.withColumn("part", F.lit(part)), batch)

        days_to_scan = days.select(
            F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)).alias("day")
        )
        partitions = (
            semi_join(self._folders.read(), days_to_scan, "day")
            .filter(F.col("part") != part)
            .collect()
        )
        paths = [f"{self.events.folder}/{row.part}/day={row.day}" for row in partitions]
        history_df = semi_join(
            self.spark.read.schema(df.schema).parquet(*paths), df, PAIR_KEYS
        )
        events = df.withColumn("is_new", F.lit(True)).union(
            history_df.withColumn("is_new", F.lit(False))
        )
        rmse = F.sqrt(F.greatest("squared_error_sum", F.lit(0.0)) / F.col("n"))
        accumulate(self.errors, _aggregate_new_matches(events), {"rmse": rmse}, batch)

    def result(self) -> DataFrame:
        """Return the match count ``n`` and ``rmse`` per scorer and ``request_day``."""
        return self.errors.read().drop("squared_error_sum")


class ColdStartRateMonitor(StreamJob):
    """Track the fraction of requests with an unknown user or business over a window that slides daily."""

    def __init__(self, ratings: DataFrame, output: str, window_days: int = 7) -> None:
        super().__init__(ratings.sparkSession, output)
        self._ratings = ratings
        self._window_days = window_days
        self._known = {
            key: Table(self.spark, f"{output}/known/{key}") for key in PAIR_KEYS
        }
        self.windows = Table(self.spark, f"{output}/windows", ["window_start"])

    def set_up(self) -> None:
        """Store the distinct IDs in the ratings once to avoid recomputing them in every batch."""
        for key, table in self._known.items():
            if not table.exists():
                table.replace(
                    filter_valid_ratings(self._ratings).select(key).distinct()
                )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Select each request's keys and ``day``, dropping requests without a timestamp."""
        return stream.select(*PAIR_KEYS, F.to_date("requested_at").alias("day")).filter(
            F.col("day").isNotNull()
        )

    def apply(self, df: DataFrame, batch: BatchToken) -> None:
        """Aggregate the batch by day and add each day's counts to every window that contains it."""
        flagged_df = df
        for key, table in self._known.items():
            flagged_df = flag_known(
                flagged_df, semi_join(table.read(), df, key), f"{key}_known"
            )
        is_new_user, is_new_business = (~F.col(f"{key}_known") for key in PAIR_KEYS)
        daily_counts = flagged_df.groupBy("day").agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_new_user).alias("n_new_user"),
            F.count_if(is_new_business).alias("n_new_business"),
            F.count_if(is_new_user | is_new_business).alias("n_cold"),
        )
        window_starts = F.explode(
            F.sequence(F.date_sub("day", self._window_days - 1), "day")
        )
        increments = daily_counts.withColumn("window_start", window_starts).drop("day")
        accumulate(
            self.windows,
            increments,
            {"cold_share": F.col("n_cold") / F.col("n_requests")},
            batch,
        )

    def result(self) -> DataFrame:
        """Return the counts and ``cold_share`` for every window with at least one request."""
        return self.windows.read().drop("n_cold")


def _aggregate_new_matches(events: DataFrame) -> DataFrame:
    """Compute ``n`` and ``squared_error_sum`` by scorer and request day for matches with at least one new event.

    A score matches same-day requests at or before its time of day, and previous-day requests at or after it.
    Within each pair and request day, events are therefore sorted by time of day: ascending for same-day matches and
    descending for previous-day matches. Running sums over the request ratings then give each score's squared error.
    """
    is_score = F.col("scorer").isNotNull()
    stars = F.col("stars")
    days_back = F.col("days_back")
    day = F.to_date("time")
    time_of_day = F.col("time") - day.cast("timestamp_ntz")
    timeline = events.select("*", explode_param_grid(days_back=[0, 1])).select(
        *PAIR_KEYS,
        "scorer",
        "stars",
        "days_back",
        "is_new",
        F.when(is_score, F.date_sub(day, days_back))
        .otherwise(day)
        .alias("request_day"),
        F.when(days_back == 0, time_of_day).otherwise(-time_of_day).alias("place"),
    )
    timeline = timeline.groupBy(timeline.columns).agg(F.count("*").alias("copies"))

    weighted_powers = [
        F.col("copies"),
        F.col("copies") * stars,
        F.col("copies") * stars * stars,
    ]
    request_filters = {"all": ~is_score, "new": ~is_score & F.col("is_new")}
    sum_exprs = {
        f"{subset}_{degree}": F.when(condition, power).otherwise(0)
        for subset, condition in request_filters.items()
        for degree, power in enumerate(weighted_powers)
    }
    order_cols = ["place", F.asc_nulls_first("scorer"), "stars", "is_new"]
    running_totals = add_running_totals(
        timeline, [*PAIR_KEYS, "request_day", "days_back"], order_cols, sum_exprs
    )

    n, rating_sum, squared_rating_sum = (
        F.when(F.col("is_new"), F.col(f"all_{degree}")).otherwise(
            F.col(f"new_{degree}")
        )
        for degree in range(3)
    )
    squared_errors = n * stars * stars - 2 * stars * rating_sum + squared_rating_sum
    return (
        running_totals.filter(is_score & (n > 0))
        .groupBy("scorer", "request_day")
        .agg(
            F.sum(F.col("copies") * n).alias("n"),
            F.sum(F.col("copies") * squared_errors).alias("squared_error_sum"),
        )
    )
