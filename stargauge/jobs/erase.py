"""Erase closed accounts from the stored ratings and from the means and correlations derived from them.

An erasure is first persisted as a write-ahead plan with the line numbers to delete and the updated aggregates, but no
user ids. The plan is applied exactly once per table, so an interrupted job can resume. Finally, old table versions
are purged.
"""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.functions.similarity import pearson
from stargauge.operators.ratings import business_means
from stargauge.operators.similarity import BUSINESS_PAIR_KEYS, drop_self_pairs
from stargauge.operators.updates import all_sums
from stargauge.operators.withdrawals import (
    filter_closed_account_ratings,
    update_means_after_deletion,
    update_sums_after_deletion,
)
from stargauge.session import run_in_parallel
from stargauge.settings import CfSettings
from stargauge.sources.store import (
    BatchToken,
    PartitionStore,
    Table,
    number_of,
    format_partition_name,
)
from stargauge.workspace import materialize, scratch_scope

_ERASURE_WRITER_ID = "erasure"


class IncompleteErasureError(OSError):
    """Raised when all tables are up to date but ``erasure.leftovers`` may still contain erased rows."""

    def __init__(self, erasure: "Erasure") -> None:
        super().__init__(
            f"Erased rows may remain. Remove these folders and run again: {', '.join(erasure.leftovers)}"
        )
        self.erasure = erasure


class Erasure(NamedTuple):
    """The result of an erasure, including any cleanup left to the caller.

    Attributes:
        touched: Each ``mean`` and ``similarity`` that lost a rating, with its old and new count and value.
            The new value is null if the stored row was deleted.
        leftovers: Directories of old versions written by other runs. No table references them, but they may contain
            erased rows, so the erasure is complete only once their owner has deleted them.
    """

    touched: DataFrame
    leftovers: list[str]

    def require_whole(self) -> DataFrame:
        """Return ``touched``, or raise ``IncompleteErasureError`` if there are any ``leftovers``."""
        if self.leftovers:
            raise IncompleteErasureError(self)
        return self.touched


class RatingArchive:
    """A stored rating ``log``, its business ``means``, and the ``sums`` used to compute its correlations."""

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: CfSettings = CfSettings()
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.log = Table(spark, f"{base_dir}/log", ["line_no"])
        self.means = Table(spark, f"{base_dir}/means", ["business_id"])
        self.sums = Table(
            spark, f"{base_dir}/overlap-{settings.min_overlap}", ["a", "b"]
        )
        self._tables = {"log": self.log, "means": self.means, "sums": self.sums}
        self._plans = PartitionStore(spark, f"{base_dir}/erasures")

    def exists(self) -> bool:
        """Return whether all three tables exist."""
        return all(table.exists() for table in self._tables.values())

    def store(self, ratings: DataFrame) -> None:
        """Overwrite the three tables with the full rating log and its aggregates."""
        with scratch_scope():
            self._finish_stopped()
            run_in_parallel(
                self.spark,
                lambda: self.log.replace(ratings),
                lambda: self.means.replace(business_means(ratings)),
                lambda: self.sums.replace(all_sums(ratings, self.settings)),
            )

    def similarities(self) -> DataFrame:
        """Return ``n_common`` and ``similarity`` for each business pair that meets the minimum overlap."""
        pairs = drop_self_pairs(self.sums.read())
        return pairs.select("a", "b", "n_common", pearson()).toDF(
            *BUSINESS_PAIR_KEYS, "n_common", "similarity"
        )

    def erase_closed(self, profiles: DataFrame) -> Erasure:
        """Erase users who have no profile. Any interrupted erasure is completed first and included in the result."""
        with scratch_scope():
            plan_dirs = self._finish_stopped()
            batch_id = self.log.last_batch(_ERASURE_WRITER_ID) + 1
            plan_dirs.append(
                self._plans.ensure(
                    format_partition_name(batch_id, _ERASURE_WRITER_ID),
                    partial(self._write_plan, profiles),
                )
            )
            self._apply(plan_dirs[-1], batch_id)
        leftovers = [
            path
            for table in self._tables.values()
            for path in table.destroy_old_versions()
        ]
        return Erasure(
            reduce(DataFrame.union, map(self._touched, plan_dirs)), leftovers
        )

    def _finish_stopped(self) -> list[str]:
        """Apply the plans not yet committed to every table, and return their directories."""
        last_applied = min(
            table.last_batch(_ERASURE_WRITER_ID) for table in self._tables.values()
        )
        pending = {
            plan_dir: number_of(name)
            for name, plan_dir in self._plans.completed().items()
            if number_of(name) > last_applied
        }
        for plan_dir, batch_id in pending.items():
            self._apply(plan_dir, batch_id)
        return list(pending)

    def _write_plan(self, profiles: DataFrame, plan_dir: str) -> None:
        log = self.log.read()
        deleted = materialize(filter_closed_account_ratings(log, profiles))
        remaining = log.join(deleted, "line_no", "left_anti")
        run_in_parallel(
            self.spark,
            lambda: deleted.select("line_no").write.parquet(f"{plan_dir}/log"),
            lambda: update_means_after_deletion(
                self.means.read(), deleted, remaining
            ).write.parquet(f"{plan_dir}/means"),
            lambda: update_sums_after_deletion(
                self.sums.read(), deleted, remaining, self.settings
            ).write.parquet(f"{plan_dir}/sums"),
        )

    def _apply(self, plan_dir: str, batch_id: int) -> None:
        keep_conditions = {
            "means": F.col("n_ratings") > 0,
            "sums": F.col("n_common") >= self.settings.min_overlap,
        }

        def rewrite_table(name: str) -> None:
            table = self._tables[name]
            changes = self.spark.read.parquet(f"{plan_dir}/{name}")
            updated = table.read().join(changes, table.keys, "left_anti")
            if name in keep_conditions:
                updated = updated.union(
                    changes.filter(keep_conditions[name]).select(updated.columns)
                )
            if changes.isEmpty():
                table.merge(updated.limit(0), BatchToken(_ERASURE_WRITER_ID, batch_id))
            else:
                table.replace(updated, BatchToken(_ERASURE_WRITER_ID, batch_id))

        run_in_parallel(
            self.spark, *[partial(rewrite_table, name) for name in self._tables]
        )

    def _touched(self, plan_dir: str) -> DataFrame:
        means, sums = (
            self.spark.read.parquet(f"{plan_dir}/{name}") for name in ("means", "sums")
        )
        old_cols = ["old_n", "old_value"]
        similarity = F.when(F.col("n_common") >= self.settings.min_overlap, pearson())
        return (
            means.select(
                F.lit("mean"),
                "business_id",
                "business_id",
                *old_cols,
                "n_ratings",
                "mean_rating",
            )
            .toDF("kind", *BUSINESS_PAIR_KEYS, *old_cols, "n", "value")
            .union(
                drop_self_pairs(sums).select(
                    F.lit("similarity"), "a", "b", *old_cols, "n_common", similarity
                )
            )
        )
