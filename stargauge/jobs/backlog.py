"""Score a backlog of requests in daily partitions, so that an interrupted run can resume."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.files import Location
from stargauge.jobs.saved import saved_item_cf
from stargauge.operators.item_cf import ItemCf
from stargauge.operators.ratings import PAIR_KEYS
from stargauge.session import run_in_parallel
from stargauge.settings import CfSettings
from stargauge.sources.store import PartitionStore
from stargauge.workspace import materialize, scratch_scope

UNDATED = "undated"
_SCHEMA = "line_no bigint, user_id string, business_id string, request_day date, prediction double, run_no int"


class RequestBacklog:
    """Requests partitioned by the date of ``requested_at``; null timestamps go to a final ``undated`` partition.

    ``output`` holds one directory per day and the fitted predictor, which the first run saves so that later
    runs neither refit it nor see different ratings. A day is committed only once it is fully written.
    """

    def __init__(
        self,
        ratings: DataFrame,
        requests: DataFrame,
        output: str,
        settings: CfSettings = CfSettings(),
    ) -> None:
        self._spark = requests.sparkSession
        self._ratings = ratings
        self._requests = requests.select(
            "line_no", *PAIR_KEYS, F.to_date("requested_at").alias("request_day")
        )
        self._output = output
        self._settings = settings
        self._days = PartitionStore(self._spark, f"{output}/days")

    def open_days(self) -> list[str]:
        """Return the names of the pending day partitions, such as ``2025-01-31``, in processing order."""
        # Safe to collect: there is one row per distinct date, regardless of the number of requests.
        days = self._requests.select(
            _day_partition_name().alias("name"),
            F.unix_date("request_day").alias("number"),
        ).distinct()
        sorted_days = sorted(
            days.collect(), key=lambda day: (day.name == UNDATED, day.number)
        )
        completed = self._days.completed()
        return [day.name for day in sorted_days if day.name not in completed]

    def run(self, max_days: int | None = None, days_per_pass: int = 16) -> list[str]:
        """Score the pending days, or the first ``max_days`` of them, and return the days processed.

        Each pass reads the fitted predictor once for several days, then commits those days in order.
        """
        if not (pending_days := self.open_days()):
            return []
        run_no = self._record_run()
        days = pending_days[:max_days]
        cf = saved_item_cf(self._output, self._ratings, self._settings)
        for start in range(0, len(days), days_per_pass):
            with scratch_scope():
                self._complete(days[start : start + days_per_pass], cf, run_no)
        return days

    def predictions(self) -> DataFrame:
        """Return the predictions for all committed days, with the ``run_no`` that wrote each row."""
        return self._days.read(_SCHEMA)

    def _complete(self, days: list[str], cf: ItemCf, run_no: int) -> None:
        batch = materialize(self._requests.filter(_day_partition_name().isin(days)))
        scored = cf.for_batch(batch).predict(batch).withColumn("run_no", F.lit(run_no))
        scored = materialize(
            scored.withColumn("day", _day_partition_name())
            .hint("rebalance", "day")
            .sortWithinPartitions("day")
        )

        def stage_partition(day: str) -> str:
            return self._days.stage(
                day, scored.filter(F.col("day") == day).drop("day").write.parquet
            )

        for staged_path in run_in_parallel(
            self._spark, *[partial(stage_partition, day) for day in days]
        ):
            self._days.complete(staged_path)

    def _record_run(self) -> int:
        runs_dir = f"{self._output}/runs"
        run_no = len(Location(self._spark, runs_dir).glob("run-*")) + 1
        Location(self._spark, f"{runs_dir}/run-{run_no}").write_empty()
        return run_no


def _day_partition_name() -> Column:
    return F.coalesce(F.col("request_day").cast("string"), F.lit(UNDATED))
