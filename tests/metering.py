"""Collect input, shuffle and output metrics for Spark jobs from a dedicated event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """I/O totals across all tasks, plus the maximum number of rows shuffled or written by a single task."""

    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    stored_rows: int = 0
    stored_bytes: int = 0
    most_rows_of_a_task: int = 0


@contextmanager
def metered(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Write an event log under ``folder`` for jobs run in this context. The yielded metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield (metrics := ShuffleMetrics())
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            shuffle = task_metrics["Shuffle Write Metrics"]
            output_rows = task_metrics["Output Metrics"]["Records Written"]
            metrics.read_rows += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled_rows += shuffle["Shuffle Records Written"]
            metrics.shuffled_bytes += shuffle["Shuffle Bytes Written"]
            metrics.stored_rows += output_rows
            metrics.stored_bytes += task_metrics["Output Metrics"]["Bytes Written"]
            metrics.most_rows_of_a_task = max(
                metrics.most_rows_of_a_task,
                shuffle["Shuffle Records Written"],
                output_rows,
            )
