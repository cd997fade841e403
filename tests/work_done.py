"""Collect I/O and shuffle metrics from the Spark event log, including eagerly executed jobs."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    read_by_location: Counter = field(default_factory=Counter)
    rows_read: int = 0
    rows_shuffled: int = 0
    largest_shuffle: int = 0
    most_rows_sent_to_a_task: int = 0
    bytes_written: int = 0
    most_bytes_shuffled_by_a_task: int = 0

    def rows_read_from(self, path_fragment: str) -> int:
        return sum(
            count
            for location, count in self.read_by_location.items()
            if path_fragment in location
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the Spark jobs in the enclosed block, populated when the block exits."""
    job_metrics = JobMetrics()
    scan_locations = {}
    shuffle_rows_by_stage = Counter()
    with _capture_event_log(spark) as events:
        yield job_metrics
    for event in events:
        if "sparkPlanInfo" in event:
            scan_locations.update(_scan_counters(event["sparkPlanInfo"]))
        if task_metrics := event.get("Task Metrics"):
            job_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            job_metrics.bytes_written += task_metrics["Output Metrics"]["Bytes Written"]
            shuffle_rows_written = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_rows_by_stage[event["Stage ID"]] += shuffle_rows_written
            shuffle_bytes = task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            job_metrics.most_bytes_shuffled_by_a_task = max(
                job_metrics.most_bytes_shuffled_by_a_task, shuffle_bytes
            )
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            job_metrics.most_rows_sent_to_a_task = max(
                job_metrics.most_rows_sent_to_a_task, shuffle_rows_read
            )
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in scan_locations:
                    job_metrics.read_by_location[
                        scan_locations[accumulator["ID"]]
                    ] += int(accumulator["Update"])
    job_metrics.rows_shuffled = shuffle_rows_by_stage.total()
    job_metrics.largest_shuffle = max(shuffle_rows_by_stage.values(), default=0)


@contextmanager
def _capture_event_log(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture events for the enclosed block only, because logging all tests would take gigabytes."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events.extend(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )


def _scan_counters(node: dict) -> Iterator[tuple[int, str]]:
    if node["nodeName"].startswith("Scan parquet"):
        for metric in node["metrics"]:
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _scan_counters(child)
