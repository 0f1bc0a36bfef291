"""Helpers for reading job and task metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"

# Partition size and skew thresholds scaled down for test data. Automatic broadcast joins are disabled, and the
# recommended settings are overridden so that tests cannot rely on them.
SCALED_DOWN_CONF = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    EXCLUDED_RULES: "",
}


@contextmanager
def logged_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the Spark events logged inside the `with` block."""
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    events = []
    listener_bus.waitUntilEmpty()
    with event_log.open() as log_file:
        log_file.seek(event_log.stat().st_size)
        yield events
        listener_bus.waitUntilEmpty()
        events += [
            json.loads(line)
            for line in log_file
            if line.startswith('{"Event"') and line.endswith("\n")
        ]


def task_metrics(events: list[dict]) -> list[dict]:
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def max_shuffle_rows_read(events: list[dict]) -> int:
    """Return the maximum number of shuffle records read by a single task."""
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in task_metrics(events)
    )


def rows_written(events: list[dict]) -> int:
    return sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics(events)
    )


def bytes_shuffled(events: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in task_metrics(events)
    )


def bytes_written(events: list[dict]) -> int:
    return sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics(events))


def job_count(events: list[dict]) -> int:
    return sum(event["Event"] == "SparkListenerJobStart" for event in events)
