"""Collect Spark task metrics from an event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    rows_received: int
    rows_shuffled: int
    bytes_shuffled: int
    rows_written: int
    memory: int


@contextmanager
def recorded_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    tasks += [
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    ]


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
    )
