"""Helpers for capturing and inspecting the Spark event log of a block of code."""

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded(spark: SparkSession, tmp_dir: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events when the block exits."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    log_dir = Path(tempfile.mkdtemp(dir=tmp_dir))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "recorded",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (log_dir / "recorded").read_text().splitlines()))


def get_task_metrics(events: list[dict]) -> list[dict]:
    """Return the metrics of each finished task."""
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_initial_plans(events: list[dict]) -> list[list[str]]:
    """Return the initial physical plan of each SQL execution, with one line per node."""

    def flatten_plan(node: dict) -> list[str]:
        return [
            node["simpleString"],
            *chain.from_iterable(map(flatten_plan, node["children"])),
        ]

    start_events = (
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    )
    return [flatten_plan(event["sparkPlanInfo"]) for event in start_events]


def assert_trips_written_unsorted(events: list[dict]) -> None:
    """Assert that trips were written without a sort on the file month partition columns."""
    write_plans = [
        plan
        for plan in get_initial_plans(events)
        if any(
            re.match(r"Execute InsertInto.*/(raw|staging)/\w*trips/", line)
            for line in plan
        )
    ]
    assert write_plans
    assert not [
        line
        for plan in write_plans
        for line in plan
        if line.startswith("Sort [file_year")
    ]
