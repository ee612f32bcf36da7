"""Helpers for reading execution metrics and query plans from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

IGNORED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


class EventLog:
    """Reader for the events a Spark session has logged since this object was created."""

    def __init__(self, spark: SparkSession) -> None:
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._path = next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))
        self._bus.waitUntilEmpty()
        self._start = self._path.stat().st_size

    def job_count(self) -> int:
        """Return the number of Spark jobs started."""
        return sum(1 for _ in self._events("JobStart"))

    def most_rows_moved(self) -> int:
        """Return the maximum number of rows any stage wrote to a shuffle or to files."""
        metrics = (
            metric
            for stage in self._events("StageCompleted")
            for metric in stage["Stage Info"]["Accumulables"]
        )
        return max(
            metric["Value"]
            for metric in metrics
            if metric.get("Name", "").endswith("recordsWritten")
        )

    def most_rows_per_task(self) -> float:
        """Return the highest average number of shuffle rows read per task in any stage."""
        return max(
            _sum_stage_metric(stage, "shuffle.read.recordsRead")
            / stage["Number of Tasks"]
            for stage in self._stages()
        )

    def bytes_shuffled(self) -> int:
        """Return the total shuffle bytes written across all stages."""
        return sum(
            _sum_stage_metric(stage, "shuffle.write.bytesWritten")
            for stage in self._stages()
        )

    def rows_written(self) -> int:
        """Return the total number of rows written to files across all stages."""
        return sum(
            _sum_stage_metric(stage, "output.recordsWritten")
            for stage in self._stages()
        )

    def rows_broadcast(self) -> int:
        """Return the total number of rows read to build broadcasts."""
        stages = (
            stage
            for stage in self._stages()
            if "BroadcastExchange" in str(stage["RDD Info"])
        )
        return sum(_sum_stage_metric(stage, "recordsRead") for stage in stages)

    def unscalable_steps(self) -> list[str]:
        """Return the cross joins, row-at-a-time Python UDFs and unpartitioned windows found in any plan."""
        return [
            node
            for event in self._events("SQLExecutionStart")
            for node in _find_unscalable_nodes(event["sparkPlanInfo"])
        ]

    def _stages(self) -> Iterator[dict]:
        return (event["Stage Info"] for event in self._events("StageCompleted"))

    def _events(self, event_type: str) -> Iterator[dict]:
        self._bus.waitUntilEmpty()
        with self._path.open("rb") as log:
            log.seek(self._start)
            yield from (
                json.loads(line)
                for line in log
                if f'SparkListener{event_type}"'.encode() in line[:100]
            )


def _sum_stage_metric(stage: dict, name: str) -> int:
    return sum(
        metric["Value"]
        for metric in stage["Accumulables"]
        if metric.get("Name", "").endswith(name)
    )


def _find_unscalable_nodes(node: dict, parent: str = "") -> Iterator[str]:
    is_single_partition_sort = parent == "Sort" and node["simpleString"].startswith(
        "Exchange SinglePartition"
    )
    if is_single_partition_sort or node["nodeName"] in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        yield node["simpleString"]
    for child in node["children"]:
        yield from _find_unscalable_nodes(child, node["nodeName"])
