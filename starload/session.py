"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Rows per task: the minimum justifies the task overhead, and the maximum produces a well-sized output file.
_FEWEST_TASK_ROWS = 25_000
_MOST_TASK_ROWS = 5_000_000
# Aggregating this many narrow groups takes about 100 MB of memory.
_MOST_TASK_GROUPS = 1_000_000

# These settings do not affect results, so jobs can also run in a caller-provided session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("starload").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for ``row_count`` narrow rows that uses all cores without creating tiny tasks."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _FEWEST_TASK_ROWS
    )
    return max(
        min(math.ceil(row_count / _MOST_TASK_ROWS), shuffle_partitions(spark)),
        parallelism,
        1,
    )


@contextmanager
def tasks_sized_for_groups(spark: SparkSession, group_count: int) -> Iterator[None]:
    """Temporarily size shuffle partitions for aggregations of at most ``group_count`` groups.

    AQE partition coalescing is disabled because it is based on compressed size. Keys such as sequential ids compress
    so well that a single task would end up with many millions of groups.
    """
    num_partitions = max(
        math.ceil(group_count / _MOST_TASK_GROUPS), partitions_for(spark, group_count)
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def fits_one_task(row_count: int) -> bool:
    """Return whether sorting ``row_count`` narrow rows in a single task is faster than distributing them."""
    return row_count <= _MOST_TASK_ROWS // 20


def micro_batch_bytes(spark: SparkSession) -> int:
    """How much input a stream takes on at a time: ``spark.starload.stream.batchBytes``, or 1 GiB for each core."""
    return int(
        spark.conf.get(
            "spark.starload.stream.batchBytes",
            str(spark.sparkContext.defaultParallelism << 30),
        )
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few actions concurrently, so their Spark jobs share the cluster, and return their results.

    Waits for every action before returning or raising, so a failure never leaves a write running in the background.
    The threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(
        max(len(actions), 1), thread_name_prefix="starload"
    ) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each of a few items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
