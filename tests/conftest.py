"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starload.session import build_session
from tests.events import IGNORED_EVENTS, EventLog
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "4g",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(IGNORED_EVENTS),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def events(spark) -> EventLog:
    """Return a reader for the Spark events logged from this point on."""
    return EventLog(spark)


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the path to the smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the path to a generated dataset large enough to contain every kind of data quality issue."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to a generated dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small edge-case dataset with many nulls, duplicates, ties and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Plan as for tables that are too large to broadcast or to fit in one partition."""
    monkeypatch.setattr("starload.session._MOST_TASK_ROWS", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def losing_executors(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output at increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        interval = 0.2
        while not stop_event.wait(interval):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval *= 1.05

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(params=["typical", "awkward"])
def location(request, events) -> Iterator[str]:
    """Run the test on the typical dataset with default plans, then on the edge-case dataset with large-table plans.

    On teardown, check every executed plan for unscalable operators, including writes and intermediate steps.
    """
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    yield request.getfixturevalue(request.param)
    assert events.unscalable_steps() == []
