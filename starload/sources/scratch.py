"""Working folders under ``spark.checkpoint.dir``, the storage that outlives any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.sources import filesystem

_scope_folders: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/starload-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage, freezes nondeterministic values, and gives the planner accurate size statistics.
    The files are deleted by ``delete_materialized``, when the enclosing ``scratch_scope`` exits, or otherwise
    when the application exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder)
    tracked_folders = _scope_folders.get()
    if tracked_folders is None:
        fs, path = filesystem.resolve_path(spark, folder)
        fs.deleteOnExit(path)
    else:
        tracked_folders.append(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _delete_folder(df.sparkSession, _materialized_folders.pop(df))


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = filesystem.resolve_path(spark, folder)
    fs.delete(path, True)


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_and_measure(rows, count=F.count("*"))
    return materialized_df, metrics["count"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete files materialized inside the block on exit, so they don't accumulate in a long-running job."""
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            _delete_folder(spark, folder)
