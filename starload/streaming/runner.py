"""Helpers for running streaming queries over all available input and replaying stored data as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import pairwise
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.operators.skew import estimated_bytes
from starload.schema import STAGED_SALES
from starload.session import micro_batch_bytes
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from starload.sources.scratch import materialize, scratch_scope

# Number of pending batches a large result table accumulates before it is compacted.
PENDING_BATCHES = 16


def for_each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], settle: bool = False
) -> DataStreamWriter:
    """Return a writer that calls ``handle`` with each micro-batch and its id, then deletes the scratch files.

    After a restart the last batch may be retried with the same id, so ``handle`` must be idempotent.

    Args:
        settle: Materialize the batch first, so the streaming state is updated exactly once even if
            ``handle`` reads the batch several times or not at all.
    """

    def handle_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handle(materialize(batch_df) if settle else batch_df, batch_id)

    return stream.writeStream.foreachBatch(handle_in_scope)


def for_each_batch_in_place(
    files: DataFrame, handle: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a ``for_each_batch`` writer for a Parquet file stream whose rows are not filtered or modified.

    ``handle`` receives a DataFrame that reads the micro-batch's source files directly, so it can scan the batch
    several times, with column pruning, without materializing a copy.
    """

    def handle_files(batch_df: DataFrame, batch_id: int) -> None:
        paths = sorted(
            unquote(uri) for (uri,) in batch_df.distinct().collect()
        )  # One row per file.
        handle(
            batch_df.sparkSession.read.schema(files.schema).parquet(*paths), batch_id
        )

    return for_each_batch(files.select("_metadata.file_path"), handle_files)


def batch_label(batch_id: int) -> str:
    """Return the idempotency key for writing a micro-batch to a table."""
    return f"batch-{batch_id}"


def deduplicate_stream(stream: DataFrame, *keys: Column) -> DataFrame:
    """Keep one row per key, no matter how late duplicates arrive.

    The state holds one entry per key. To avoid skew from heavily duplicated keys, each task first deduplicates
    within its own Arrow batches. This step is stateless and sends only the key columns to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        names = [str(i) for i in range(len(columns))]
        row_indices = pa.array(range(len(columns[0])), pa.int64())
        first_rows = (
            pa.table([*columns, row_indices], [*names, "place"])
            .group_by(names)
            .aggregate([("place", "min")])
        )
        return pc.is_in(row_indices, first_rows["place_min"])

    key_columns = {f"_key_{i}": key for i, key in enumerate(keys)}
    prefiltered_df = stream.withColumns(key_columns).where(
        is_first_in_batch.asNondeterministic()(*key_columns)
    )
    return prefiltered_df.dropDuplicates(list(key_columns)).select(*stream.columns)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input that has arrived since the last checkpointed run, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def split_into_batches(df: DataFrame, sort_key: Column) -> list[DataFrame]:
    """Split ``df`` into ascending ``sort_key`` ranges: two, or enough for each to fit in about one micro-batch."""
    num_batches = max(
        math.ceil(estimated_bytes(df) / micro_batch_bytes(df.sparkSession)), 2
    )
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = df.agg(F.percentile_approx(sort_key, quantiles, 50 * num_batches)).first()[
        0
    ] or [None]
    inner_ranges = [
        (sort_key > start) & (sort_key <= end) for start, end in pairwise(bounds)
    ]
    return [
        df.where(condition)
        for condition in (sort_key <= bounds[0], *inner_ranges, sort_key > bounds[-1])
    ]


def replay_staged_sales(
    spark: SparkSession,
    location: str,
    folder: str,
    make_writer: Callable[[DataFrame], DataStreamWriter],
    columns: Sequence[str] = tuple(STAGED_SALES.names),
    arrival_order: str = "line_id",
) -> None:
    """Stream the staged backlog's ``columns`` through a writer, restarting the query between batches.

    Rows are written to ``folder`` in batches ordered by ``arrival_order``. The checkpoint is stored there too,
    so a second call resumes where the first one stopped.
    """
    staged_df = read_table(spark, location, STAGED_SALES)
    spec = replace(
        STAGED_SALES,
        name="landing",
        columns=tuple(c for c in STAGED_SALES.columns if c.name in columns),
    )
    landing = FolderTable(spark, folder, spec).create()
    stream = (
        spark.readStream.schema(spec.ddl)
        .option("recursiveFileLookup", "true")
        .parquet(landing.path)
    )
    for batch_index, batch_df in enumerate(
        split_into_batches(staged_df, F.col(arrival_order))
    ):
        landing.append(batch_df, f"wave-{batch_index}")
        run_available_now(make_writer(stream), f"{folder}/checkpoint")
