"""Streaming sales ingestion: stage incoming files, deduplicate resent sales and load the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.text import fingerprint
from starload.plans.facts import with_natural_keys
from starload.plans.load import load_staged
from starload.plans.warehouse import Warehouse
from starload.schema import (
    CSV_LINES,
    LOAD_DATE,
    MEASURES,
    SALE_KEY,
    SALES_FACT,
    STAGING,
)
from starload.sources import filesystem
from starload.sources.csv_files import (
    restore_csv_files,
    restored_names,
    stream_sales_csv,
)
from starload.sources.locations import read_table
from starload.sources.scratch import materialize, new_scratch_path
from starload.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    for_each_batch_in_place,
    replay_staged_sales,
    run_available_now,
    split_into_batches,
)

# The load ignores the totals reported by the source.
_LOADED_COLUMNS = (
    LOAD_DATE.name,
    *(name for name in STAGING.names if name not in MEASURES),
)


def parquet_writer(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet directory. The file sink's metadata log provides exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def stage_arrived_files(
    spark: SparkSession, landing: str, folder: str, names: DataFrame | None = None
) -> DataFrame:
    """Stage the CSV files added to ``landing`` since the last call, and return the staging table.

    The table includes each record's ``file_name`` and is stored in ``folder`` next to its checkpoint.
    See ``stream_sales_csv`` for ``names``.
    """
    records = stream_sales_csv(spark, landing, names)
    path = f"{folder}/{STAGING.name}.parquet"
    run_available_now(parquet_writer(records, path), f"{folder}/checkpoint")
    return spark.read.schema(records.schema).parquet(path)


def stream_csv_to_staging(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the archived CSV files in batches, staging each file exactly once across restarts."""
    folder = output or new_scratch_path(spark, "stream")
    lines = read_table(spark, location, CSV_LINES)
    names = materialize(restored_names(lines))
    for batch_index, batch_df in enumerate(
        split_into_batches(lines, F.hash("file_name"))
    ):
        batch_path = f"{folder}/landing/wave-{batch_index}"
        if not filesystem.exists(spark, f"{batch_path}/_SUCCESS"):
            restore_csv_files(batch_df, batch_path)
        staged_df = stage_arrived_files(spark, f"{folder}/landing", folder, names)
    return staged_df


def distinct_sales_writer(sales: DataFrame, path: str) -> DataStreamWriter:
    """Deduplicate sales on all 30 source columns and append them to ``path``.

    Duplicates can arrive arbitrarily late, so the state never expires. It stores only each sale's fingerprint.
    """
    return parquet_writer(
        deduplicate_stream(sales.select(*STAGING.names), *fingerprint(*STAGING.names)),
        path,
    )


def stream_drop_resent_sales(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged backlog, and return its sales without the duplicates from retries and resends."""
    folder = output or new_scratch_path(spark, "stream")
    path = f"{folder}/distinct_sales.parquet"
    replay_staged_sales(
        spark,
        location,
        folder,
        partial(distinct_sales_writer, path=path),
        STAGING.names,
    )
    return spark.read.schema(STAGING.ddl).parquet(path)


def warehouse_writer(
    deliveries: DataFrame, warehouse: Warehouse, in_place: bool = False
) -> DataStreamWriter:
    """Load deliveries into the warehouse. Each micro-batch must hold complete deliveries, in ``load_date`` order.

    Requires a warehouse with ``dated=True``. The result is then independent of how deliveries are batched,
    and a batch retried after a restart inserts only the missing rows.

    Args:
        in_place: Skip materializing each batch. Only valid for a stream of whole, unmodified Parquet files.
    """
    if not warehouse.dated:
        raise ValueError("A stream of deliveries needs a dated warehouse")
    sales = deliveries.select(*_LOADED_COLUMNS)
    make_writer = (
        for_each_batch_in_place if in_place else partial(for_each_batch, settle=True)
    )
    return make_writer(sales, lambda batch_df, _: load_staged(batch_df, warehouse))


def stream_warehouse_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged deliveries into a copy of the warehouse, and return the new facts with natural keys."""
    warehouse = Warehouse.copy_of(spark, location, output, dated=True)
    make_writer = partial(warehouse_writer, warehouse=warehouse, in_place=True)
    replay_staged_sales(
        spark,
        location,
        warehouse.location,
        make_writer,
        _LOADED_COLUMNS,
        LOAD_DATE.name,
    )
    new_facts = warehouse.table(SALES_FACT).read().where(F.isnotnull("load_date"))
    enriched_facts = with_natural_keys(new_facts, warehouse.dimensions())
    return enriched_facts.select("load_date", *SALE_KEY, "quantity_sold", *MEASURES)
