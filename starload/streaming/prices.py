"""Streaming change detection that emits an event when a product's price differs from its previous price."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.amounts import parse_price
from starload.operators.ordering import with_previous_value
from starload.operators.rows import latest_by_key
from starload.operators.running_table import IncrementalAggregateTable
from starload.schema import MONEY, TableSpec
from starload.sources.folder import FolderTable
from starload.sources.scratch import new_scratch_path
from starload.streaming.runner import (
    PENDING_BATCHES,
    batch_label,
    for_each_batch,
    replay_staged_sales,
)

_LINE = {"line_id": "bigint", "product_name": "string", "load_date": "date"}
LAST_PRICES = TableSpec.of("last_prices", **_LINE, price=MONEY)
PRICE_CHANGES = TableSpec.of("price_changes", **_LINE, old_price=MONEY, new_price=MONEY)


def price_changes(lines: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return the lines whose price differs from the product's previous price, which may come from ``last_prices``.

    No deduplication is needed: a duplicate sorts right after its original and has the same price.
    """
    previous_prices = last_prices.join(
        lines.select("product_name").distinct(), "product_name", "left_semi"
    )
    lagged_df = with_previous_value(
        lines.unionByName(previous_prices),
        "price",
        ["line_id"],
        ["product_name"],
        "old_price",
        row_count=lines.count(),
    )
    return lagged_df.where(F.col("price") != F.col("old_price")).withColumnRenamed(
        "price", "new_price"
    )


def price_changes_writer(sales: DataFrame, folder: str) -> DataStreamWriter:
    """Append price change events for sales that arrive in ``line_id`` order, ignoring unparseable prices.

    The latest prices are kept in a table because per-key streaming state would send all rows for a hot product
    to one task. That table is updated only after the events are written, so a failure in between loses no events.
    """
    events_table = FolderTable(sales.sparkSession, folder, PRICE_CHANGES).create()
    last_prices = IncrementalAggregateTable.of_latest(
        FolderTable(sales.sparkSession, folder, LAST_PRICES),
        ["product_name"],
        "line_id",
        PENDING_BATCHES,
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        events_table.append(
            price_changes(lines, last_prices.read()), batch_label(batch_id)
        )
        last_prices.fold_in(
            latest_by_key(lines, ["product_name"], ["line_id"]), batch_label(batch_id)
        )

    priced_df = sales.select(*_LINE, parse_price("price").alias("price")).dropna(
        subset=["product_name", "price"]
    )
    return for_each_batch(priced_df, process_batch, settle=True)


def stream_price_changes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged backlog in ``line_id`` order, and return its price changes."""
    folder = output or new_scratch_path(spark, "stream")
    replay_staged_sales(
        spark,
        location,
        folder,
        partial(price_changes_writer, folder=folder),
        LAST_PRICES.names,
    )
    return FolderTable(spark, folder, PRICE_CHANGES).read()
