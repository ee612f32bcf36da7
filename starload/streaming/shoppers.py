"""Streaming jobs that track each customer's current contact details and shopping sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.operators.rows import distinct_rows, latest_by_key
from starload.operators.running_table import IncrementalAggregateTable
from starload.schema import TableSpec
from starload.sources.folder import FolderTable
from starload.sources.scratch import new_scratch_path
from starload.streaming.runner import (
    PENDING_BATCHES,
    batch_label,
    for_each_batch,
    replay_staged_sales,
)

_DETAILS = ("phone_number", "address", "city", "state", "country", "zip_code")
_CUSTOMER_COLUMNS = ("email", "line_id", "purchase_date", *_DETAILS)

CURRENT_CUSTOMERS = TableSpec.of(
    "current_customers",
    email="string",
    line_id="bigint",
    purchase_date="date",
    **dict.fromkeys(_DETAILS, "string"),
    staged_rows="bigint",
)
SHOPPING_SESSIONS = TableSpec.of(
    "shopping_spells",
    email="string",
    first_date="date",
    last_date="date",
    staged_rows="bigint",
)

# Purchases at most this many days apart belong to the same session.
_MAX_GAP_DAYS = 7


def current_customers_table(
    spark: SparkSession, folder: str
) -> IncrementalAggregateTable:
    """Return the table of contact details per email. ``staged_rows`` only increases, so it serves as the version."""
    table = FolderTable(spark, folder, CURRENT_CUSTOMERS)
    return IncrementalAggregateTable.of_latest(
        table, ["email"], "staged_rows", PENDING_BATCHES
    )


def current_customers_writer(sales: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each email's details from its latest purchase, so that a late row never overwrites a newer one."""
    table = current_customers_table(sales.sparkSession, folder)
    customers_df = sales.where(F.isnotnull("email")).select(*_CUSTOMER_COLUMNS)
    latest_df = latest_by_key(
        customers_df, ["email"], ["purchase_date", "line_id"], count_as="staged_rows"
    )

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        table.fold_in(updates_df, batch_label(batch_id))

    return for_each_batch(latest_df, upsert, settle=True).outputMode("update")


def stream_current_customers(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged backlog, and return the current contact details and row count per email."""
    folder = output or new_scratch_path(spark, "stream")
    replay_staged_sales(
        spark,
        location,
        folder,
        partial(current_customers_writer, folder=folder),
        _CUSTOMER_COLUMNS,
    )
    return current_customers_table(spark, folder).read()


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge sessions for the same email that overlap or are at most a week apart.

    Window partitions stay small: they hold sessions rather than sales, and a batch adds at most one per day.
    """
    window = Window.partitionBy("email").orderBy("first_date")
    previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_gap", F.datediff("first_date", previous_end) > _MAX_GAP_DAYS
        )
        .withColumn("spell_no", F.count(F.when(F.col("after_gap"), 1)).over(window))
        .groupBy("email", "spell_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("staged_rows").alias("staged_rows"),
        )
        .drop("spell_no")
    )


def shopping_sessions_table(
    spark: SparkSession, folder: str
) -> IncrementalAggregateTable:
    """Return the table of shopping sessions per email."""
    return IncrementalAggregateTable(
        FolderTable(spark, folder, SHOPPING_SESSIONS), join_spells, PENDING_BATCHES
    )


def shopping_spells_writer(sales: DataFrame, folder: str) -> DataStreamWriter:
    """Sessionize incoming sales by email, starting a new session after more than a week of inactivity.

    Late rows are never dropped and may merge two existing sessions. A session window could only support that by
    re-emitting all sessions on every batch, so each batch writes just its own sessions, to be merged with the rest.
    """
    table = shopping_sessions_table(sales.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = distinct_rows(
            batch_df, ["email", "first_date"], count_as="staged_rows"
        )
        table.fold_in(
            join_spells(daily_counts.withColumn("last_date", F.col("first_date"))),
            batch_label(batch_id),
        )

    return for_each_batch(
        sales.select("email", F.col("purchase_date").alias("first_date")).dropna(),
        process_batch,
    )


def stream_shopping_spells(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged backlog, and return the shopping sessions per email, including open sessions."""
    folder = output or new_scratch_path(spark, "stream")
    make_writer = partial(shopping_spells_writer, folder=folder)
    replay_staged_sales(
        spark, location, folder, make_writer, ["email", "purchase_date"]
    )
    return shopping_sessions_table(spark, folder).read()
