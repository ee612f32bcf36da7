"""Streaming jobs that maintain sales totals by merging each micro-batch's sums into an aggregate table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.amounts import parse_quantity
from starload.functions.measures import money_sum_or_zero, zero_if_null
from starload.operators.joins import lookup
from starload.operators.running_table import IncrementalAggregateTable
from starload.schema import (
    PRODUCT_DIM,
    STAGED_SALES,
    WIDE_MONEY_SUM,
    ColumnSpec,
    TableSpec,
)
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from starload.sources.scratch import new_scratch_path
from starload.streaming.runner import (
    PENDING_BATCHES,
    batch_label,
    deduplicate_stream,
    for_each_batch,
    replay_staged_sales,
)

CATEGORY_REVENUE = TableSpec.of(
    "category_revenue",
    category="string",
    purchase_date="date",
    staged_rows="bigint",
    unpriced_rows="bigint",
    revenue=WIDE_MONEY_SUM,
)
WEEKLY_STORE_SALES = TableSpec.of(
    "weekly_store_sales",
    store_name="string",
    week_start="date",
    on_time_lines="bigint",
    late_lines="bigint",
    units="bigint",
)
QUARANTINED_SALES = TableSpec(
    "set_aside_sales", (*STAGED_SALES.columns, ColumnSpec("timing"))
)

# A row is late if it is loaded at least this many days after the Monday of its purchase week.
_LATE_CUTOFF_DAYS = 14


def category_revenue_table(
    spark: SparkSession, folder: str
) -> IncrementalAggregateTable:
    """Return the table of revenue per category and day."""
    return IncrementalAggregateTable.of_sums(
        FolderTable(spark, folder, CATEGORY_REVENUE), ["category", "purchase_date"]
    )


def category_revenue_writer(
    sales: DataFrame, products: DataFrame, folder: str
) -> DataStreamWriter:
    """Aggregate revenue by category and day using product dimension prices. Late rows are always included."""
    table = category_revenue_table(sales.sparkSession, folder)
    prices = products.select("product_name", "category", "price")
    revenue = F.col("price") * F.col("quantity")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = (
            lookup(batch_df, prices, ["product_name"])
            .groupBy("category", "purchase_date")
            .agg(
                F.count("*").alias("staged_rows"),
                F.count_if(revenue.isNull()).alias("unpriced_rows"),
                money_sum_or_zero(revenue, WIDE_MONEY_SUM).alias("revenue"),
            )
        )
        table.fold_in(totals, batch_label(batch_id))

    quantities = sales.select(
        "product_name",
        "purchase_date",
        parse_quantity("quantity_sold").alias("quantity"),
    )
    return for_each_batch(quantities, process_batch)


def stream_category_revenue(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged backlog, and return the revenue per category and day. Rows are not deduplicated."""
    folder = output or new_scratch_path(spark, "stream")
    make_writer = partial(
        category_revenue_writer,
        products=read_table(spark, location, PRODUCT_DIM),
        folder=folder,
    )
    replay_staged_sales(
        spark,
        location,
        folder,
        make_writer,
        ["product_name", "purchase_date", "quantity_sold"],
    )
    return category_revenue_table(spark, folder).read()


def weekly_store_sales_table(
    spark: SparkSession, folder: str
) -> IncrementalAggregateTable:
    """Return the table of line counts and units per store and week."""
    table = FolderTable(spark, folder, WEEKLY_STORE_SALES)
    return IncrementalAggregateTable.of_sums(
        table, ["store_name", "week_start"], PENDING_BATCHES
    )


def weekly_store_sales_writer(sales: DataFrame, folder: str) -> DataStreamWriter:
    """Count deduplicated lines per store and week, summing units for on-time lines only.

    Lateness is based on each row's own dates rather than a watermark, so arrival order does not matter.
    Rows whose ``timing`` is ``late``, ``undated`` or ``future`` are quarantined in the ``set_aside_sales`` table.
    """
    table = weekly_store_sales_table(sales.sparkSession, folder)
    quarantine_table = FolderTable(
        sales.sparkSession, folder, QUARANTINED_SALES
    ).create()
    week_start = F.trunc("purchase_date", "week")
    timing = (
        F.when(F.isnull("purchase_date"), "undated")
        .when(F.col("purchase_date") > F.col("load_date"), "future")
        .when(F.datediff("load_date", week_start) >= _LATE_CUTOFF_DAYS, "late")
        .otherwise("on_time")
    )
    is_on_time = F.col("timing") == "on_time"
    is_late = F.col("timing") == "late"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            batch_df.where(~is_on_time).select("row.*", "timing"), batch_label(batch_id)
        )
        totals = (
            batch_df.where(is_on_time | is_late)
            .groupBy("store_name", week_start.alias("week_start"))
            .agg(
                F.count_if(is_on_time).alias("on_time_lines"),
                F.count_if(is_late).alias("late_lines"),
                zero_if_null(
                    F.sum(F.when(is_on_time, parse_quantity("quantity_sold")))
                ).alias("units"),
            )
        )
        table.fold_in(totals, batch_label(batch_id))

    # To keep the shuffle small, only quarantined rows carry all their columns.
    quarantined_row = F.when(~is_on_time, F.struct(*STAGED_SALES.names)).alias("row")
    classified_df = sales.withColumn("timing", timing)
    lines = classified_df.select(
        "line_id",
        "store_name",
        "purchase_date",
        "quantity_sold",
        "timing",
        quarantined_row,
    )
    return for_each_batch(
        deduplicate_stream(lines, F.col("line_id")), process_batch, settle=True
    )


def stream_weekly_store_sales(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the staged backlog, and return the on-time and late line counts and the units per store and week."""
    folder = output or new_scratch_path(spark, "stream")
    replay_staged_sales(
        spark, location, folder, partial(weekly_store_sales_writer, folder=folder)
    )
    return weekly_store_sales_table(spark, folder).read()
