"""Jobs that write tables derived from the star schema to ``output``, which defaults to a new shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import month_start
from starload.functions.measures import money_sum, zero_if_null
from starload.functions.text import content_digest
from starload.operators.joins import lookup
from starload.operators.rows import distinct_rows
from starload.operators.running_table import IncrementalAggregateTable
from starload.schema import (
    CUSTOMER_DIM,
    DATE_DIM,
    DIMENSIONS,
    MEASURES,
    MONEY_SUM,
    PENDING_FACTS,
    SALES_FACT,
    WIDE_MONEY_SUM,
    TableSpec,
)
from starload.session import map_concurrently
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import new_scratch_path
from starload.star import read_enriched_facts

MONTHLY_SUMMARY = TableSpec.of(
    "monthly_store_summary",
    sale_month="date",
    store_id="bigint",
    fact_count="bigint",
    new_facts="bigint",
    units="bigint",
    total_sales=WIDE_MONEY_SUM,
)


def export_wide_sales(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Denormalize the star schema into the ``wide_sales`` snapshot, one typed row per fact, for reporting tools."""
    attributes = [name for dimension in DIMENSIONS for name in dimension.value_names]
    wide_sales = read_enriched_facts(spark, location, *attributes).select(
        "sales_id", *attributes, "quantity_sold", *MEASURES
    )
    return write_snapshot(
        wide_sales, output or new_scratch_path(spark, "export"), "wide_sales"
    )


def _build_monthly_writer(facts: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by ``sale_month``. Small months get one file; large ones are split across tasks."""
    return facts.hint("rebalance", "sale_month").write.partitionBy("sale_month")


def overwrite_month_partitions(facts: DataFrame, path: str) -> None:
    """Overwrite the month partitions present in ``facts``, leaving all other partitions untouched."""
    _build_monthly_writer(facts).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def partition_sales_fact(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the facts partitioned by sale month, refresh only the latest partition, and summarize each month.

    Facts without a date go to the null partition. The table ``sales_fact_by_month`` must not exist yet.
    """
    path = f"{output or new_scratch_path(spark, 'partitioned')}/sales_fact_by_month"
    sale_month = month_start("full_date").alias("sale_month")
    facts = read_enriched_facts(spark, location, "full_date").select(
        *SALES_FACT.names, sale_month
    )
    _build_monthly_writer(facts).parquet(path)

    reader = spark.read.schema(facts.schema)
    latest_month = reader.parquet(path).agg(F.max("sale_month")).first()[0]
    overwrite_month_partitions(facts.where(F.col("sale_month") == latest_month), path)
    return (
        reader.parquet(path)
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("fact_count"),
            F.min("sales_id").alias("min_sales_id"),
            F.max("sales_id").alias("max_sales_id"),
            F.sum("quantity_sold").alias("units"),
            money_sum("total_sales").alias("total_sales"),
        )
    )


def refresh_monthly_summary(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    batch_name: str = "pending",
) -> DataFrame:
    """Incrementally merge the pending facts into a summary by month and store, without rescanning the stored facts.

    The first run also aggregates the stored facts. A batch is skipped if the same rows were already merged under
    the same ``batch_name``, so distinct names are only needed when identical batches should each be counted.
    """
    months = read_table(spark, location, DATE_DIM).select(
        "time_id", month_start("full_date").alias("sale_month")
    )
    keys = ["sale_month", "store_id"]

    def summarize(spec: TableSpec) -> DataFrame:
        return (
            lookup(read_table(spark, location, spec), months, ["time_id"])
            .groupBy(*keys)
            .agg(
                F.count("*").alias("fact_count"),
                F.count_if(F.lit(spec == PENDING_FACTS)).alias("new_facts"),
                F.sum("quantity_sold").alias("units"),
                money_sum("total_sales", WIDE_MONEY_SUM).alias("total_sales"),
            )
        )

    summary = IncrementalAggregateTable.of_sums(
        FolderTable(
            spark, output or new_scratch_path(spark, "summary"), MONTHLY_SUMMARY
        ),
        keys,
    )
    if not summary.table.has_write("stored-facts"):
        summary.fold_in(summarize(SALES_FACT), "stored-facts")
    digest = (
        read_table(spark, location, PENDING_FACTS)
        .agg(content_digest(*PENDING_FACTS.names))
        .first()[0]
    )
    summary.fold_in(summarize(PENDING_FACTS), f"batch-{batch_name}-{digest}")
    return summary.read()


def sample_warehouse_by_customer(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a referentially consistent sample of customers, all their facts and the referenced dimension rows.

    Sampling uses a hash of the customer id, so it is deterministic and independent of partitioning.
    Returns the sampled customers with their fact count and total sales.
    """
    folder = output or new_scratch_path(spark, "sample")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64("customer_id", F.lit(seed)), 11) / 2**53
    )  # Uniform in [0, 1).
    sampled_customers = read_table(spark, location, CUSTOMER_DIM).where(
        normalized_hash < fraction
    )
    customers = write_snapshot(sampled_customers, folder, CUSTOMER_DIM.name)
    all_facts = read_table(spark, location, SALES_FACT)
    sampled_facts = lookup(
        all_facts, customers.select("customer_id"), ["customer_id"], "left_semi"
    )
    facts = write_snapshot(sampled_facts, folder, SALES_FACT.name)

    def write_referenced_rows(dimension: TableSpec) -> None:
        referenced_ids = distinct_rows(facts, [dimension.id_column])
        rows = read_table(spark, location, dimension).join(
            referenced_ids, dimension.id_column, "left_semi"
        )
        write_snapshot(rows, folder, dimension.name)

    map_concurrently(
        spark,
        write_referenced_rows,
        (spec for spec in DIMENSIONS if spec != CUSTOMER_DIM),
    )
    totals = facts.groupBy("customer_id").agg(
        F.count("*").alias("facts"), F.sum("total_sales").alias("sales")
    )
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "email",
        zero_if_null("facts").alias("fact_count"),
        zero_if_null("sales").cast(MONEY_SUM).alias("total_sales"),
    )
