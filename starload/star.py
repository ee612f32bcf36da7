"""Star schema views shared by reports, data mining and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import money_sum_or_zero
from starload.operators.joins import lookup_all
from starload.schema import DIMENSIONS, SALES_FACT
from starload.sources.locations import read_table

# A basket is what one customer bought in one store on one day.
BASKET_KEY = ("customer_id", "time_id", "store_id")


def read_enriched_facts(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Return one row per fact with the requested dimension columns, which are null for unmatched foreign keys."""
    unknown_columns = set(columns).difference(
        *(spec.value_names for spec in DIMENSIONS)
    )
    if unknown_columns:
        raise ValueError(f"No dimension has the columns {sorted(unknown_columns)}")
    dimensions = {
        spec.id_column: read_table(spark, location, spec).select(
            spec.id_column, *selected_columns
        )
        for spec in DIMENSIONS
        if (selected_columns := [name for name in spec.value_names if name in columns])
    }
    return lookup_all(read_table(spark, location, SALES_FACT), dimensions)


def read_dated_facts(spark: SparkSession, location: str, *columns: str) -> DataFrame:
    """Return the facts that have a date, enriched with ``full_date`` and the requested dimension columns."""
    return read_enriched_facts(spark, location, "full_date", *columns).where(
        F.isnotnull("full_date")
    )


def daily_customer_spend(spark: SparkSession, location: str) -> DataFrame:
    """Return ``spend`` per customer and ``full_date``. Skew is bounded, as a customer has at most one row per day."""
    facts = read_dated_facts(spark, location).where(F.isnotnull("customer_id"))
    return facts.groupBy("customer_id", "full_date").agg(
        money_sum_or_zero("total_sales").alias("spend")
    )


def customer_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return ``last_purchase``, the number of ``purchase_days`` and ``spend`` for each customer with purchases."""
    return (
        daily_customer_spend(spark, location)
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_purchase"),
            F.count("*").alias("purchase_days"),
            money_sum_or_zero("spend").alias("spend"),
        )
    )


def basket_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return each fact's basket key and product id (as ``item``), dropping rows where any of these is null."""
    return (
        read_table(spark, location, SALES_FACT)
        .select(*BASKET_KEY, F.col("product_id").alias("item"))
        .dropna()
    )
