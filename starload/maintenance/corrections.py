"""Jobs that correct stored rows. They work on a copy at ``output``, which defaults to a new shared scratch folder."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import money_sum
from starload.functions.text import loose_key
from starload.operators.insert import record_rejects
from starload.operators.integrity import REASON, with_reject_reasons
from starload.operators.joins import lookup
from starload.operators.rows import latest_by_key, project_columns, union_all
from starload.operators.upsert import merge_by_natural_key, replace_by_key
from starload.plans.dimensions import SOURCE_COLUMNS, dimension_expressions
from starload.plans.warehouse import Warehouse, read_dimensions
from starload.schema import (
    CUSTOMER_DIM,
    FACT_KEY,
    PENDING_FACTS,
    PRODUCT_DIM,
    SALES_FACT,
    STAGED_SALES,
    TEXT_DIMENSIONS,
    ColumnSpec,
    TableSpec,
)
from starload.session import map_concurrently
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import materialize, new_scratch_path

# Only string columns can cause a product to be rejected, so prices are parsed just for the rows being merged.
_PRODUCT_STRING_SPEC = replace(
    PRODUCT_DIM,
    columns=tuple(c for c in PRODUCT_DIM.columns if c.data_type == "string"),
)


def upsert_product_dim(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid staged row for each product, preserving existing ids.

    A missing or unparseable value never overwrites a stored one. Returns the dimension with each row's ``action``.
    """
    warehouse = Warehouse.changeable_copy_of(spark, location, output, [PRODUCT_DIM])
    source_columns = SOURCE_COLUMNS[PRODUCT_DIM]
    staged = read_table(spark, location, STAGED_SALES).select(
        "line_id", "load_date", *source_columns
    )
    validated = with_reject_reasons(staged, _PRODUCT_STRING_SPEC)
    record_rejects(validated.where(F.isnotnull(REASON)), warehouse.rejects(PRODUCT_DIM))
    versions = (
        validated.where(F.isnull(REASON))
        .groupBy(*source_columns)
        .agg(F.max("line_id").alias("line_id"))
    )
    latest = project_columns(
        latest_by_key(versions, ["product_name"], ["line_id"]),
        dimension_expressions(PRODUCT_DIM),
    )
    return merge_by_natural_key(latest, warehouse.table(PRODUCT_DIM))


def fill_missing_attributes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Backfill null dimension attributes with their latest valid staged values.

    Never overwrites a non-null value or inserts a row. Returns one row per backfilled value.
    """
    warehouse = Warehouse.changeable_copy_of(spark, location, output, TEXT_DIMENSIONS)
    staged = read_table(spark, location, STAGED_SALES)

    def backfill_dimension(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        key = spec.natural_key
        incomplete = table.read().where(
            " OR ".join(f"{name} IS NULL" for name in spec.attributes)
        )
        fill_exprs = (
            F.when(F.isnull(f"stored.{name}"), F.col(f"staged.{name}")).alias(name)
            for name in spec.attributes
        )
        joined = incomplete.alias("stored").join(
            _get_latest_valid_values(staged, spec).alias("staged"), key
        )
        updates = materialize(joined.select(key, *fill_exprs))
        merge_by_natural_key(updates, table)
        value_columns = [
            F.col(name).cast("string").alias(name) for name in spec.attributes
        ]
        id_columns = [
            F.lit(spec.name).alias("table_name"),
            F.col(key).alias("natural_key"),
        ]
        return updates.unpivot(
            id_columns, value_columns, "column_name", "filled_value"
        ).where(F.isnotnull("filled_value"))

    return union_all(map_concurrently(spark, backfill_dimension, TEXT_DIMENSIONS))


def _get_latest_valid_values(staged: DataFrame, dimension: TableSpec) -> DataFrame:
    """For each staged key, return the latest non-null value of each attribute that fits its column."""
    expressions = dimension_expressions(dimension)

    def build_latest_valid_expr(column: ColumnSpec) -> Column:
        value = expressions[column.name]
        is_valid = (
            F.isnotnull(value)
            if column.max_length is None
            else F.length(value) <= column.max_length
        )
        # Cleaning converts a null flag to false, so check the raw staged value for null.
        has_source_value = (
            F.isnotnull(column.name) if column.name in staged.columns else F.lit(True)
        )
        return F.max_by(
            value, F.when(has_source_value & is_valid, F.col("line_id"))
        ).alias(column.name)

    versions = staged.groupBy(*SOURCE_COLUMNS[dimension]).agg(
        F.max("line_id").alias("line_id")
    )
    attributes = (
        column for column in dimension.columns if column.name in dimension.attributes
    )
    return versions.groupBy(dimension.natural_key).agg(
        *map(build_latest_valid_expr, attributes)
    )


def upsert_facts_by_key(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending facts, replacing all stored facts with the same six dimension keys.

    Returns the fact table with each row's ``origin``.
    """
    warehouse = Warehouse.changeable_copy_of(spark, location, output, [SALES_FACT])
    return replace_by_key(
        read_table(spark, location, PENDING_FACTS),
        warehouse.table(SALES_FACT),
        FACT_KEY,
        warehouse.rejects(SALES_FACT),
        parents=read_dimensions(spark, location),
    )


def merge_duplicate_customers(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deduplicate customers by email, ignoring case and surrounding spaces, and keep the smallest id.

    Writes the snapshots ``customer_dim`` (surviving records) and ``sales_fact`` (remapped to their ids). Returns
    each surviving customer with its account count, fact count and total sales.
    """
    folder = output or new_scratch_path(spark, "merged-customers")
    customers = read_table(spark, location, CUSTOMER_DIM)
    facts = read_table(spark, location, SALES_FACT)
    accounts = customers.select("customer_id", loose_key("email").alias("mailbox"))
    duplicate_emails = (
        accounts.groupBy("mailbox")
        .agg(F.min("customer_id").alias("survivor_id"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
    )
    # Map only the few merged accounts, keeping this side of the joins with the large tables small.
    id_mapping = materialize(
        lookup(accounts, duplicate_emails, ["mailbox"], "inner").select(
            "customer_id", "survivor_id", "accounts"
        )
    )
    new_id = F.coalesce("survivor_id", "customer_id")
    survivors = customers.join(id_mapping, "customer_id", "left").where(
        F.col("customer_id") == new_id
    )
    remapped_facts = lookup(facts, id_mapping, ["customer_id"]).withColumn(
        "customer_id", new_id
    )
    written_customers = write_snapshot(
        survivors.select(*customers.columns), folder, CUSTOMER_DIM.name
    )
    written_facts = write_snapshot(
        remapped_facts.select(*facts.columns), folder, SALES_FACT.name
    )

    totals = written_facts.groupBy("customer_id").agg(
        F.count("*").alias("fact_count"), money_sum("total_sales").alias("total_sales")
    )
    return (
        written_customers.join(id_mapping, "customer_id", "left")
        .join(totals, "customer_id", "left")
        .select("customer_id", "email", "accounts", "fact_count", "total_sales")
        .fillna({"accounts": 1, "fact_count": 0})
    )
