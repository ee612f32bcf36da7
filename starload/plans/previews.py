"""Jobs that run individual load steps in isolation to preview their output before loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.amounts import (
    parse_money,
    parse_percentage,
    parse_price,
    parse_quantity,
)
from starload.functions.calendar import (
    HOLIDAYS_FROM,
    HOLIDAYS_THROUGH,
    add_calendar_attributes,
    mark_holidays,
    us_federal_holidays,
)
from starload.functions.measures import zero_if_null
from starload.functions.text import content_digest, flag_to_boolean, full_name
from starload.operators.insert import record_rejects
from starload.operators.integrity import REASON, conform_to_table, with_reject_reasons
from starload.operators.joins import lookup, filter_new_rows, intersect_keys
from starload.operators.ordering import assign_surrogate_keys
from starload.operators.rows import distinct_rows, latest_by_key, project_columns
from starload.plans import dimensions
from starload.plans.facts import build_sales_fact, lookup_dimension_keys
from starload.plans.warehouse import Warehouse, read_dimensions
from starload.schema import (
    FACT_KEY,
    MEASURES,
    PENDING_FACTS,
    SALE_KEY,
    SALES_FACT,
    STAGED_SALES,
)
from starload.sources.locations import read_table
from starload.sources.scratch import new_scratch_path


def parse_source_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Parse each staged row's quantity and source amounts, and count the fields that fail to parse."""
    parsed_columns = {
        "quantity_sold": parse_quantity("quantity_sold"),
        **{name: parse_money(name) for name in MEASURES},
    }
    non_null_count = sum(F.isnotnull(name).cast("int") for name in parsed_columns)
    staged = read_table(spark, location, STAGED_SALES).withColumn(
        "texts", non_null_count
    )
    return staged.withColumns(parsed_columns).select(
        "line_id",
        F.col("quantity_sold").alias("quantity"),
        *MEASURES,
        (F.col("texts") - non_null_count).alias("failed_fields"),
    )


def clean_dimension_values(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged row's customer name, prices, discount and active flag, cleaned for the dimensions."""
    cleaned_columns = {
        "line_id": "line_id",
        "customer_name": full_name("first_name", "last_name"),
        "price": parse_price("price"),
        "previous_price": parse_price("previous_price"),
        "discount_percentage": parse_percentage("discount_percentage"),
        "is_active_promotion": flag_to_boolean("is_active_promotion"),
    }
    return project_columns(read_table(spark, location, STAGED_SALES), cleaned_columns)


def federal_holiday_calendar(
    spark: SparkSession,
    location: str,
    start: date = HOLIDAYS_FROM,
    end: date = HOLIDAYS_THROUGH,
) -> DataFrame:
    """List the US federal holidays observed from ``start`` to ``end``, with the staged row count for each."""
    daily_counts = distinct_rows(
        read_table(spark, location, STAGED_SALES),
        ["purchase_date"],
        count_as="staged_rows",
    )
    return (
        us_federal_holidays(spark, start, end)
        .join(daily_counts, F.col("observed_date") == F.col("purchase_date"), "left")
        .select(
            "observed_date",
            "nominal_date",
            zero_if_null("staged_rows").alias("staged_rows"),
        )
    )


def flag_holiday_sales(
    spark: SparkSession,
    location: str,
    start: date = date(2020, 1, 1),
    end: date = date(2027, 12, 31),
) -> DataFrame:
    """Add calendar attributes to each staged sale and flag holidays from ``start`` to ``end``."""
    sales = read_table(spark, location, STAGED_SALES).select("line_id", "purchase_date")
    holidays = us_federal_holidays(spark, start, end)
    return mark_holidays(
        add_calendar_attributes(sales, "purchase_date"), "purchase_date", holidays
    )


def keep_latest_sale_version(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate sales by their six natural keys, keeping the latest row and counting the dropped ones."""
    staged = read_table(spark, location, STAGED_SALES)
    versions = staged.select(
        *SALE_KEY, "line_id", "load_date", "quantity_sold", "price", "total_sales"
    )
    latest = latest_by_key(versions, SALE_KEY, ["line_id"], count_as="rows")
    return latest.select(*versions.columns, (F.col("rows") - 1).alias("rows_dropped"))


def customer_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate customer dimension row for each staged email."""
    return dimensions.build_customer_dim(read_table(spark, location, STAGED_SALES))


def product_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate dimension row for each staged product name."""
    return dimensions.build_product_dim(read_table(spark, location, STAGED_SALES))


def date_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate dimension row for each staged purchase date."""
    return dimensions.build_date_dim(read_table(spark, location, STAGED_SALES))


def store_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate dimension row for each staged store name."""
    return dimensions.build_store_dim(read_table(spark, location, STAGED_SALES))


def payment_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct staged (payment type, provider) pairs. The load keeps one per type."""
    return dimensions.build_payment_dim(read_table(spark, location, STAGED_SALES))


def promotion_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate dimension row for each staged promotion name."""
    return dimensions.build_promotion_dim(read_table(spark, location, STAGED_SALES))


def staged_dimension_ids(spark: SparkSession, location: str) -> DataFrame:
    """Look up each staged row's six surrogate keys in the existing dimensions, with null where unmatched."""
    sales = read_table(spark, location, STAGED_SALES).select("line_id", *SALE_KEY)
    return lookup_dimension_keys(sales, read_dimensions(spark, location)).select(
        "line_id", *FACT_KEY
    )


def fact_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return the candidate fact for each staged row, with unrounded measures."""
    return build_sales_fact(
        read_table(spark, location, STAGED_SALES), read_dimensions(spark, location)
    )


def unseen_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return pending facts whose fact key is not in the fact table, using null-safe equality."""
    return filter_new_rows(
        read_table(spark, location, PENDING_FACTS),
        read_table(spark, location, SALES_FACT),
        FACT_KEY,
    )


def unseen_facts_strict_nulls(spark: SparkSession, location: str) -> DataFrame:
    """Return pending facts that count as new under standard SQL equality, where null keys never match.

    ``would_double`` flags rows that already exist and that such a load would duplicate on every run.
    """
    pending = read_table(spark, location, PENDING_FACTS)
    existing_keys = intersect_keys(
        pending, read_table(spark, location, SALES_FACT), FACT_KEY
    )
    flagged = lookup(
        pending,
        existing_keys.withColumn("would_double", F.lit(True)),
        FACT_KEY,
        null_safe=True,
    )
    has_null_id = F.greatest(*(F.isnull(key) for key in FACT_KEY))
    return flagged.where(F.isnull("would_double") | has_null_id).fillna(
        {"would_double": False}
    )


def number_pending_facts(spark: SparkSession, location: str) -> DataFrame:
    """Assign gapless, deterministic surrogate keys to pending facts, starting after the current maximum."""
    pending = read_table(spark, location, PENDING_FACTS)
    return assign_surrogate_keys(
        pending, "sales_id", pending.columns, read_table(spark, location, SALES_FACT)
    )


def conform_pending_facts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Cast pending facts to the fact table's types. Rows that overflow are also written to a rejects table."""
    pending = read_table(spark, location, PENDING_FACTS)
    rejects_table = Warehouse(
        spark, output or new_scratch_path(spark, "warehouse")
    ).rejects(SALES_FACT)
    rejected = with_reject_reasons(pending, SALES_FACT).where(F.isnotnull(REASON))
    record_rejects(
        rejected,
        rejects_table,
        lambda: pending.agg(content_digest(*pending.columns)).first()[0],
    )
    return conform_to_table(pending, SALES_FACT)
