"""Pre-load checks for errors that an insert-only load would make permanent: mistyped prices and skipped corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.amounts import parse_price, parse_quantity
from starload.operators.joins import lookup, intersect_keys
from starload.operators.ordering import exact_percentile, running_total
from starload.operators.rows import count_by_key_and_source
from starload.plans.facts import lookup_dimension_keys
from starload.plans.warehouse import read_dimensions
from starload.schema import FACT_KEY, SALE_KEY, SALES_FACT, STAGED_SALES
from starload.sources.locations import read_table
from starload.sources.scratch import materialize


def staged_price_outliers(
    spark: SparkSession, location: str, factor: int = 3
) -> DataFrame:
    """Return staged prices that are non-positive or more than ``factor`` times above or below the product's median.

    The first price loaded for a product is used for all its sales, so a misplaced decimal point is costly.
    ``usual_price`` is the exact median of the product's parseable prices (the lower median for an even count).
    """
    price_counts = materialize(
        read_table(spark, location, STAGED_SALES)
        .groupBy("product_name", parse_price("price").alias("price"))
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("load_date").alias("first_load_date"),
        )
        .dropna(subset=["product_name", "price"])
    )
    medians = (
        running_total(price_counts, "staged_rows", ["price"], group_by=["product_name"])
        .groupBy("product_name")
        .agg(exact_percentile("price", 50).alias("usual_price"))
    )
    price = F.col("price")
    median_price = F.col("usual_price")
    is_outlier = (
        (price <= 0) | (price > median_price * factor) | (price * factor < median_price)
    )
    return lookup(price_counts, medians, ["product_name"], "inner").where(is_outlier)


def reconcile_staged_with_facts(spark: SparkSession, location: str) -> DataFrame:
    """Count each delivery's rows that match, differ from or are missing from the fact table.

    ``matching_rows`` match an existing fact on all six dimension keys and the quantity. ``differing_rows`` match
    on the keys only: the load skips them, though they may be corrections. ``unloaded_rows`` are the rest.
    Comparisons are null-safe.
    """
    quantity = parse_quantity("quantity_sold").alias("quantity_sold")
    staged = read_table(spark, location, STAGED_SALES).select(
        "load_date", *SALE_KEY, quantity
    )
    keyed_df = lookup_dimension_keys(staged, read_dimensions(spark, location))
    sales = materialize(keyed_df.select("load_date", *FACT_KEY, "quantity_sold"))
    facts = read_table(spark, location, SALES_FACT)

    def semi_join_facts(df: DataFrame, *join_keys: str) -> DataFrame:
        return lookup(
            df,
            materialize(intersect_keys(df, facts, join_keys)),
            join_keys,
            "left_semi",
            null_safe=True,
        )

    # Compare quantities only for the few sales whose keys already exist in the fact table.
    key_matches = materialize(semi_join_facts(sales, *FACT_KEY))
    subsets = {
        "staged": sales,
        "known": key_matches,
        "matching": semi_join_facts(key_matches, *FACT_KEY, "quantity_sold"),
    }
    return count_by_key_and_source(subsets, "load_date").selectExpr(
        "load_date",
        "staged AS staged_rows",
        "matching AS matching_rows",
        "known - matching AS differing_rows",
        "staged - known AS unloaded_rows",
    )
