"""Store growth and basket value reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.calendar import calendar_months_between, month_start
from starload.functions.measures import money_sum, money_sum_or_zero, safe_divide
from starload.operators.joins import lookup
from starload.operators.ordering import exact_percentile, running_total
from starload.schema import SALES_FACT, STORE_DIM
from starload.sources.locations import read_table
from starload.star import BASKET_KEY, read_dated_facts


def store_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compare each store's monthly sales with the same month of the prior year."""
    month_index = F.year("sale_month") * 12 + F.month("sale_month")
    prior_year_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        read_dated_facts(spark, location)
        .where(F.isnotnull("store_id") & F.isnotnull("total_sales"))
        .groupBy("store_id", month_start("full_date").alias("sale_month"))
        .agg(money_sum("total_sales").alias("total_sales"))
        .withColumn("prior_sales", F.max("total_sales").over(prior_year_window))
        .withColumn("ratio", safe_divide("total_sales", "prior_sales"))
    )


def store_ramp_up(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by store type and store age in calendar months; sales before the opening date get age -1."""
    is_before_opening = F.col("full_date") < F.col("opening_date")
    age_months = F.when(is_before_opening, -1).otherwise(
        calendar_months_between("opening_date", "full_date")
    )
    return (
        read_dated_facts(spark, location, "store_type", "opening_date")
        .where(F.isnotnull("opening_date"))
        .groupBy("store_type", age_months.alias("age_months"))
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.count("*").alias("fact_count"),
            money_sum("total_sales").alias("total_sales"),
        )
    )


def basket_value_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return the exact 50th, 90th and 99th percentiles of basket value for each store type."""
    facts = read_table(spark, location, SALES_FACT).dropna(subset=list(BASKET_KEY))
    baskets = facts.groupBy(*BASKET_KEY).agg(
        money_sum_or_zero("total_sales").alias("value"), F.count("*").alias("lines")
    )
    stores = read_table(spark, location, STORE_DIM).select("store_id", "store_type")
    histogram = (
        lookup(baskets, stores, ["store_id"], key_source=facts)
        .groupBy("store_type", "value")
        .agg(F.count("*").alias("baskets"), F.sum("lines").alias("lines"))
    )
    return (
        running_total(histogram, "baskets", ["value"], group_by=["store_type"])
        .groupBy("store_type")
        .agg(
            F.sum("baskets").alias("baskets"),
            safe_divide(F.sum("lines"), F.sum("baskets")).alias("mean_lines"),
            *(
                exact_percentile("value", percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
        )
    )
