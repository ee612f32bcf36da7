"""Product ranking and promotion performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.measures import money_sum, zero_if_null, safe_divide
from starload.operators.joins import lookup
from starload.operators.ordering import running_total
from starload.schema import MONEY_SUM, PRODUCT_DIM, PROMOTION_DIM, SALES_FACT
from starload.sources.locations import read_table
from starload.star import read_dated_facts

# Upper bounds of classes A and B, as cumulative percentages of total sales.
_CLASS_A_END, _CLASS_B_END = 80, 95


def top_products_per_category(
    spark: SparkSession, location: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` products by sales per category and year, breaking ties by lowest id.

    Spark applies the rank limit within each task before the shuffle, so a large category does not cause skew.
    """
    yearly_sales = (
        read_dated_facts(spark, location)
        .where(F.isnotnull("total_sales"))
        .groupBy(F.year("full_date").alias("sale_year"), "product_id")
        .agg(money_sum("total_sales").alias("total_sales"))
    )
    rank_window = Window.partitionBy("sale_year", "category").orderBy(
        F.desc("total_sales"), "product_id"
    )
    return (
        yearly_sales.join(read_table(spark, location, PRODUCT_DIM), "product_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "sale_year",
            "category",
            "place",
            "product_id",
            "product_name",
            "total_sales",
        )
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank all products by sales and classify them by cumulative share: A up to 80%, B up to 95%, then C."""
    sales = (
        read_table(spark, location, SALES_FACT)
        .groupBy("product_id")
        .agg(F.sum("total_sales").alias("sales"))
    )
    products = (
        read_table(spark, location, PRODUCT_DIM)
        .join(sales, "product_id", "left")
        .select(
            "product_id", zero_if_null("sales").cast(MONEY_SUM).alias("total_sales")
        )
    )
    scaled_preceding_sales = (F.col("running_total") - F.col("total_sales")) * 100
    abc_class = (
        F.when(scaled_preceding_sales < F.col("group_total") * _CLASS_A_END, "A")
        .when(scaled_preceding_sales < F.col("group_total") * _CLASS_B_END, "B")
        .otherwise("C")
    )
    return running_total(
        products, "total_sales", [F.desc("total_sales"), "product_id"]
    ).select(
        "product_id",
        "total_sales",
        F.col("running_count").alias("place"),
        F.col("running_total").cast(MONEY_SUM).alias("running_sales"),
        abc_class.alias("abc_class"),
    )


def promotion_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return each promotion's reach, cost and quantity lift over unpromoted sales of the same products."""
    fact_columns = (
        "promotion_id",
        "product_id",
        "customer_id",
        "quantity_sold",
        "total_sales",
        "discount_amount",
    )
    facts = read_table(spark, location, SALES_FACT).select(*fact_columns)
    promoted = facts.where(F.isnotnull("promotion_id"))
    unpromoted = facts.where(F.isnull("promotion_id"))
    baselines = unpromoted.groupBy("product_id").agg(
        F.avg("quantity_sold").alias("baseline")
    )
    is_comparable = F.isnotnull("quantity_sold") & F.isnotnull("baseline")
    units_sold, baseline_units = (
        F.sum(F.when(is_comparable, F.col(name)))
        for name in ("quantity_sold", "baseline")
    )
    metrics = (
        lookup(promoted, baselines, ["product_id"])
        .groupBy("promotion_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_distinct("customer_id").alias("customers"),
            money_sum("total_sales").alias("total_sales"),
            money_sum("discount_amount").alias("discount_amount"),
            safe_divide(units_sold, baseline_units).alias("quantity_lift"),
        )
    )
    promotions = read_table(spark, location, PROMOTION_DIM).select(
        "promotion_id", "promotion_name"
    )
    return promotions.join(metrics, "promotion_id", "left").fillna(
        {"fact_count": 0, "customers": 0}
    )
