"""Sales reports by period, geography and type. Unless stated otherwise, null keys form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starload.functions.calendar import month_start
from starload.functions.measures import (
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from starload.schema import (
    CUSTOMER_DIM,
    DATE_DIM,
    MEASURES,
    MONEY_SUM,
    PRODUCT_DIM,
    SALES_FACT,
)
from starload.sources.locations import read_table
from starload.sources.scratch import materialize
from starload.star import read_dated_facts, read_enriched_facts

# Day offsets for a holiday's baseline: the same weekday, up to four weeks before and after.
_BASELINE_OFFSETS = (-28, -21, -14, -7, 7, 14, 21, 28)


def net_sales_by_quarter_category(spark: SparkSession, location: str) -> DataFrame:
    """Build the main report: units, total sales, discounts and net sales by year, quarter and product category.

    Sales without a promotion have null ``net_sales``; ``facts_without_net`` counts the rows excluded from that sum.
    Facts are pre-aggregated by product and quarter to reduce the input to the product dimension join.
    """
    quarter_columns = ("cal_year", "cal_quarter")
    measure_sums = [money_sum(name).alias(name) for name in MEASURES]
    product_sales = (
        read_enriched_facts(spark, location, *quarter_columns)
        .groupBy(*quarter_columns, "product_id")
        .agg(
            F.count("*").alias("facts"),
            F.sum("quantity_sold").alias("units"),
            *measure_sums,
            F.count_if(F.isnull("net_sales")).alias("without_net"),
        )
    )
    return (
        product_sales.join(
            read_table(spark, location, PRODUCT_DIM), "product_id", "left"
        )
        .groupBy(*quarter_columns, "category")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.sum("units").alias("units"),
            *measure_sums,
            F.sum("without_net").alias("facts_without_net"),
        )
    )


def sales_by_geography_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up sales and distinct customers by customer country, state and city; ``depth`` 0 is the grand total.

    Each customer has one address, so pre-aggregating by customer avoids a distinct count.
    """
    geo_columns = ("country", "state", "city")
    measure_sums = [
        money_sum(name).alias(name) for name in ("total_sales", "net_sales")
    ]
    sales = (
        read_table(spark, location, SALES_FACT)
        .groupBy("customer_id")
        .agg(F.count("*").alias("facts"), *measure_sums)
    )
    customers = read_table(spark, location, CUSTOMER_DIM).select(
        "customer_id", *geo_columns
    )
    return (
        sales.join(customers, "customer_id", "left")
        .rollup(*geo_columns)
        .agg(
            (len(geo_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("facts").alias("fact_count"),
            F.count("customer_id").alias("customers"),
            *measure_sums,
        )
        .select(
            "depth", *geo_columns, "fact_count", "customers", "total_sales", "net_sales"
        )
    )


def store_payment_promotion_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a sales cube over store, payment and promotion type.

    ``rolled_up`` is a bitmask of the columns a subtotal aggregates over: 4 for store, 2 for payment and 1 for
    promotion type. Facts are pre-aggregated to the finest grain so the cube does not expand each one into eight rows.
    """
    cube_columns = ("store_type", "payment_type", "promotion_type")
    measure_sums = [
        money_sum(name).alias(name) for name in ("total_sales", "discount_amount")
    ]
    return (
        read_enriched_facts(spark, location, *cube_columns)
        .groupBy(*cube_columns)
        .agg(
            F.count("*").alias("facts"),
            F.sum("quantity_sold").alias("units"),
            *measure_sums,
        )
        .cube(*cube_columns)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("facts").alias("fact_count"),
            F.sum("units").alias("units"),
            *measure_sums,
        )
        .select(
            "rolled_up",
            *cube_columns,
            "fact_count",
            "units",
            "total_sales",
            "discount_amount",
        )
    )


def payment_mix_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return each payment type's monthly sales and share of the monthly total."""
    month_total = F.sum("total_sales").over(Window.partitionBy("sale_month"))
    return (
        read_dated_facts(spark, location, "payment_type")
        .groupBy(month_start("full_date").alias("sale_month"), "payment_type")
        .agg(
            F.count("*").alias("fact_count"),
            money_sum_or_zero("total_sales").alias("total_sales"),
        )
        .withColumn("share", safe_divide("total_sales", month_total))
    )


def category_moving_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return zero-filled daily sales per category, with rolling 7-day and 28-day totals and a year-to-date total."""
    facts = read_dated_facts(spark, location, "category").withColumnRenamed(
        "full_date", "sale_date"
    )
    daily_sales = materialize(
        facts.groupBy("category", "sale_date").agg(F.sum("total_sales").alias("sales"))
    )
    date_range = daily_sales.agg(
        F.sequence(F.min("sale_date"), F.max("sale_date"))
    ).scalar()
    date_spine = (
        daily_sales.select("category")
        .distinct()
        .select("category", F.explode(date_range).alias("sale_date"))
    )

    def sum_sales_over(window: WindowSpec) -> Column:
        return F.sum("day_sales").over(window).cast(MONEY_SUM)

    category_window = Window.partitionBy("category").orderBy("sale_date")
    ytd_window = Window.partitionBy("category", F.year("sale_date")).orderBy(
        "sale_date"
    )
    return (
        daily_sales.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category", "sale_date")
        .agg(money_sum_or_zero("sales").alias("day_sales"))
        .select(
            "*",
            sum_sales_over(category_window.rowsBetween(-6, 0)).alias("sales_7d"),
            sum_sales_over(category_window.rowsBetween(-27, 0)).alias("sales_28d"),
            sum_sales_over(ytd_window).alias("sales_ytd"),
        )
    )


def holiday_sales_lift(spark: SparkSession, location: str) -> DataFrame:
    """Compare each holiday's sales with the mean of non-holidays on the same weekday in the surrounding weeks."""
    sales = (
        read_table(spark, location, SALES_FACT)
        .groupBy("time_id")
        .agg(F.sum("total_sales").alias("sales"))
    )
    days = read_table(spark, location, DATE_DIM).join(sales, "time_id", "left")
    day_sales = zero_if_null("sales").cast(MONEY_SUM)
    non_holidays = days.where(~F.equal_null("is_holiday", F.lit(True))).select(
        "full_date", day_sales.alias("sales")
    )
    baseline_dates = days.where("is_holiday").select(
        F.col("full_date").alias("holiday_date"),
        day_sales.alias("holiday_sales"),
        F.explode(
            F.array(*(F.date_add("full_date", offset) for offset in _BASELINE_OFFSETS))
        ).alias("full_date"),
    )
    return (
        baseline_dates.join(non_holidays, "full_date", "left")
        .groupBy("holiday_date", "holiday_sales")
        .agg(
            F.count("sales").cast("int").alias("baseline_days"),
            safe_divide(F.sum("sales"), F.count("sales")).alias("baseline_sales"),
        )
        .withColumn("lift", safe_divide("holiday_sales", "baseline_sales"))
    )
