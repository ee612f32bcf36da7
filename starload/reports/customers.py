"""Customer purchasing, retention and relocation reports. The shared guest account counts as one customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.calendar import calendar_months_between, month_start
from starload.functions.measures import money_sum_or_zero, safe_divide
from starload.operators.ordering import exact_percentile, running_total
from starload.operators.rows import distinct_rows
from starload.schema import CUSTOMER_DIM, MONEY_SUM, SALES_FACT
from starload.sources.locations import read_table
from starload.sources.scratch import materialize
from starload.star import daily_customer_spend, customer_totals, read_dated_facts

_QUINTILES = (20, 40, 60, 80)


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score is 1 + floor(5 * the fraction of customers with a strictly lower value). This equals 1 plus the number
    of exact quintile cutoffs the value exceeds, so twelve cutoffs replace three global rankings.
    """
    customers = materialize(customer_totals(spark, location))
    metrics = {
        "recency_score": F.unix_date("last_purchase").cast(MONEY_SUM),
        "frequency_score": F.col("purchase_days").cast(MONEY_SUM),
        "spend_score": F.col("spend"),
    }
    values = customers.withColumns(metrics).unpivot([], list(metrics), "score", "value")
    ranked = running_total(
        distinct_rows(values, values.columns, "customers"),
        "customers",
        ["value"],
        ["score"],
    )
    cutoffs = F.array(*(exact_percentile("value", percent) for percent in _QUINTILES))
    quintiles = dict(ranked.groupBy("score").agg(cutoffs).collect())

    def score_metric(name: str) -> Column:
        return sum(
            (
                (metrics[name] > quintile).cast("int")
                for quintile in quintiles.get(name, [])
            ),
            F.lit(1),
        )

    return customers.withColumns({name: score_metric(name) for name in metrics})


def _monthly_customer_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return total ``sales`` per customer and ``month``, omitting months without purchases."""
    return (
        read_dated_facts(spark, location)
        .where(F.isnotnull("customer_id"))
        .groupBy("customer_id", month_start("full_date").alias("month"))
        .agg(money_sum_or_zero("total_sales").alias("sales"))
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    monthly_sales = _monthly_customer_sales(spark, location).withColumn(
        "cohort_month", first_month
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        monthly_sales.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("sales").alias("total_sales"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "retention",
            "total_sales",
        )
    )


def monthly_sales_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Break down the month-over-month change in sales by customer movement.

    An active customer's ``movement`` is ``new``, ``returning`` after a gap, or ``growing``, ``steady`` or
    ``shrinking`` relative to the previous month. Customers active in the previous month but not the current one
    are ``lapsed``, so the month after the last sale contains only lapsed customers. Each month's ``sales_change``
    values sum to its sales minus the previous month's.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    monthly_sales = _monthly_customer_sales(spark, location).withColumns(
        {
            "months_since": calendar_months_between(
                F.lag("month").over(customer_window), "month"
            ),
            "months_until": calendar_months_between(
                "month", F.lead("month").over(customer_window)
            ),
            "growth": F.col("sales") - F.lag("sales").over(customer_window),
        }
    )
    is_retained = F.col("months_since") == 1
    growth = F.col("growth")
    trend = (
        F.when(growth > 0, "growing").when(growth < 0, "shrinking").otherwise("steady")
    )

    def build_entry(month: Column, movement: Column, change: Column) -> Column:
        return F.struct(
            month.alias("sale_month"),
            movement.alias("movement"),
            change.alias("change"),
        )

    active_entry = build_entry(
        F.col("month"),
        F.when(is_retained, trend)
        .when(F.isnull("months_since"), "new")
        .otherwise("returning"),
        F.when(is_retained, growth).otherwise(F.col("sales")),
    )
    lapsed_entry = build_entry(
        F.add_months("month", 1), F.lit("lapsed"), -F.col("sales")
    )
    return (
        monthly_sales.select(
            F.inline(
                F.array(
                    active_entry,
                    F.when(~F.col("months_until").eqNullSafe(1), lapsed_entry),
                )
            )
        )
        .where(F.isnotnull("movement"))
        .groupBy("sale_month", "movement")
        .agg(
            F.count("*").alias("customers"),
            money_sum_or_zero("change").alias("sales_change"),
        )
    )


def repurchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean, exact median and maximum gap in days between each customer's purchase dates."""
    previous_date = F.lag("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    return (
        daily_customer_spend(spark, location)
        .withColumn("gap", F.datediff("full_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
        )
    )


def customer_move_flows(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer count, sales and net customer flow for each origin and destination city pair."""
    city_pair = ("previous_city", "city")
    sales = (
        read_table(spark, location, SALES_FACT)
        .groupBy("customer_id")
        .agg(F.sum("total_sales").alias("sales"))
    )
    bidirectional_total = F.sum("customers").over(
        Window.partitionBy(F.least(*city_pair), F.greatest(*city_pair))
    )
    return (
        read_table(spark, location, CUSTOMER_DIM)
        .where(F.col("previous_city") != F.col("city"))
        .join(sales, "customer_id", "left")
        .groupBy(*city_pair)
        .agg(
            F.count("*").alias("customers"),
            money_sum_or_zero("sales").alias("total_sales"),
        )
        .withColumn("net_customers", 2 * F.col("customers") - bidirectional_total)
    )
