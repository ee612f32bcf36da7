"""Monitoring jobs for rejected rows, and for volume anomalies and distribution drift that row-level checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import month_start
from starload.functions.measures import safe_divide
from starload.operators.integrity import REASON
from starload.operators.joins import lookup
from starload.operators.rows import distinct_rows, union_all
from starload.plans.load import load_staged
from starload.plans.warehouse import Warehouse
from starload.schema import STAGED_SALES, STAR_TABLES
from starload.sources.locations import read_table
from starload.sources.scratch import materialize

# Lookback window for the same-weekday baseline, and the minimum number of weeks in it that must have a delivery.
_BASELINE_WEEKS = 8
_MIN_BASELINE_WEEKS = 3

# Staged columns whose value distribution is expected to change slowly.
_MONITORED_COLUMNS = (
    "country",
    "category",
    "store_type",
    "payment_type",
    "provider",
    "promotion_type",
)


def delivery_volume_anomalies(
    spark: SparkSession, location: str, factor: float = 1.5
) -> DataFrame:
    """Flag days whose delivery is ``missing``, or whose row count is ``low`` or ``high`` for the weekday.

    A truncated or duplicated file passes all row-level checks, so each day from the first delivery to the last is
    compared with ``usual_rows``, the same-weekday median of the previous eight weeks. A day is ``normal`` within
    ``factor`` times that baseline in either direction, and ``unrated`` if fewer than three of those weeks have data.
    """
    daily_counts = materialize(
        distinct_rows(
            read_table(spark, location, STAGED_SALES), ["load_date"], count_as="rows"
        )
    )
    target_dates = F.array(
        *(F.date_add("load_date", 7 * week) for week in range(1, _BASELINE_WEEKS + 1))
    )
    baseline_df = (
        daily_counts.select(F.explode(target_dates).alias("load_date"), "rows")
        .groupBy("load_date")
        .agg(
            F.when(F.count("*") >= _MIN_BASELINE_WEEKS, F.median("rows")).alias(
                "usual_rows"
            )
        )
    )
    staged_rows = F.col("staged_rows")
    baseline_rows = F.col("usual_rows")
    status = (
        F.when(staged_rows == 0, "missing")
        .when(baseline_rows.isNull(), "unrated")
        .when(staged_rows * factor < baseline_rows, "low")
        .when(staged_rows > baseline_rows * factor, "high")
        .otherwise("normal")
    )
    return (
        daily_counts.agg(
            F.explode(F.sequence(F.min("load_date"), F.max("load_date"))).alias(
                "load_date"
            )
        )
        .join(
            daily_counts.withColumnRenamed("rows", "staged_rows"), "load_date", "left"
        )
        .join(baseline_df, "load_date", "left")
        .fillna({"staged_rows": 0})
        .withColumn("verdict", status)
    )


def delivery_mix_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measure the distribution drift of each monitored categorical column since the previous load month.

    This is an early signal that a source renamed a category or stopped populating a column. ``drift`` is the total
    variation distance: the fraction of rows that would have to change to restore the previous distribution.
    ``rising_value`` is the value, possibly null, whose share increased the most.
    """
    group_keys = ["column_name", "load_month"]
    unpivoted_df = (
        read_table(spark, location, STAGED_SALES)
        .withColumn("load_month", month_start("load_date"))
        .unpivot("load_month", list(_MONITORED_COLUMNS), "column_name", "value")
    )
    counts = materialize(
        distinct_rows(unpivoted_df, unpivoted_df.columns, count_as="rows")
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("rows").alias("month_rows"))
    shares = lookup(counts, totals, group_keys).select(
        *group_keys, "value", safe_divide("rows", "month_rows").alias("share")
    )

    # Emit each share for its own month and negated for the next, so the sum is the month-over-month change.
    signed_shares_sql = "stack(2, load_month, share, add_months(load_month, 1), -share) AS (load_month, share)"
    changes = (
        shares.selectExpr("column_name", "value", signed_shares_sql)
        .groupBy(*group_keys, "value")
        .agg(
            F.sum("share").alias("change"),
            F.max("share").alias("highest"),
            F.min("share").alias("lowest"),
        )
    )
    return (
        changes.groupBy(*group_keys)
        .agg(
            (F.sum(F.abs("change")) / 2).alias("drift"),
            F.max_by("value", F.struct("change", "value")).alias("rising_value"),
            F.max("change").alias("rise"),
            ((F.max("highest") > 0) & (F.min("lowest") < 0)).alias("has_both_months"),
        )
        .where("has_both_months")
        .drop("has_both_months")
    )


def summarize_rejects(warehouse: Warehouse) -> DataFrame:
    """Count rejected rows by table, column and rule. A row may violate multiple rules."""
    reasons = union_all(
        warehouse.rejects(spec)
        .read()
        .select(F.lit(spec.name).alias("table_name"), REASON)
        for spec in STAR_TABLES
    )
    violation_parts = F.split("breach", ":")
    return (
        reasons.withColumn("breach", F.explode(F.split(REASON, ",")))
        .groupBy(
            "table_name",
            violation_parts[0].alias("column_name"),
            violation_parts[1].alias("rule"),
        )
        .agg(F.count("*").alias("rejected_rows"))
    )


def load_reject_report(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the staged backlog into a copy of the warehouse and return the rejected row count per rule."""
    warehouse = Warehouse.copy_of(spark, location, output)
    load_staged(read_table(spark, location, STAGED_SALES), warehouse)
    return summarize_rejects(warehouse)
