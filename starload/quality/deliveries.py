"""Delivery quality jobs: column profiling, validation, late arrivals, duplicates and source total reconciliation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.amounts import parse_money, parse_quantity
from starload.functions.calendar import month_start
from starload.functions.measures import money_sum_or_zero, zero_if_null
from starload.functions.text import fingerprint
from starload.operators.joins import lookup
from starload.operators.rows import (
    count_by_key_and_source,
    distinct_rows,
    literal_rows,
    union_all,
)
from starload.schema import PRODUCT_DIM, SALE_KEY, STAGED_SALES, STAGING, WIDE_MONEY_SUM
from starload.session import map_concurrently, tasks_sized_for_groups
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import materialize, new_scratch_path

# Inclusive upper bound, in days, of each lag band. The final band ("older") is unbounded.
_LAG_BANDS = {"future": -1, "on_time": 1, "week": 7, "month": 30}

# A delivery fails validation if its fraction of invalid rows exceeds this threshold.
MAX_ERROR_RATE = 0.25


def staging_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact statistics per source column: nulls, distinct count, top value frequency, padding and max length."""
    string_columns = [F.col(name).cast("string").alias(name) for name in STAGING.names]
    unpivoted_df = read_table(spark, location, STAGED_SALES).unpivot(
        [], string_columns, "column_name", "value"
    )
    placeholder_df = literal_rows(
        spark, ({"column_name": name, "rows": 0} for name in STAGING.names)
    )
    value_counts = union_all(
        [
            distinct_rows(unpivoted_df, unpivoted_df.columns, count_as="rows"),
            placeholder_df,
        ]
    )

    value, row_count = F.col("value"), F.col("rows")
    is_string = F.col("column_name").isin(
        [c.name for c in STAGING.columns if c.data_type == "string"]
    )
    is_padded = value.startswith(" ") | value.endswith(" ")
    return value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        zero_if_null(F.max(F.when(value.isNotNull(), row_count))).alias("top_count"),
        F.when(is_string, zero_if_null(F.sum(F.when(is_padded, row_count)))).alias(
            "padded_count"
        ),
        F.when(is_string, F.max(F.length(value))).alias("max_length"),
    )


def validate_deliveries(staged: DataFrame, max_bad_share: float) -> DataFrame:
    """Count each delivery's invalid rows by error type. It passes if its error rate is at most ``max_bad_share``."""
    required_keys = [name for name in SALE_KEY if name != "promotion_name"]
    stripped_price = F.trim(F.replace("price", F.lit("$")))
    error_conditions = {
        "missing_key_rows": F.greatest(*map(F.isnull, required_keys)),
        "bad_price_rows": F.isnull("price")
        | ~stripped_price.rlike(r"\A[0-9]+(\.[0-9]+)?\z"),
        "bad_quantity_rows": F.isnull("quantity_sold")
        | ~F.col("quantity_sold").rlike("[0-9]"),
        "future_rows": F.col("purchase_date") > F.col("load_date"),
    }
    return (
        staged.withColumns(error_conditions)
        .groupBy("load_date")
        .agg(
            F.count("*").alias("staged_rows"),
            *(F.count_if(name).alias(name) for name in error_conditions),
            F.count_if(F.greatest(*error_conditions)).alias("bad_rows"),
        )
        .withColumn(
            "passed",
            F.col("bad_rows") <= F.col("staged_rows") * Decimal(str(max_bad_share)),
        )
    )


def delivery_quality_gate(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    max_bad_share: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Quarantine deliveries that fail validation, since an insert-only warehouse would keep their values permanently.

    Each delivery is written in full to either the ``accepted`` or the ``quarantine`` snapshot in ``output``.
    Returns the validation results.
    """
    staged = read_table(spark, location, STAGED_SALES)
    output_dir = output or new_scratch_path(spark, "gate")
    results_df = write_snapshot(
        validate_deliveries(staged, max_bad_share), output_dir, "verdicts"
    )
    # Safe to collect: at most one row per day. Literal dates allow predicate pushdown to skip the other deliveries.
    is_failed = F.col("load_date").isin(
        [row.load_date for row in results_df.where(~F.col("passed")).collect()]
    )
    splits = {
        "accepted": staged.where(~is_failed),
        "quarantine": staged.where(is_failed),
    }
    map_concurrently(
        spark, lambda name: write_snapshot(splits[name], output_dir, name), splits
    )
    return results_df


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Report the distribution of lag between purchase date and load date per sale month, counting each line once."""
    staged = read_table(spark, location, STAGED_SALES)
    lines = distinct_rows(staged, ["line_id", "load_date", "purchase_date"])
    lag_days = F.datediff("load_date", "purchase_date")
    band = F.when(lag_days.isNull(), "undated")
    for name, max_lag_days in _LAG_BANDS.items():
        band = band.when(lag_days <= max_lag_days, name)
    grouped = lines.groupBy(
        month_start("purchase_date").alias("sale_month"),
        band.otherwise("older").alias("lag_band"),
    )
    with tasks_sized_for_groups(spark, staged.count()):
        counts = materialize(
            grouped.agg(
                F.count("*").alias("line_count"), F.max(lag_days).alias("max_lag_days")
            )
        )
    return counts.withColumn(
        "share",
        F.col("line_count")
        / F.sum("line_count").over(Window.partitionBy("sale_month")),
    )


def repeated_sales_report(spark: SparkSession, location: str) -> DataFrame:
    """Count each delivery's retried rows, resent sales, sale key conflicts and first occurrences.

    Rows, lines, distinct contents and distinct sale keys are successively coarser grains. Attributing each group
    to the delivery of its first line lets the four categories be derived by subtracting counts, without ranking lines.
    """
    staged = read_table(spark, location, STAGED_SALES)
    first_load_date = F.min_by("load_date", "line_id").alias("load_date")
    dfs_by_grain = {
        "rows": staged,
        "lines": distinct_rows(staged, ["line_id", "load_date"]),
        "contents": staged.groupBy(*fingerprint(*STAGING.names)).agg(first_load_date),
        "sale_keys": staged.groupBy(*fingerprint(*SALE_KEY)).agg(first_load_date),
    }
    row_count, line_count, content_count, sale_key_count = map(F.col, dfs_by_grain)
    with tasks_sized_for_groups(spark, staged.count()):
        counts = materialize(count_by_key_and_source(dfs_by_grain, "load_date"))
    return counts.select(
        "load_date",
        row_count.alias("staged_rows"),
        (row_count - line_count).alias("retried_rows"),
        (line_count - content_count).alias("resent_lines"),
        (content_count - sale_key_count).alias("clashing_lines"),
        sale_key_count.alias("first_lines"),
    )


def reconcile_source_totals(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile source-reported totals against the product dimension's price times quantity, by sale month."""
    sales = read_table(spark, location, STAGED_SALES).select(
        "product_name",
        month_start("purchase_date").alias("sale_month"),
        parse_money("total_sales").alias("claimed"),
        parse_quantity("quantity_sold").alias("quantity"),
    )
    prices = read_table(spark, location, PRODUCT_DIM).select("product_name", "price")
    source_total = F.col("claimed")
    computed_total = F.col("computed")
    is_comparable = source_total.isNotNull() & computed_total.isNotNull()

    def when_comparable(amount: Column) -> Column:
        return F.when(is_comparable, amount)

    return (
        lookup(sales, prices, ["product_name"])
        .withColumn("computed", F.col("price") * F.col("quantity"))
        .groupBy("sale_month")
        .agg(
            F.count_if(~is_comparable).alias("unchecked_rows"),
            F.count_if(source_total == computed_total).alias("equal_rows"),
            F.count_if(source_total > computed_total).alias("over_rows"),
            F.count_if(source_total < computed_total).alias("under_rows"),
            money_sum_or_zero(when_comparable(source_total)).alias("claimed_sum"),
            money_sum_or_zero(when_comparable(computed_total), WIDE_MONEY_SUM).alias(
                "computed_sum"
            ),
        )
    )
