"""Estimate distinct customers, quantiles and hot keys using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.rows import distinct_rows
from starload.schema import STAGED_SALES, TEXT_DIMENSIONS
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import new_scratch_path
from starload.star import read_dated_facts

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_KEY_BUCKETS = 8192


def approx_distinct_customers(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers per category by month, by year and for ``all`` time.

    Writes one HyperLogLog sketch per category and month to the ``monthly_buyers`` snapshot in ``output``. Every
    period is computed by merging these sketches, without rescanning the fact table.
    """
    monthly_sketches = (
        read_dated_facts(spark, location, "category")
        .where(F.isnotnull("customer_id"))
        .groupBy("category", F.trunc("full_date", "month").alias("month"))
        .agg(
            F.count("*").alias("facts"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        write_snapshot(
            monthly_sketches,
            output or new_scratch_path(spark, "sketches"),
            "monthly_buyers",
        )
        .withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )


def approx_sale_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale amounts per year and category."""
    estimates = F.percentile_approx(
        "total_sales", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_dated_facts(spark, location, "category")
        .where(F.isnotnull("total_sales"))
        .groupBy(F.year("full_date").alias("sale_year"), "category")
        .agg(
            F.count("*").alias("fact_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_hot_keys(
    spark: SparkSession, location: str, min_share: float = 0.01
) -> DataFrame:
    """Find the natural keys, including null, that account for at least ``min_share`` of the staged rows.

    The first pass counts rows in a fixed number of hash buckets. Only buckets that reach ``min_share`` can contain
    a hot key, so the second pass counts only their keys, which avoids shuffling nearly all other keys.
    """
    key_columns = [dimension.natural_key for dimension in TEXT_DIMENSIONS]
    keys = read_table(spark, location, STAGED_SALES).unpivot(
        [], key_columns, "column_name", "natural_key"
    )
    bucket = F.pmod(F.hash(*keys.columns), F.lit(_KEY_BUCKETS))
    counts = keys.groupBy(bucket.alias("bucket")).count()
    total_rows = (counts.agg(F.sum("count")).scalar() / len(key_columns)).alias(
        "staged_rows"
    )
    # Collects at most 1 / min_share buckets per column.
    hot = (
        counts.select("*", total_rows)
        .where(F.col("count") / F.col("staged_rows") >= min_share)
        .collect()
    )
    candidates = distinct_rows(
        keys.where(bucket.isin([row.bucket for row in hot])),
        keys.columns,
        "estimated_rows",
    )
    return (
        candidates.where(F.col("estimated_rows") / hot[0].staged_rows >= min_share)
        if hot
        else candidates
    )
