"""Estimate the effect of discounts and promotions on quantity sold."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.calendar import month_start
from starload.functions.measures import money_sum, safe_divide
from starload.operators.joins import lookup, lookup_all, shuffled_lookup
from starload.operators.skew import estimate_salt_counts
from starload.schema import PRODUCT_DIM, PROMOTION_DIM, SALES_FACT
from starload.sources.locations import read_table
from starload.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_measure,
)
from starload.star import read_enriched_facts

# Factors other than the promotion that may explain a sales line's quantity.
_CONFOUNDERS = ("sale_month", "kind_of_day", "store_id", "product_id", "customer_id")
# The calendar bounds the cardinality of these factors. The others grow with the business.
_CALENDAR_FACTORS = ("sale_month", "kind_of_day")
# Prior strength, as a pseudo-count of average sales lines. Shrinks the effects of rare levels toward 1.
_PRIOR_WEIGHT = 10
_MAX_ITERATIONS = 500


def discount_response_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Fit a least-squares regression of quantity sold on discount percentage for each category.

    A sale without a promotion counts as 0%. Slope and intercept are null if the percentage never varies.
    """
    percentage = F.when(F.isnull("promotion_id"), 0).otherwise(
        F.col("discount_percentage")
    )
    has_variance = F.min("percentage") < F.max("percentage")
    observations = (
        read_enriched_facts(spark, location, "discount_percentage")
        .select("product_id", "quantity_sold", percentage.alias("percentage"))
        .dropna()
    )
    products = read_table(spark, location, PRODUCT_DIM).select("product_id", "category")
    return (
        lookup(
            observations,
            products,
            ["product_id"],
            "inner",
            key_source=read_table(spark, location, SALES_FACT),
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("fact_count"),
            F.when(has_variance, F.regr_slope("quantity_sold", "percentage")).alias(
                "slope"
            ),
            F.when(has_variance, F.regr_intercept("quantity_sold", "percentage")).alias(
                "intercept"
            ),
        )
    )


def promotion_causal_uplift(
    spark: SparkSession, location: str, tolerance: float = 1e-4
) -> DataFrame:
    """Estimate each promotion's incremental units and sales on the sales lines where it was applied.

    Multiplicative effects for month, weekday or holiday, store, product and customer are fitted on unpromoted
    lines. They predict a counterfactual quantity for each promoted line, and the residual is attributed to
    the promotion (the imputation estimator of Borusyak, Jaravel and Spiess, 2024).

    The estimate is causal to the extent that these five factors explain promotion assignment. Incremental
    visits are not counted, as the facts do not record who saw a promotion without buying. ``standard_error``
    applies to ``extra_units`` and reflects the variance of the promoted lines but not baseline uncertainty.

    The fit converges when no factor's effects change by more than ``tolerance`` on average. ``fact_count`` and
    ``discount_amount`` cover all of a promotion's facts. Facts with a null or negative quantity add no units.
    """
    day_type = F.when(F.col("is_holiday"), 0).otherwise(F.dayofweek("full_date"))
    quantity = F.when(F.col("quantity_sold") >= 0, F.col("quantity_sold"))
    facts = read_enriched_facts(
        spark, location, "full_date", "is_holiday", "price"
    ).withColumns(
        {
            "sale_month": month_start("full_date"),
            "kind_of_day": day_type,
            "quantity_sold": quantity,
        }
    )
    # Hash the factors so that null is treated as a regular level.
    facts = facts.withColumns({name: F.xxhash64(name) for name in _CONFOUNDERS})
    unpromoted = facts.where("promotion_id IS NULL AND quantity_sold >= 0").select(
        *_CONFOUNDERS, "quantity_sold"
    )
    controls, metrics = materialize_and_measure(unpromoted, mean=F.avg("quantity_sold"))
    level, effects = metrics["mean"], {}
    if level:
        level, effects = _fit_effects(controls, _CONFOUNDERS, level, tolerance)

    baseline = F.when(F.isnotnull("quantity_sold"), _expected_quantity(level, effects))
    incremental_units = F.col("quantity_sold") - baseline
    uplift = (
        lookup_all(facts.where(F.isnotnull("promotion_id")), effects)
        .groupBy("promotion_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.sum("quantity_sold").alias("units"),
            F.sum(baseline).alias("baseline_units"),
            F.sum(incremental_units).alias("extra_units"),
            (F.stddev_samp(incremental_units) * F.sqrt(F.count("*"))).alias(
                "standard_error"
            ),
            safe_divide(F.sum("quantity_sold"), F.sum(baseline)).alias("lift"),
            F.sum(incremental_units * F.col("price")).alias("extra_sales"),
            money_sum("discount_amount").alias("discount_amount"),
        )
    )
    promotions = read_table(spark, location, PROMOTION_DIM).select(
        "promotion_id", "promotion_name"
    )
    return promotions.join(uplift, "promotion_id")


def _expected_quantity(level: float | None, factors: Iterable[str]) -> Column:
    multipliers = (F.coalesce(f"{name}_effect", F.lit(1.0)) for name in factors)
    return math.prod(multipliers, start=F.lit(level).cast("double"))


def _fit_effects(
    controls: DataFrame, factors: Sequence[str], mean: float, tolerance: float
) -> tuple[float, dict[str, DataFrame]]:
    """Estimate the base quantity and a table of multipliers for each factor by backfitting.

    Each factor is refitted in turn with the others held fixed. Its multipliers are then normalized to a mean of 1,
    as at convergence. Otherwise the overall level would shift between factors for many iterations.

    The current multipliers are kept as columns on the facts, so each step joins only the refitted table, and
    high-cardinality tables are never broadcast.
    """
    high_cardinality_keys = [
        (factor,) for factor in factors if factor not in _CALENDAR_FACTORS
    ]
    facts = controls
    materialized_facts = []
    salt_counts = estimate_salt_counts(controls, high_cardinality_keys)
    level = mean
    prior = _PRIOR_WEIGHT * mean
    materialized_effects = {}
    effects = {}
    for _ in range(_MAX_ITERATIONS):
        deltas = []
        for factor in factors:
            effect_col = f"{factor}_effect"
            expected = _expected_quantity(level, (f for f in effects if f != factor))
            grouped = facts.groupBy(factor)
            previous = (F.max(effect_col) if factor in effects else F.lit(1.0)).alias(
                "before"
            )
            sums = grouped.agg(
                F.sum("quantity_sold").alias("units"),
                F.sum(expected).alias("expected"),
                previous,
            )
            refitted, metrics = materialize_and_measure(
                sums.withColumn(
                    effect_col, (F.col("units") + prior) / (F.col("expected") + prior)
                ),
                average=F.avg(effect_col),
                shortfall=F.expr(f"sum(units) / sum(expected * {effect_col})"),
                move=F.expr(f"sum(expected * abs({effect_col} - before)) / sum(units)"),
            )
            if factor in materialized_effects:
                delete_materialized(materialized_effects[factor])
            materialized_effects[factor], level = (
                refitted,
                level * metrics["average"] * metrics["shortfall"],
            )
            effects[factor] = refitted.select(
                factor, (F.col(effect_col) / metrics["average"]).alias(effect_col)
            )
            deltas.append(metrics["move"])
            if factor in _CALENDAR_FACTORS:
                facts = facts.drop(effect_col).join(
                    F.broadcast(effects[factor]), factor
                )
            else:
                key = (factor,)
                facts = materialize(
                    shuffled_lookup(
                        facts.drop(effect_col),
                        effects[factor],
                        key,
                        salt_counts.get(key),
                    )
                )
                delete_materialized(*materialized_facts)
                materialized_facts = [facts]
        if max(deltas) <= tolerance:
            delete_materialized(*materialized_facts)
            return level, effects
    raise RuntimeError(f"The effects did not converge in {_MAX_ITERATIONS} sweeps")
