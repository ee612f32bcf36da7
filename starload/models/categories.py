"""Naive Bayes classification of products into categories by name and price.

The model is a table of counts joined to the products, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.joins import lookup
from starload.operators.rows import distinct_rows
from starload.schema import PRODUCT_DIM
from starload.sources.locations import read_table

# Pseudocount added to each feature, distributed across categories in proportion to their priors.
_SMOOTHING = 10.0
# Every product has this feature, so one with only unseen features falls back to the majority category.
_BLANK_FEATURE = ""


def predict_missing_category(
    spark: SparkSession, location: str, test_every: int = 5
) -> DataFrame:
    """Predict every product's category so that missing categories can be imputed.

    ``role`` is ``missing`` for products with no category, ``test`` for held-out products whose id is divisible by
    ``test_every``, and ``train`` for the rest. The model is fitted on the ``train`` rows only.
    """
    is_held_out = F.col("product_id") % test_every == 0
    role = (
        F.when(F.isnull("category"), "missing")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    products = read_table(spark, location, PRODUCT_DIM).withColumn("role", role)
    predictions = predict_categories(products.where(F.col("role") == "train"), products)
    return products.select("product_id", "category", "role").join(
        predictions, "product_id", "left"
    )


def predict_categories(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` per ``product_id`` in ``products``, or no rows if ``examples`` is empty."""
    priors = distinct_rows(examples, ["category"], "examples").select(
        "category",
        (F.col("examples") / examples.agg(F.count("*")).scalar()).alias("prior"),
    )
    feature_counts = distinct_rows(
        _extract_features(examples), ["clue", "category"], count_as="seen"
    )
    log_ratio = F.log1p(F.col("seen") / (_SMOOTHING * F.col("prior")))
    feature_weight = F.when(F.col("clue") == _BLANK_FEATURE, 0.0).otherwise(log_ratio)
    # No category can outscore the majority category on its prior alone, so only that one is scored for every product.
    majority_category = priors.agg(
        F.min_by("category", F.struct(-F.col("prior"), "category"))
    ).scalar()
    pruned_counts = feature_counts.where(
        (F.col("clue") != _BLANK_FEATURE) | (F.col("category") == majority_category)
    )
    model = lookup(pruned_counts, priors, ["category"]).select(
        "clue", "category", "prior", feature_weight.alias("evidence")
    )

    # Round so that floating-point summation order cannot break ties. Ties go to the category that sorts first.
    neg_log_posterior = F.round(-F.log(F.max("prior")) - F.sum("evidence"), 9)
    return (
        lookup(
            _extract_features(products).select("product_id", "clue"),
            model,
            ["clue"],
            "inner",
        )
        .groupBy("product_id", "category")
        .agg(neg_log_posterior.alias("doubt"))
        .groupBy("product_id")
        .agg(
            F.min_by("category", F.struct("doubt", "category")).alias(
                "predicted_category"
            )
        )
    )


def _extract_features(products: DataFrame) -> DataFrame:
    """Return one row per product and feature: distinct name tokens, the log2 price band and the blank feature."""
    tokens = F.split(F.lower("product_name"), r"[^\p{L}\p{M}\p{N}]+")
    price_band = F.concat(F.lit("$"), F.round(F.log2("price")).cast("int"))
    features = F.array_union(tokens, F.array(price_band, F.lit(_BLANK_FEATURE)))
    return products.select(
        "product_id", "category", F.explode(features).alias("clue")
    ).where(F.isnotnull("clue"))
