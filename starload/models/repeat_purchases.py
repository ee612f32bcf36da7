"""Predict repeat purchases from historical customer snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.scratch import materialize_and_measure
from starload.star import daily_customer_spend

_HORIZON_MONTHS = 3
# Training snapshots are taken this many months before the cutoff.
_TRAINING_LAGS = (3, 6, 9, 12)


def repeat_purchase_model(
    spark: SparkSession, location: str, cutoff: date = date(2026, 9, 1)
) -> DataFrame:
    """Return each customer's probability of buying in the three months from ``cutoff``, with the actual outcome.

    A logistic regression is trained on earlier snapshots whose label windows end by ``cutoff``, which prevents
    data leakage. Falls back to the smoothed base rate unless the training data contains both classes.
    """
    is_training = F.col("lag") > 0
    snapshots, counts = materialize_and_measure(
        _build_snapshots(daily_customer_spend(spark, location), cutoff),
        examples=F.count_if(is_training),
        buyers=F.count_if(is_training & F.col("bought_again")),
    )
    if 0 < counts["buyers"] < counts["examples"]:
        examples = _with_features(snapshots).withColumn(
            "label", F.col("bought_again").cast("double")
        )
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="probability"
        )
        scored = regression.fit(examples.where(is_training)).transform(examples)
    else:
        scored = snapshots.withColumn(
            "probability", F.lit((counts["buyers"] + 1) / (counts["examples"] + 2))
        )
    return scored.where(~is_training).select(
        "customer_id",
        "purchase_days",
        "recency_days",
        "bought_again",
        F.round("probability", 6).alias("probability"),
    )


def _build_snapshots(daily_spend: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time customer features and ``bought_again`` labels for the cutoff and each training lag."""
    as_of = F.add_months(F.lit(cutoff), -F.col("lag"))
    age_days = F.when(F.col("full_date") < as_of, F.datediff(as_of, "full_date"))
    return (
        daily_spend.withColumn("lag", F.explode(F.lit([0, *_TRAINING_LAGS])))
        .where(F.col("full_date") < F.add_months(as_of, _HORIZON_MONTHS))
        .groupBy("customer_id", "lag")
        .agg(
            F.count(age_days).alias("purchase_days"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(age_days <= 91).alias("days_last_quarter"),
            F.count_if(age_days <= 365).alias("days_last_year"),
            F.bool_or(age_days.isNull()).alias("bought_again"),
        )
        .where(F.col("purchase_days") > 0)
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    count_cols = (
        "purchase_days",
        "recency_days",
        "tenure_days",
        "days_last_quarter",
        "days_last_year",
    )
    missed_purchases = (
        F.col("recency_days") * F.col("purchase_days") / F.col("tenure_days")
    )
    features = {
        **{f"log_{name}": F.log1p(name) for name in count_cols},
        "log_missed_purchases": F.log1p(missed_purchases),
        "same_season": (F.col("lag") % 12 == 0).cast("double"),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        snapshots.withColumns(features)
    )
