"""Forecast daily units per category from calendar seasonality and each category's recent demand level."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import zero_if_null
from starload.operators.rows import union_all
from starload.schema import DATE_DIM
from starload.sources.locations import read_table
from starload.sources.scratch import materialize
from starload.star import read_dated_facts

# Half-life of the exponential decay weights used to estimate each category's level.
_HALF_LIFE_DAYS = 120


def category_demand_forecast(
    spark: SparkSession,
    location: str,
    start: date = date(2026, 11, 1),
    end: date = date(2026, 11, 30),
) -> DataFrame:
    """Return forecast and actual daily units per category from ``start`` to ``end``.

    The forecast is the category's level times a seasonal index (weekday, month and holiday), both fitted on
    facts before ``start``. Units are square-root transformed, which dampens rare bulk orders and makes the
    model predict a typical day rather than the mean.
    """
    daily_units = materialize(
        read_dated_facts(spark, location, "category")
        .where(F.col("full_date") <= end)
        .groupBy("category", "full_date")
        .agg(zero_if_null(F.sum("quantity_sold")).alias("units"))
    )
    is_past = F.col("full_date") < start
    history = daily_units.where(is_past).withColumn(
        "demand", F.sqrt(F.greatest("units", F.lit(0)))
    )
    seasonal_index = _fit_seasonal_index(
        history, read_table(spark, location, DATE_DIM), start, end
    )

    weight = F.pow(0.5, F.datediff(F.lit(start), "full_date") / _HALF_LIFE_DAYS)
    weighted_index_sum = (
        seasonal_index.where(is_past).agg(F.sum(weight * F.col("index"))).first()[0]
    )
    forecasts = (
        history.groupBy("category")
        .agg(
            zero_if_null(
                F.try_divide(F.sum(weight * F.col("demand")), F.lit(weighted_index_sum))
            ).alias("level")
        )
        .withColumn("full_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(seasonal_index, "full_date")
        .select(
            "category",
            "full_date",
            F.pow(F.col("level") * F.col("index"), 2).alias("forecast"),
        )
    )
    return (
        union_all([forecasts, daily_units.where(~is_past)])
        .groupBy("category", F.col("full_date").alias("sale_date"))
        .agg(
            zero_if_null(F.sum("units")).alias("actual_units"),
            F.round(F.max("forecast"), 4).alias("forecast_units"),
        )
        .where(F.isnotnull("forecast_units"))
    )


def _fit_seasonal_index(
    history: DataFrame, date_dim: DataFrame, start: date, end: date
) -> DataFrame:
    """Fit a Poisson regression over all categories and return the daily ``index`` from the first sale to ``end``."""
    daily_totals = history.groupBy("full_date").agg(F.sum("demand").alias("label"))
    date_spine = materialize(
        history.agg(
            F.explode(F.sequence(F.min("full_date"), F.lit(end))).alias("full_date")
        )
        .join(date_dim.select("full_date", "is_holiday"), "full_date", "left")
        .join(daily_totals, "full_date", "left")
        .fillna({"is_holiday": False, "label": 0.0})
    )
    if date_spine.where(F.col("label") > 0).isEmpty():
        return date_spine.select("full_date", F.lit(1.0).alias("index"))

    indicators = {
        **{
            f"weekday_{weekday}": F.weekday("full_date") == weekday
            for weekday in range(7)
        },
        **{f"month_{month}": F.month("full_date") == month for month in range(1, 13)},
    }
    assembler = VectorAssembler(
        inputCols=[*indicators, "is_holiday"], outputCol="features"
    )
    examples = assembler.transform(date_spine.withColumns(indicators))
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=1e-3, predictionCol="index"
    )
    return (
        regression.fit(examples.where(F.col("full_date") < start))
        .transform(examples)
        .select("full_date", "index")
    )
