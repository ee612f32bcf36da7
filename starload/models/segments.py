"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.scratch import materialize_and_measure
from starload.star import customer_totals

Point = tuple[float, ...]

_FEATURES = ("spend_feature", "frequency_feature", "recency_feature")


def customer_segments(
    spark: SparkSession, location: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer with purchases to one of ``segments`` clusters, numbered from 0 by centroid spend.

    Recency is measured from the latest sale. Frequency and spend are log-transformed so that a few very large
    accounts do not dominate the clusters. All three features are standardized.
    """
    last_purchase_day = F.unix_date("last_purchase")
    totals, metrics = materialize_and_measure(
        customer_totals(spark, location), today=F.max(last_purchase_day)
    )
    recency = (F.lit(metrics["today"]) - last_purchase_day).cast("int")
    customers = totals.select(
        "customer_id", recency.alias("recency_days"), "purchase_days", "spend"
    )
    if metrics["today"] is None:
        return customers.withColumn("segment", F.lit(0))

    unscaled = (
        F.log1p(F.greatest("spend", F.lit(0))),
        F.log1p("purchase_days"),
        F.col("recency_days").cast("double"),
    )
    points = _standardize(customers.withColumns(dict(zip(_FEATURES, unscaled))))
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(points)
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
    centroids = _fill_empty_segments(
        points, [tuple(c.tolist()) for c in model.clusterCenters()], segments
    )
    return points.select(
        *customers.columns,
        _nearest_centroid(sorted(centroids))["segment"].alias("segment"),
    )


def _standardize(points: DataFrame) -> DataFrame:
    stats = points.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURES)
    ).first()
    z_scores = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURES, stats)
    )
    return points.withColumns(dict(zip(_FEATURES, z_scores)))


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""

    def squared_distance(centroid: Point) -> Column:
        return sum(
            F.pow(F.col(name) - value, 2) for name, value in zip(_FEATURES, centroid)
        )

    distances = (
        F.struct(squared_distance(c).alias("distance"), F.lit(i).alias("segment"))
        for i, c in enumerate(centroids)
    )
    return F.array_min(F.array(*distances))


def _fill_empty_segments(
    points: DataFrame, centroids: list[Point], segments: int
) -> list[Point]:
    """Reseed empty clusters one at a time with the point farthest from its nearest centroid."""
    while True:
        farthest = F.max(F.struct("nearest.distance", *_FEATURES))
        farthest_by_segment = dict(
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy("nearest.segment")
            .agg(farthest)
            .collect()
        )
        distance, *point = max(farthest_by_segment.values())
        centroids = [centroids[segment] for segment in farthest_by_segment]
        if len(centroids) == segments or distance == 0:
            return centroids
        centroids.append(tuple(point))
