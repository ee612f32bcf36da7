"""Robust Mahalanobis distances per group, using the minimum covariance determinant (MCD) estimator.

MCD estimates the mean and covariance from the most concentrated fraction of a group's points, so outliers cannot
mask themselves by inflating the covariance. Fitting starts from the medians and iterates concentration steps
(Rousseeuw and Van Driessen, 1999): compute all distances, select the nearest points, and re-estimate. Ridge
regularization keeps the covariance invertible when most points share a value (Boudt et al., 2020).

Each step is a single aggregation over all points in all groups. Moments are aggregated into narrow distance bins,
which avoids sorting the points and lets skewed groups benefit from map-side partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.frames import materialize_and_cleanup, materialize_with_metrics
from starload.operators.joins import lookup
from starload.operators.rows import union_all
from starload.sources.scratch import delete_materialized

# Approximate relative width of each squared-distance bin.
_DISTANCE_BIN_WIDTH = 0.02
# A group has converged once a step reduces its log-determinant by less than this tolerance.
_MIN_IMPROVEMENT = 0.01


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom (Wilson and Hilferty, 1931)."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def fit_robust_covariance(
    points: DataFrame, noise_floor: Sequence[float], support: float
) -> DataFrame:
    """Fit a robust mean and covariance per ``group`` to the feature vectors in the array column ``x``.

    ``noise_floor`` is the standard deviation of each feature that is always treated as normal, and ``support`` is
    the fraction of points used for each estimate. Iterates until every group has converged.
    """
    num_dims = len(noise_floor)
    iterations = []
    estimates = _start(points, noise_floor)
    while True:
        estimates, metrics = materialize_with_metrics(
            estimates, unsettled=F.count_if(~F.col("settled"))
        )
        iterations.append(estimates)
        if not metrics["unsettled"]:
            break
        estimates = _run_concentration_step(
            lookup(points, estimates.where("NOT settled"), ["group"], "inner"),
            noise_floor,
            support,
        )

    # Apply a consistency correction: trimming a normal distribution shrinks its variance by a known factor.
    scaled_cutoff = chi_square_quantile(support, num_dims) / (num_dims + 2)
    correction = math.sqrt(
        support
        / _wilson_hilferty_distribution(num_dims + 2).cdf(scaled_cutoff ** (1 / 3))
    )
    factor = F.transform("factor", lambda entry: entry * correction).alias("factor")
    fitted = materialize_and_cleanup(
        union_all(iterations)
        .where("settled")
        .select("group", "center", factor)
        .hint("rebalance")
    )
    delete_materialized(*iterations)
    return fitted


def with_squared_distance(df: DataFrame, num_dims: int) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance of ``x`` under the estimate in the same row."""
    residuals = [
        f"(x[{i}] - center[{i}]{''.join(f' - factor[{_triangular_index(i, j)}] * z{j}' for j in range(i))})"
        f" / factor[{_triangular_index(i, i)}] AS z{i}"
        for i in range(num_dims)
    ]
    sum_of_squares = " + ".join(f"z{i} * z{i}" for i in range(num_dims))
    return df.selectExpr(
        "*", *residuals, f"{sum_of_squares} AS squared_distance"
    ).select(*df.columns, "squared_distance")


def _triangular_index(i: int, j: int) -> int:
    return i * (i + 1) // 2 + j


def _lower_triangle(num_dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(num_dims) for j in range(i + 1)]


def _start(points: DataFrame, noise_floor: Sequence[float]) -> DataFrame:
    """Initialize each group's estimate from its medians and interquartile ranges."""
    axes = range(len(noise_floor))
    normal_iqr = 2 * NormalDist().inv_cdf(0.75)
    quartiles = [
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in axes
    ]
    scales = [
        F.hypot((quartiles[i][2] - quartiles[i][0]) / normal_iqr, F.lit(noise_floor[i]))
        for i in axes
    ]
    return points.groupBy("group").agg(
        F.array(*(quartiles[i][1] for i in axes)).alias("center"),
        F.array(
            *(
                scales[i] if i == j else F.lit(0.0)
                for i, j in _lower_triangle(len(noise_floor))
            )
        ).alias("factor"),
        F.lit(math.inf).alias("log_determinant"),
        F.lit(False).alias("settled"),
    )


def _run_concentration_step(
    points_with_estimates: DataFrame, noise_floor: Sequence[float], support: float
) -> DataFrame:
    """Re-estimate each group from its nearest points. ``factor`` is the Cholesky factor of their covariance."""
    axes = range(len(noise_floor))
    index_pairs = _lower_triangle(len(noise_floor))
    moments = {f"m{i}": f"x[{i}]" for i in axes} | {
        f"m{i}_{j}": f"x[{i}] * x[{j}]" for i, j in index_pairs
    }
    distance_bins = (
        with_squared_distance(points_with_estimates, len(noise_floor))
        .groupBy(
            "group",
            F.floor(F.log1p("squared_distance") / _DISTANCE_BIN_WIDTH).alias("ring"),
        )
        .agg(
            F.count("*").alias("points"),
            F.max("log_determinant").alias("before"),
            *(F.expr(f"avg({moment}) AS {name}") for name, moment in moments.items()),
        )
    )
    # These windows process only one row per bin. The bin at the support cutoff gets a partial weight.
    group_window = Window.partitionBy("group")
    preceding_count = F.sum("points").over(group_window.orderBy("ring")) - F.col(
        "points"
    )
    weight = F.least(
        "points",
        F.greatest(
            support * F.sum("points").over(group_window) - preceding_count, F.lit(0)
        ),
    )
    means = (
        distance_bins.withColumn("weight", weight)
        .groupBy("group")
        .agg(
            F.max("before").alias("before"),
            *(F.expr(f"sum(weight * {m}) / sum(weight) AS {m}") for m in moments),
        )
    )

    def build_cholesky_expr(i: int, j: int) -> str:
        residual = f"m{i}_{j} - m{i} * m{j}" + "".join(
            f" - l{i}_{k} * l{j}_{k}" for k in range(j)
        )
        return (
            f"sqrt(greatest({residual}, 0) + {noise_floor[i] ** 2:e})"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )

    factored = means.selectExpr(
        "*", *(f"{build_cholesky_expr(i, j)} AS l{i}_{j}" for i, j in index_pairs)
    )
    return factored.selectExpr(
        "group",
        f"array({', '.join(f'm{i}' for i in axes)}) AS center",
        f"array({', '.join(f'l{i}_{j}' for i, j in index_pairs)}) AS factor",
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in axes)}) AS log_determinant",
        f"log_determinant > before - {_MIN_IMPROVEMENT} AS settled",
    )
