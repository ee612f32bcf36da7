"""Weighted PageRank over the product co-purchase graph, with edges weighted by the number of shared baskets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import zero_if_null
from starload.operators.joins import repeated_lookup
from starload.operators.pairs import (
    MAX_SMALL_GROUP_SIZE,
    ItemGroups,
    symmetrize_pairs,
    count_partners,
    split_groups_by_size,
)
from starload.operators.rows import distinct_rows, union_all
from starload.session import map_concurrently
from starload.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_measure,
)
from starload.star import BASKET_KEY, basket_lines

MatVecOperator = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500


def product_copurchase_rank(
    spark: SparkSession,
    location: str,
    damping: float = 0.85,
    small_basket: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Compute each product's ``neighbours`` count and PageRank ``score`` to find anchor products. Scores sum to 1.

    With W the edge weights and D the weighted degrees, the scores are proportional to D x, where x solves
    (D - damping W) x = 1. The system is symmetric, so the conjugate gradient method solves it in a
    fraction of the passes that power iteration would need.
    """
    baskets = split_groups_by_size(
        basket_lines(spark, location), BASKET_KEY, small_basket
    )
    pairs = distinct_rows(
        baskets.small_pairs(), ["item_a", "item_b"], count_as="weight"
    )
    degrees = (
        baskets.members()
        .groupBy("item")
        .agg(F.sum(F.col("group_size") - 1.0).alias("degree"))
    )
    edges, degrees = map_concurrently(
        spark,
        materialize,
        [symmetrize_pairs(pairs), degrees.where(F.col("degree") > 0)],
    )

    with _weight_matrix_operator(edges, baskets) as matvec:
        solution, product_count = _solve_conjugate_gradient(degrees, matvec, damping)
    score = F.col("degree") * F.col("x") * (1 - damping) / product_count
    return solution.join(count_partners(baskets, edges), "item").select(
        F.col("item").alias("product_id"),
        F.col("partners").alias("neighbours"),
        score.alias("score"),
    )


@contextmanager
def _weight_matrix_operator(
    edges: DataFrame, baskets: ItemGroups
) -> Iterator[MatVecOperator]:
    """Yield a function that maps a vector v (``item``, ``value``) to the unsummed terms of W v (``item``, ``inflow``).

    Large baskets are not expanded into edges. Each of their products receives the basket total minus its own value.
    """
    with ExitStack() as stack:
        lookup_by_partner = stack.enter_context(repeated_lookup(edges, ["partner"]))

        def multiply_edges(vector: DataFrame) -> DataFrame:
            return lookup_by_partner(vector.toDF("partner", "value")).selectExpr(
                "item", "weight * value AS inflow"
            )

        if baskets.large is None:
            yield multiply_edges
            return
        lookup_by_item = stack.enter_context(repeated_lookup(baskets.large, ["item"]))
        lookup_by_basket = stack.enter_context(
            repeated_lookup(baskets.large, baskets.key)
        )

        basket_sums: list[DataFrame] = []

        def multiply_with_large_baskets(vector: DataFrame) -> DataFrame:
            delete_materialized(*basket_sums)
            item_values = lookup_by_item(vector)
            basket_sums[:] = [
                materialize(
                    item_values.groupBy(*baskets.key).agg(F.sum("value").alias("value"))
                )
            ]
            basket_terms = lookup_by_basket(*basket_sums)
            return (
                multiply_edges(vector)
                .union(basket_terms.select("item", "value"))
                .union(item_values.selectExpr("item", "-value"))
            )

        yield multiply_with_large_baskets


def _solve_conjugate_gradient(
    degrees: DataFrame, matvec: MatVecOperator, damping: float
) -> tuple[DataFrame, int]:
    """Solve (D - damping W) x = 1 by conjugate gradients, preconditioned with D, in one pass per iteration.

    Returns a DataFrame with ``item``, ``degree`` and ``x``, and the number of items.
    """
    degree, x, residual, direction, image = map(
        F.col, ("degree", "x", "residual", "direction", "image")
    )
    state = degrees.withColumns(
        {"x": F.lit(0.0), "residual": F.lit(1.0), "direction": 1 / degree}
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in state.columns if name != "item"
    ]
    image_agg = (F.max(degree * direction) - damping * F.sum("inflow")).alias("image")
    inner_products = {
        "items": F.count("*"),
        "error": zero_if_null(F.sum(residual * residual / degree)),
        "curvature": F.sum(direction * image),
        "overlap": F.sum(residual * image / degree),
        "image_norm": F.sum(image * image / degree),
    }
    error_threshold, previous_states = None, []
    for _ in range(_MAX_ITERATIONS):
        terms = union_all(
            [state, matvec(state.selectExpr("item", "direction AS value"))]
        )
        state, metrics = materialize_and_measure(
            terms.groupBy("item").agg(*passthrough_aggs, image_agg), **inner_products
        )
        delete_materialized(*previous_states)
        previous_states = [state]
        error_threshold = (
            metrics["error"] * _TOLERANCE**2
            if error_threshold is None
            else error_threshold
        )
        if metrics["error"] <= error_threshold:
            return state, metrics["items"]
        step_size = metrics["error"] / metrics["curvature"]
        next_error = (
            metrics["error"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["image_norm"]
        )
        next_residual = residual - step_size * image
        next_direction = (
            next_residual / degree + next_error / metrics["error"] * direction
        )
        state = state.withColumns(
            {
                "x": x + step_size * direction,
                "residual": next_residual,
                "direction": next_direction,
            }
        )
        if next_error <= error_threshold:
            return state, metrics["items"]
    raise RuntimeError(f"PageRank did not converge in {_MAX_ITERATIONS} steps")
