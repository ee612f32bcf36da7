"""Find connected components of ids that are transitively linked by shared keys."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup, lookup_all
from starload.operators.pairs import symmetrize_pairs
from starload.sources.scratch import materialize, materialize_and_count


def build_edges_by_shared_key(item_keys: DataFrame) -> DataFrame:
    """Connect each ``item`` to the smallest item with the same ``key``, using n - 1 edges instead of all pairs."""
    bounds = item_keys.groupBy("key").agg(
        F.min("item").alias("item_a"), F.max("item").alias("_last")
    )
    min_items = materialize(bounds.where("item_a < _last").drop("_last"))
    edges = lookup(item_keys, min_items, ["key"], "inner").selectExpr(
        "item_a", "item AS item_b"
    )
    return edges.where("item_a < item_b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``item`` in the edges (``item_a``, ``item_b``).

    A component's id is its smallest item. Uses randomized contraction (Bögeholz, Brand and Todor, 2020):
    each randomized iteration merges a constant fraction of the items into their neighbors, so even a long
    chain takes only a logarithmic number of iterations over a shrinking edge set.
    """
    edges, mappings = materialize(edges), []
    for seed in count():
        representatives = _choose_representatives(edges, seed)
        mappings.append(representatives)
        endpoint_lookups = {
            name: representatives.toDF(name, f"{name}_leader")
            for name in ("item_a", "item_b")
        }
        contracted = lookup_all(edges, endpoint_lookups).where(
            F.col("item_a_leader") != F.col("item_b_leader")
        )
        endpoints = [
            func("item_a_leader", "item_b_leader") for func in (F.least, F.greatest)
        ]
        edges, edge_count = materialize_and_count(
            contracted.select(*endpoints).toDF(*endpoint_lookups).distinct()
        )
        if not edge_count:
            break

    roots = mappings.pop()
    while mappings:
        roots = _update_representatives(mappings.pop(), roots)
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("item").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(roots, components, ["leader"]).drop("leader")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each item's representative: the minimum by rank among the item and its neighbors.

    Even seeds rank by item value, which contracts a star centered on its smallest item in one iteration. Odd
    seeds rank by a pseudo-random hash, which avoids slow convergence on chains of ascending items.
    """
    item_rank, neighbor_rank = (
        F.xxhash64(F.lit(seed), c) if seed % 2 else F.col(c)
        for c in ("item", "partner")
    )
    candidate = F.when(neighbor_rank < item_rank, F.col("partner")).otherwise(
        F.col("item")
    )
    representative = F.min_by(candidate, F.least(item_rank, neighbor_rank))
    return materialize(
        symmetrize_pairs(edges).groupBy("item").agg(representative.alias("leader"))
    )


def _update_representatives(representatives: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each item's representative with its root from later iterations, if it has one."""
    joined = lookup(representatives, roots.toDF("leader", "_next"), ["leader"])
    return joined.select("item", F.coalesce("_next", "leader").alias("leader"))
