"""Product recommendations based on communities in the customer-product purchase graph.

Communities are detected by label propagation (Barber and Clark, 2009). This takes a few aggregations
and avoids pairwise customer-product and product-product comparisons.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.measures import zero_if_null
from starload.operators.joins import lookup, lookup_all
from starload.operators.ordering import number_rows, running_total
from starload.operators.rows import distinct_rows
from starload.session import map_concurrently
from starload.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_measure,
)
from starload.star import read_dated_facts

# Weight of the global popularity prior in each community's ranking, as a pseudo-count of purchases.
_PRIOR_PURCHASES = 50
_RANKS_PER_ROW = 1024


def product_recommendations(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2026, 9, 1),
    places: int = 10,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Recommend the top ``places`` products that each customer had not bought before ``cutoff``.

    Only facts before ``cutoff`` are used. ``score`` is the product's smoothed share of purchases in the customer's
    community. Communities are refined until an iteration improves modularity by no more than ``tolerance``.
    """
    facts = (
        read_dated_facts(spark, location)
        .where(F.col("full_date") < cutoff)
        .select("customer_id", "product_id")
        .dropna()
    )
    purchases, metrics = materialize_and_measure(
        distinct_rows(facts, facts.columns, count_as="lines"),
        lines=zero_if_null(F.sum("lines")),
    )
    communities = detect_customer_communities(purchases, metrics["lines"], tolerance)
    candidates = _generate_candidates(purchases, communities, metrics["lines"], places)

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .where(F.col("place") <= places)
    )


def detect_customer_communities(
    purchases: DataFrame, total_lines: int, tolerance: float
) -> DataFrame:
    """Assign each customer a community label (``taste``) by bipartite label propagation.

    Each customer starts with a unique label, then product and customer labels are updated alternately.
    Modularity is the share of within-community purchases above that expected by chance. It never decreases
    and is bounded by 1, so the loop terminates for any positive ``tolerance``.
    """

    def compute_volumes(key: str) -> DataFrame:
        return materialize(purchases.groupBy(key).agg(F.sum("lines").alias("volume")))

    customers, products = map_concurrently(
        purchases.sparkSession, compute_volumes, ["customer_id", "product_id"]
    )
    labeled_customers = customers.withColumn("taste", F.col("customer_id"))
    modularity = 0.0
    previous_labels = []
    while True:
        labeled_products, _ = _propagate_labels(
            purchases, products, labeled_customers, total_lines
        )
        labeled_customers, new_modularity = _propagate_labels(
            purchases, customers, labeled_products, total_lines
        )
        delete_materialized(labeled_products, *previous_labels)
        if new_modularity - modularity <= tolerance:
            return labeled_customers
        modularity = new_modularity
        previous_labels = [labeled_customers]


def _propagate_labels(
    purchases: DataFrame, nodes: DataFrame, neighbors: DataFrame, total_lines: int
) -> tuple[DataFrame, float]:
    """Assign each node the neighboring label with the most purchases above those expected by chance.

    ``nodes`` and ``neighbors`` must each have their id as the first column and a purchase ``volume`` column.
    Returns the labeled nodes and the resulting modularity.
    """
    node_key = nodes.columns[0]
    neighbor_key = neighbors.columns[0]
    label_weights = materialize(
        lookup(purchases, neighbors.select(neighbor_key, "taste"), [neighbor_key])
        .groupBy(node_key, "taste")
        .agg(F.sum("lines").alias("lines"))
    )
    volumes = {
        "taste": neighbors.groupBy("taste").agg(F.sum("volume").alias("taste_volume")),
        node_key: nodes.select(node_key, "volume"),
    }
    label_score = F.col("lines") - F.try_divide(
        "taste_volume", F.lit(total_lines)
    ) * F.col("volume")
    labeled_nodes, metrics = materialize_and_measure(
        lookup_all(label_weights, volumes)
        .groupBy(node_key, "volume")
        .agg(
            F.max_by("taste", F.struct(label_score, "taste")).alias("taste"),
            F.max(label_score).alias("surplus"),
        ),
        surplus=zero_if_null(F.sum("surplus")),
    )
    delete_materialized(label_weights)
    return labeled_nodes, metrics["surplus"] / max(total_lines, 1)


def _generate_candidates(
    purchases: DataFrame, communities: DataFrame, total_lines: int, places: int
) -> DataFrame:
    """Return scored candidates guaranteed to include each customer's top ``places`` unpurchased products.

    For a customer who has bought n products, these are within the top n + ``places`` of the community ranking or
    the global ranking. Candidates from the global ranking are scored as if the community had never bought them.
    """
    prior = F.try_divide(F.sum("lines") * _PRIOR_PURCHASES, F.lit(total_lines)).alias(
        "weight"
    )
    global_ranks = number_rows(
        purchases.groupBy("product_id").agg(prior),
        "rank",
        [F.desc("weight"), "product_id"],
    )
    community_counts = materialize(
        lookup(purchases, communities, ["customer_id"])
        .groupBy("taste", "product_id")
        .agg(F.sum("lines").alias("lines"))
    )
    smoothed = F.col("weight") + F.col("lines")
    weighted = lookup(
        community_counts, global_ranks.drop("rank"), ["product_id"]
    ).withColumn("weight", smoothed)
    ranked = running_total(
        weighted, "lines", [F.desc("weight"), "product_id"], group_by=["taste"]
    )
    community_ranks = ranked.select(
        "taste", F.col("running_count").alias("rank"), "product_id", "weight"
    )

    community_totals = communities.groupBy("taste").agg(
        (F.sum("volume") + _PRIOR_PURCHASES).alias("all_weight")
    )
    depths = purchases.groupBy("customer_id").agg(
        (F.count("*") + places).alias("depth")
    )
    slots = materialize(
        _explode_ranks(
            lookup(communities, community_totals, ["taste"]).join(depths, "customer_id")
        )
    )
    candidates = lookup(slots, community_ranks, ["taste", "rank"], "inner").unionByName(
        lookup(slots, global_ranks, ["rank"], "inner")
    )
    return candidates.select(
        "customer_id",
        "product_id",
        (F.col("weight") / F.col("all_weight")).alias("score"),
    )


def _explode_ranks(customers: DataFrame) -> DataFrame:
    """Explode each row into ranks 1 to ``depth``, repartitioning large ranges in chunks to avoid skew."""
    first_rank = F.col("first_rank")
    return (
        customers.withColumn(
            "first_rank",
            F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW))),
        )
        .repartition("customer_id", first_rank)
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    first_rank, F.least(first_rank + _RANKS_PER_ROW - 1, "depth")
                )
            ),
        )
        .select("customer_id", "taste", "all_weight", "rank")
    )
