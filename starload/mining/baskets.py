"""Market basket analysis. Baskets of all sizes are included, and each product is counted once per basket."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import safe_divide
from starload.operators.joins import lookup, lookup_all
from starload.operators.pairs import (
    MAX_SMALL_GROUP_SIZE,
    collect_small_groups,
    find_frequent_pairs,
    split_groups_by_size,
)
from starload.operators.rows import distinct_rows, union_all
from starload.sources.scratch import materialize, materialize_and_count
from starload.star import BASKET_KEY, basket_lines


def basket_product_pairs(
    spark: SparkSession,
    location: str,
    min_baskets: int = 3,
    small_basket: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    baskets = split_groups_by_size(
        basket_lines(spark, location), BASKET_KEY, small_basket
    )
    pairs = materialize(
        find_frequent_pairs(baskets, min_baskets).counts.withColumnRenamed(
            "groups", "baskets"
        )
    )

    support = distinct_rows(baskets.members(), ["item"], count_as="baskets")
    support_lookups = {
        f"item_{side}": support.toDF(f"item_{side}", f"baskets_{side}") for side in "ab"
    }
    return lookup_all(pairs, support_lookups).select(
        F.col("item_a").alias("product_id_a"),
        F.col("item_b").alias("product_id_b"),
        "baskets",
        safe_divide("baskets", "baskets_a").alias("confidence_a"),
        safe_divide("baskets", "baskets_b").alias("confidence_b"),
        (
            safe_divide("baskets", "baskets_a")
            * safe_divide(F.lit(baskets.count()), "baskets_b")
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    location: str,
    min_baskets: int = 5,
    small_basket: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return all itemsets of two or more products found in at least ``min_baskets`` baskets, as bundle candidates.

    Itemsets are extended one product at a time, as in Eclat (Zaki, 2000): two frequent itemsets that differ only
    in their last product are counted as a pair within the baskets that contain their common prefix.
    """
    group_key = ["prefix", *BASKET_KEY]
    itemset_key = ["prefix", "item_a", "item_b"]
    levels = []
    groups = split_groups_by_size(
        basket_lines(spark, location).withColumn("prefix", F.lit("")),
        group_key,
        small_basket,
    )
    for set_size in count(2):
        counts, occurrences = find_frequent_pairs(groups, min_baskets, scope=["prefix"])
        frequent_sets, set_count = materialize_and_count(
            counts.withColumnRenamed("groups", "baskets")
        )
        levels.append(frequent_sets.withColumn("set_size", F.lit(set_size)))
        if (
            set_count <= set_size
        ):  # A frequent itemset of size k + 1 needs k + 1 frequent subsets of size k.
            break
        members = lookup(occurrences, frequent_sets, itemset_key, "left_semi").select(
            F.concat("prefix", "item_a", F.lit(",")).alias("prefix"),
            *BASKET_KEY,
            F.col("item_b").alias("item"),
        )
        # Groups only shrink from level to level, so skip the size check once no large groups remain.
        groups = (
            collect_small_groups(members, group_key)
            if groups.large is None
            else split_groups_by_size(members, group_key, small_basket)
        )
    product_ids = F.concat("prefix", "item_a", F.lit(","), "item_b").alias(
        "product_ids"
    )
    return union_all(levels).select(product_ids, "set_size", "baskets")
