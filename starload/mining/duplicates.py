"""Detection of related dimension rows that exact-key matching misses: near-duplicate products and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.edits import explode_edit_positions
from starload.functions.text import loose_key, phone_key
from starload.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from starload.operators.joins import lookup
from starload.operators.pairs import generate_pairs
from starload.schema import CUSTOMER_DIM, PRODUCT_DIM
from starload.sources.locations import read_table
from starload.sources.scratch import materialize


def near_duplicate_products(spark: SparkSession, location: str) -> DataFrame:
    """Return all product pairs whose names are within edit distance 1, ignoring case and surrounding spaces.

    Products are blocked by full name and by the prefix and suffix around each edit position. All names in a
    block match each other, which avoids generating unnecessary candidate pairs. Blocking keys are hashed, so
    the edit distance is verified at the end.
    """
    name = F.col("name")
    products = read_table(spark, location, PRODUCT_DIM).select(
        "product_id", loose_key("product_name").alias("name")
    )
    item = F.struct("product_id", name).alias("item")
    name_blocks = products.select(
        F.xxhash64(name).alias("group"), F.col("product_id").alias("variant"), item
    )
    edit_blocks = explode_edit_positions(products, name).select(
        F.xxhash64("head", "tail"), F.xxhash64(name), item
    )
    members = name_blocks.union(edit_blocks)
    candidate_blocks = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("group_size"),
            (F.min("variant") < F.max("variant")).alias("varied"),
        )
        .where("varied")
    )
    return (
        generate_pairs(
            materialize(
                lookup(members, materialize(candidate_blocks), ["group"], "inner")
            ),
            ["group"],
        )
        .select(
            F.col("item_a.product_id").alias("product_id_a"),
            F.col("item_b.product_id").alias("product_id_b"),
            F.levenshtein("item_a.name", "item_b.name").alias("distance"),
        )
        .where(F.col("distance") <= 1)
        .distinct()
    )


def customer_households(spark: SparkSession, location: str) -> DataFrame:
    """Group accounts into households, the connected components over shared phone numbers and normalized emails.

    ``household_id`` is the household's smallest customer id. Placeholder phones and blank emails are ignored.
    """
    customers = read_table(spark, location, CUSTOMER_DIM).withColumnRenamed(
        "customer_id", "item"
    )
    email_key = F.nullif(loose_key("email"), F.lit(""))
    match_keys = F.array(
        F.concat(F.lit("email:"), email_key),
        F.concat(F.lit("phone:"), phone_key("phone_number")),
    )
    customer_keys = customers.select(
        "item", F.explode(match_keys).alias("key")
    ).dropna()
    return customers.join(
        connected_components(build_edges_by_shared_key(customer_keys)), "item", "left"
    ).select(
        F.col("item").alias("customer_id"),
        F.coalesce("component", "item").alias("household_id"),
        F.coalesce("component_size", F.lit(1)).alias("household_size"),
    )
