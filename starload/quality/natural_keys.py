"""Jobs that compare the staged natural keys and their attributes with each other and with the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import join_labels, loose_key
from starload.operators.joins import lookup, lookup_all
from starload.operators.rows import distinct_rows, latest_by_key, union_all
from starload.plans.dimensions import SOURCE_COLUMNS
from starload.schema import (
    CONTACT_DETAILS,
    CUSTOMER_DIM,
    PAYMENT_METHOD_DIM,
    STAGED_SALES,
    TEXT_DIMENSIONS,
)
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import materialize, new_scratch_path

_ENTITIES = dict(
    zip(("customer", "product", "store", "payment", "promotion"), TEXT_DIMENSIONS)
)
_KEY_COLUMNS = [spec.natural_key for spec in TEXT_DIMENSIONS]
_QUALIFIED_KEY = ["column_name", "natural_key"]


def dimension_key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged natural keys that have conflicting raw attribute values."""
    staged = read_table(spark, location, STAGED_SALES)
    versions = union_all(
        distinct_rows(
            staged.where(F.isnotnull(spec.natural_key)),
            SOURCE_COLUMNS[spec],
            count_as="rows",
        ).select(
            F.lit(entity).alias("dimension"),
            F.col(spec.natural_key).alias("natural_key"),
            "rows",
        )
        for entity, spec in _ENTITIES.items()
    )
    return (
        versions.groupBy("dimension", "natural_key")
        .agg(
            F.count("*").alias("versions"),
            F.sum("rows").alias("staged_rows"),
            F.max("rows").alias("top_version_rows"),
        )
        .where(F.col("versions") > 1)
    )


def payment_provider_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Classify each staged (payment type, provider) pair as ``stored``, ``conflict``, ``new`` or ``no_type``."""
    pairs = distinct_rows(
        read_table(spark, location, STAGED_SALES),
        ["payment_type", "provider"],
        "staged_rows",
    )
    methods = read_table(spark, location, PAYMENT_METHOD_DIM).withColumnRenamed(
        "provider", "stored_provider"
    )
    status = (
        F.when(F.isnull("payment_type"), "no_type")
        .when(F.isnull("payment_method_id"), "new")
        .when(F.equal_null("provider", "stored_provider"), "stored")
        .otherwise("conflict")
    )
    return lookup(pairs, methods, ["payment_type"]).select(
        *pairs.columns, status.alias("status")
    )


def _read_stored_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return ``column_name``, ``natural_key``, ``loose_key`` and ``id`` for each row of the text-keyed dimensions."""
    return union_all(
        read_table(spark, location, spec)
        .select(
            F.lit(spec.natural_key),
            spec.natural_key,
            loose_key(spec.natural_key),
            spec.id_column,
        )
        .toDF(*_QUALIFIED_KEY, "loose_key", "id")
        for spec in TEXT_DIMENSIONS
    )


def _find_unmatched_keys(staged: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return staged keys not in ``stored_keys``, with their ``staged_rows``, ``first_load_date`` and ``loose_key``."""
    return (
        staged.unpivot("load_date", _KEY_COLUMNS, *_QUALIFIED_KEY)
        .where(F.isnotnull("natural_key"))
        .groupBy(*_QUALIFIED_KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.min("load_date").alias("first_load_date"),
        )
        .join(stored_keys, _QUALIFIED_KEY, "left_anti")
        .withColumn("loose_key", loose_key("natural_key"))
    )


def lookup_misses(spark: SparkSession, location: str) -> DataFrame:
    """Return staged keys missing from their dimension, suggesting matches that differ only in case or spacing."""
    stored_keys = _read_stored_keys(spark, location)
    variants = stored_keys.groupBy("column_name", "loose_key").agg(
        F.count("*").alias("loose_matches"), F.min("id").alias("suggested_id")
    )
    misses = _find_unmatched_keys(
        read_table(spark, location, STAGED_SALES), stored_keys
    )
    return (
        misses.join(variants, ["column_name", "loose_key"], "left")
        .drop("loose_key")
        .fillna({"loose_matches": 0})
    )


def standardize_staged_keys(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Standardize staged keys so that differences in case or surrounding spaces do not create new dimension rows.

    An unmatched key is replaced by its stored variant with the smallest id, falling back to its most frequent
    staged variant. Writes a ``staged_sales`` snapshot that is ready to load and returns the keys of each row;
    ``respelt_columns`` lists the columns that were changed.
    """
    staged = read_table(spark, location, STAGED_SALES)
    stored_keys = _read_stored_keys(spark, location)
    unmatched = materialize(_find_unmatched_keys(staged, stored_keys))
    precedence = F.struct(F.isnull("id"), "id", -F.col("staged_rows"), "natural_key")
    canonical = (
        union_all([stored_keys, unmatched])
        .groupBy("column_name", "loose_key")
        .agg(F.min_by("natural_key", precedence).alias("spelling"))
    )
    # Keep the lookup tables small by joining only the changed keys to the sales.
    changes = materialize(
        lookup(unmatched, canonical, ["column_name", "loose_key"]).where(
            "spelling != natural_key"
        )
    )
    lookup_tables = {
        name: changes.where(F.col("column_name") == name)
        .select("natural_key", "spelling")
        .toDF(name, f"new_{name}")
        for name in _KEY_COLUMNS
    }
    changed_columns = join_labels(
        *(F.when(F.isnotnull(f"new_{name}"), name) for name in _KEY_COLUMNS)
    )
    standardized = (
        lookup_all(staged, lookup_tables)
        .withColumns({name: F.coalesce(f"new_{name}", name) for name in _KEY_COLUMNS})
        .select(*staged.columns, changed_columns.alias("respelt_columns"))
    )
    snapshot = write_snapshot(
        standardized,
        output or new_scratch_path(spark, "standardized"),
        STAGED_SALES.name,
    )
    return snapshot.select("line_id", *_KEY_COLUMNS, "respelt_columns")


def customer_dim_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return the contact details that differ between each customer's dimension row and latest staged row."""
    staged = read_table(spark, location, STAGED_SALES).select(
        "email", "line_id", *CONTACT_DETAILS
    )
    latest = latest_by_key(staged, ["email"], ["line_id"]).alias("staged")
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"stored.{name}").alias("stored_value"),
            F.col(f"staged.{name}").alias("staged_value"),
        )
        for name in CONTACT_DETAILS
    )
    return (
        read_table(spark, location, CUSTOMER_DIM)
        .alias("stored")
        .join(latest, "email")
        .select("customer_id", F.inline(F.array(*comparisons)))
        .where(~F.equal_null("stored_value", "staged_value"))
    )
