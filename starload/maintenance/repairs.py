"""Load repairs: relinking early-arriving facts and rolling back bad deliveries."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.amounts import parse_quantity
from starload.functions.measures import add_sales_measures
from starload.operators.insert import insert_if_absent
from starload.operators.integrity import REASON, with_reject_reasons
from starload.operators.joins import lookup_all
from starload.operators.rows import union_all
from starload.operators.upsert import delete_rows, delete_and_insert
from starload.plans.facts import lookup_dimension_keys, with_natural_keys
from starload.plans.load import load_dimension, load_staged, mask_erased_customers
from starload.plans.warehouse import Warehouse
from starload.quality.deliveries import MAX_ERROR_RATE, validate_deliveries
from starload.schema import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FACT_KEY,
    LOAD_DATE,
    MEASURES,
    MONEY,
    PRODUCT_DIM,
    PROMOTION_DIM,
    SALE_KEY,
    SALES_FACT,
    STAGED_SALES,
    STAGING,
    STAR_TABLES,
    ColumnSpec,
    TableSpec,
)
from starload.session import map_concurrently, run_concurrently
from starload.sources.locations import read_table
from starload.sources.scratch import materialize, materialize_and_measure
from starload.sources.table import Table

_KEY_FIELDS = ",".join(
    f"{column.name}:{column.data_type}"
    for column in STAGING.columns
    if column.name in SALE_KEY
)

# The fact table extended with the staged line id and any natural keys that matched no dimension row. Both columns
# are stored in the fact table's own files but are not visible to other readers.
TRACEABLE_FACTS = SALES_FACT.with_column(ColumnSpec("line_id", "bigint")).with_column(
    ColumnSpec("unresolved", f"struct<{_KEY_FIELDS}>")
)


def _unresolved_keys() -> Column:
    keys = [
        F.when(F.isnull(id_column), F.col(key))
        for id_column, key in zip(FACT_KEY, SALE_KEY)
    ]
    fields = (key.alias(name) for key, name in zip(keys, SALE_KEY))
    return F.when(F.greatest(*map(F.isnotnull, keys)), F.struct(*fields))


def load_early_arriving_facts(staging: DataFrame, warehouse: Warehouse) -> None:
    """Append staged sales ahead of their dimension rows, keeping unresolved natural keys for ``relink_facts``."""
    dimensions = warehouse.dimensions()
    quantity = parse_quantity("quantity_sold").alias("quantity_sold")
    sales = mask_erased_customers(staging, dimensions[CUSTOMER_DIM]).select(
        "line_id", *SALE_KEY, quantity
    )
    facts = add_sales_measures(
        lookup_dimension_keys(sales, dimensions, clear_found=True)
    )
    incoming_facts = facts.withColumn("unresolved", _unresolved_keys()).select(
        *TRACEABLE_FACTS.value_names
    )
    insert_if_absent(
        incoming_facts,
        warehouse.table(TRACEABLE_FACTS),
        FACT_KEY,
        warehouse.rejects(SALES_FACT),
    )


def relink_facts(
    fact_table: Table, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Backfill the surrogate keys that can now be resolved and recompute the measures of the affected facts.

    Returns the ``sales_id`` and ``outcome`` of each affected fact: ``relinked``, or ``overflow`` if a measure
    would overflow its type, in which case the fact is left unchanged. No facts are added or removed.
    """
    stored_ids = F.struct(*FACT_KEY).alias("stored_ids")
    is_unresolved = F.isnotnull("unresolved")
    sales = (
        fact_table.read()
        .where(is_unresolved)
        .select("sales_id", "line_id", "quantity_sold", stored_ids, "unresolved.*")
    )
    merged_ids = {name: F.coalesce(f"stored_ids.{name}", name) for name in FACT_KEY}
    keyed_sales = lookup_dimension_keys(sales, dimensions, clear_found=True)
    resolved = keyed_sales.withColumns(merged_ids).drop("price", "discount_percentage")
    pricing_lookups = {
        "product_id": dimensions[PRODUCT_DIM].select("product_id", "price"),
        "promotion_id": dimensions[PROMOTION_DIM].select(
            "promotion_id", "discount_percentage"
        ),
    }
    priced = add_sales_measures(
        lookup_all(
            materialize(resolved.where(F.struct(*FACT_KEY) != F.col("stored_ids"))),
            pricing_lookups,
        )
    )
    validated = with_reject_reasons(
        priced.withColumn("unresolved", _unresolved_keys()).select(
            *fact_table.spec.names
        ),
        SALES_FACT,
    )
    updates, counts = materialize_and_measure(
        validated, fitting=F.count_if(F.isnull(REASON))
    )
    if counts["fitting"]:
        valid_updates = updates.where(F.isnull(REASON)).withColumns(
            {name: F.col(name).cast(MONEY) for name in MEASURES}
        )
        delete_and_insert(
            fact_table,
            valid_updates.select("sales_id"),
            valid_updates.drop(REASON),
            among=is_unresolved,
        )
    return updates.select(
        "sales_id",
        F.when(F.isnull(REASON), "relinked").otherwise("overflow").alias("outcome"),
    )


def relink_late_dimensions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the staged facts, then their late-arriving dimensions, and return the facts after relinking.

    Runs on a copy of the warehouse in the ``output`` directory. Facts with no newly resolved key are ``unchanged``.
    """
    staged = read_table(spark, location, STAGED_SALES)
    warehouse = Warehouse.changeable_copy_of(spark, location, output)
    fact_table = warehouse.table(TRACEABLE_FACTS)
    if fact_table.read().where(F.isnotnull("line_id")).isEmpty():
        load_early_arriving_facts(staged, warehouse)
    map_concurrently(
        spark,
        lambda dimension: load_dimension(staged, warehouse, dimension),
        DIMENSIONS,
    )
    dimensions = warehouse.dimensions()
    outcomes = relink_facts(fact_table, dimensions)
    appended = fact_table.read().where(F.isnotnull("line_id"))
    # Join the outcomes while the fact rows are still narrow, before looking up the string natural keys.
    enriched = with_natural_keys(
        _with_outcomes(appended, outcomes), dimensions, appended
    )
    return enriched.select("line_id", *SALE_KEY, "quantity_sold", *MEASURES, "outcome")


def _with_outcomes(facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each fact's ``outcome`` via a bitmap lookup, which stays small because a load assigns contiguous ids."""
    word_no = F.shiftright("sales_id", 6).alias("word_no")
    bit_mask = F.expr("shiftleft(1L, int(sales_id & 63))")
    outcome_names = ("relinked", "overflow")
    bitmap_aggs = (
        F.bit_or(F.when(F.col("outcome") == name, bit_mask)).alias(name)
        for name in outcome_names
    )
    bitmaps = materialize(outcomes.groupBy(word_no).agg(*bitmap_aggs))
    outcome = F.coalesce(
        *(
            F.when(F.col(name).bitwiseAND(bit_mask) != 0, name)
            for name in outcome_names
        ),
        F.lit("unchanged"),
    )
    return (
        facts.select("*", word_no)
        .join(bitmaps, "word_no", "left")
        .select(*facts.columns, outcome.alias("outcome"))
    )


def withdraw(
    warehouse: Warehouse,
    feed: DataFrame,
    load_dates: Collection[date],
    holidays: DataFrame | None = None,
) -> list[date]:
    """Roll back deliveries from a dated warehouse and return the affected load dates.

    Later deliveries may reference the withdrawn rows or have been deduplicated against them, so they are also
    deleted (facts before dimensions) and then reloaded from ``feed``. The withdrawn deliveries are removed from the
    delivery log last, so an interrupted rollback can be retried and rerunning a completed one is a no-op.
    """
    if not warehouse.dated:
        raise ValueError(
            "Only a dated warehouse knows which delivery brought which row"
        )
    delivery_log = warehouse.deliveries()
    load_date = F.col(LOAD_DATE.name)
    dates_in_run_order = [
        day
        for _, day in sorted(delivery_log.read().select("run_no", load_date).collect())
    ]
    affected_dates = list(
        dropwhile(lambda day: day not in load_dates, dates_in_run_order)
    )
    if not affected_dates:
        return []
    reload_dates = [day for day in affected_dates if day not in load_dates]
    reload_df = feed.where(load_date.isin(reload_dates))
    if missing := set(reload_dates) - {
        day for (day,) in reload_df.select(load_date).distinct().collect()
    }:
        raise ValueError(
            f"The feed lacks later deliveries that must be loaded again, such as that of {min(missing)}"
        )

    is_affected = load_date.isin(affected_dates)
    delete_rows(warehouse.table(SALES_FACT), is_affected)
    other_tables = [
        *map(warehouse.table, DIMENSIONS),
        *map(warehouse.rejects, STAR_TABLES),
    ]
    map_concurrently(
        warehouse.spark, lambda table: delete_rows(table, is_affected), other_tables
    )
    load_staged(reload_df, warehouse, holidays)
    delete_rows(delivery_log, load_date.isin(list(load_dates)))
    return affected_dates


def withdraw_deliveries(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the full backlog, roll back the deliveries that fail the quality gate, and return the changed facts.

    Runs on a copy of the warehouse in the ``output`` directory. Facts are grouped by load date, natural keys,
    quantity and measures. ``facts_before`` and ``facts_after`` are each group's counts before and after the rollback.
    """
    staged = read_table(spark, location, STAGED_SALES)
    warehouse = Warehouse.changeable_copy_of(spark, location, output, dated=True)
    failed_df = (
        validate_deliveries(staged, MAX_ERROR_RATE)
        .where("NOT passed")
        .select(LOAD_DATE.name)
    )
    _, failed_rows = run_concurrently(
        spark, lambda: load_staged(staged, warehouse), failed_df.collect
    )

    facts = warehouse.table(SALES_FACT).read()
    dimensions = warehouse.dimensions()
    is_affected = F.col(LOAD_DATE.name).isin(
        withdraw(warehouse, staged, [day for (day,) in failed_rows])
    )
    snapshots = {
        "facts_before": facts.where(is_affected),
        "facts_after": _restore_surrogate_keys(warehouse, dimensions, is_affected),
    }
    # Nearly all facts reload unchanged, so compare on surrogate keys and look up natural keys only for the differences.
    labelled = union_all(
        df.withColumn("state", F.lit(state)) for state, df in snapshots.items()
    )
    counts = [F.count_if(F.col("state") == state).alias(state) for state in snapshots]
    compared = labelled.groupBy(
        LOAD_DATE.name, *FACT_KEY, "quantity_sold", *MEASURES
    ).agg(*counts)
    changed_facts = with_natural_keys(
        materialize(compared.where("facts_before != facts_after")), dimensions
    )
    grouped = changed_facts.groupBy(
        LOAD_DATE.name, *SALE_KEY, "quantity_sold", *MEASURES
    )
    return grouped.agg(*(F.sum(state).alias(state) for state in snapshots)).where(
        "facts_before != facts_after"
    )


def _restore_surrogate_keys(
    warehouse: Warehouse,
    previous_dims: Mapping[TableSpec, DataFrame],
    is_reloaded: Column,
) -> DataFrame:
    """Return the reloaded facts with their surrogate keys mapped back to those in ``previous_dims``.

    Reloading a subset of the deliveries cannot introduce new natural keys, so every key has a previous id.
    """
    current_dims = warehouse.dimensions()

    def build_id_mapping(spec: TableSpec) -> DataFrame:
        natural_key = spec.natural_key
        id_column = spec.id_column
        before = (
            previous_dims[spec]
            .where(is_reloaded)
            .select(natural_key, F.col(id_column).alias(f"_former_{id_column}"))
        )
        after = current_dims[spec].where(is_reloaded).select(natural_key, id_column)
        return materialize(
            after.join(before, natural_key)
            .where(f"{id_column} != _former_{id_column}")
            .drop(natural_key)
        )

    id_mappings = dict(
        zip(FACT_KEY, map_concurrently(warehouse.spark, build_id_mapping, DIMENSIONS))
    )
    facts = warehouse.table(SALES_FACT).read().where(is_reloaded)
    previous_ids = {name: F.coalesce(f"_former_{name}", name) for name in FACT_KEY}
    return (
        lookup_all(facts, id_mappings).withColumns(previous_ids).select(*facts.columns)
    )
