"""Incremental load: stage a batch, insert new rows into the six dimensions, then append the facts.

The load is idempotent because each step inserts only missing rows. Rerunning completes an interrupted load, and
replaying a completed load adds nothing. Any write error aborts the run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.erasure import is_placeholder, pseudonymize_email
from starload.functions.text import content_digest
from starload.operators.insert import InsertResult, append_validated, insert_if_absent
from starload.operators.integrity import REASON, validate_rows
from starload.operators.joins import lookup, subtract_keys
from starload.operators.skew import fits_broadcast, coalesce_if_small
from starload.plans.dimensions import build_dimension
from starload.plans.facts import STAGED_KEY, RunsByLoadDate, build_sales_fact
from starload.plans.warehouse import Warehouse
from starload.schema import (
    CUSTOMER_DIM,
    DIMENSIONS,
    FACT_KEY,
    LOAD_DATE,
    SALE_KEY,
    SALES_FACT,
    STAGING,
    TableSpec,
)
from starload.session import run_concurrently
from starload.sources.csv_files import read_sales_csv
from starload.sources.renamed import NameMapping
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.table import Table

logger = logging.getLogger(__name__)

# Size estimates are based on compressed files. String keys expand by roughly this factor when broadcast.
_KEY_EXPANSION = 8


@dataclass(frozen=True)
class TableLoadStats:
    """Row counts for one table load. For dimensions, ``rows_offered`` counts distinct keys, including null."""

    table_name: str
    rows_before: int
    rows_offered: int
    rows_known: int
    rows_rejected: int
    rows_inserted: int
    rows_after: int


class _LazyBatchId:
    """Content-based batch ID, computed lazily when a table first needs it to record rejected rows."""

    def __init__(self, staging: DataFrame) -> None:
        self._staging = coalesce_if_small(staging)
        self._lock = Lock()
        self._digest = None

    def __call__(self) -> str:
        with self._lock:
            self._digest = (
                self._digest
                or self._staging.agg(
                    content_digest(*SALE_KEY, "quantity_sold")
                ).first()[0]
            )
        return self._digest

    def prepare(self, warehouse: Warehouse) -> None:
        """Precompute the digest for small batches. A dated warehouse never needs it."""
        if not warehouse.dated and fits_broadcast(self._staging):
            self()


def stage_batch(records: DataFrame, staging: Table) -> int:
    """Append a batch to the staging table and return its row count. Empty batches are skipped.

    Rows are counted in the table so that the source files are parsed only once.
    """
    if records.isEmpty():
        logger.info("The delivery has no records")
        return 0
    rows_before = staging.row_count()
    staging.append(records)
    row_count = staging.row_count() - rows_before
    logger.info("Staged %d records", row_count)
    return row_count


def load_dimension(
    staging: DataFrame,
    warehouse: Warehouse,
    dimension: TableSpec,
    holidays: DataFrame | None = None,
) -> InsertResult:
    """Insert dimension rows for new natural keys. If a candidate is rejected, there is no fallback to another row.

    In a dated warehouse, each key has one candidate per batch and the first valid one is kept.
    """
    sales = (
        mask_erased_customers(staging, warehouse.table(dimension).read())
        if dimension == CUSTOMER_DIM
        else staging
    )
    return _load_dimensions(
        sales, warehouse, [dimension], holidays, _LazyBatchId(staging)
    )[dimension]


def _load_dimensions(
    sales: DataFrame,
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    holidays: DataFrame | None,
    batch_id: _LazyBatchId,
) -> dict[TableSpec, InsertResult]:
    coalesced = coalesce_if_small(sales)
    tasks = (
        partial(_load_dimension, coalesced, warehouse, spec, holidays, batch_id)
        for spec in specs
    )
    return dict(
        zip(
            specs,
            run_concurrently(
                sales.sparkSession, *tasks, partial(batch_id.prepare, warehouse)
            ),
        )
    )


def _load_dimension(
    staging: DataFrame,
    warehouse: Warehouse,
    dimension: TableSpec,
    holidays: DataFrame | None,
    batch_id: _LazyBatchId,
) -> InsertResult:
    target = warehouse.table(dimension)
    extra_keys = [LOAD_DATE.name] if warehouse.dated else []
    validated = validate_rows(
        _build_new_candidates(staging, target.read(), dimension, extra_keys, holidays),
        target.spec,
    )
    if warehouse.dated:
        validated = _drop_after_first_accepted(validated, dimension.natural_key)
    return append_validated(validated, target, warehouse.rejects(dimension), batch_id)


def mask_erased_customers(staging: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace erased customers' emails with their placeholders so that a batch cannot reintroduce them."""
    erased = customers.where(is_placeholder("email")).selectExpr(
        "email AS _placeholder", "email AS _stored_email"
    )
    if erased.isEmpty():
        return staging
    hashed = staging.withColumn(
        "_placeholder", pseudonymize_email(staging.sparkSession, "email")
    )
    joined = lookup(hashed, erased, ["_placeholder"])
    return joined.withColumn("email", F.coalesce("_stored_email", "email")).select(
        *staging.columns
    )


def _build_new_candidates(
    staging: DataFrame,
    existing: DataFrame,
    dimension: TableSpec,
    extra_keys: Sequence[str],
    holidays: DataFrame | None,
) -> DataFrame:
    """Build candidate rows for natural keys that are not yet in the dimension.

    Anti-join staging to the existing keys if they can be broadcast; otherwise semi-join it to the new keys.
    If the new keys are also too large to broadcast, defer the semi-join until after deduplication.
    """
    key = dimension.natural_key
    staged_key = STAGED_KEY[dimension]
    existing_keys = existing.select(F.col(key).alias(staged_key))
    if fits_broadcast(existing_keys, 1 / _KEY_EXPANSION):
        return build_dimension(
            staging.join(existing_keys, staged_key, "left_anti"),
            dimension,
            extra_keys,
            holidays,
        )
    new_keys = materialize(
        subtract_keys(
            staging.select(staged_key), existing_keys.dropna(), [staged_key]
        ).toDF("_unseen")
    )
    if fits_broadcast(new_keys):
        sales = staging.join(new_keys, F.equal_null(staged_key, "_unseen"), "left_semi")
        return build_dimension(sales, dimension, extra_keys, holidays)
    return build_dimension(staging, dimension, extra_keys, holidays).join(
        new_keys, F.equal_null(key, "_unseen"), "left_semi"
    )


def _drop_after_first_accepted(candidates: DataFrame, key: str) -> DataFrame:
    """Drop candidates after each key's first valid one. A window partition has at most one row per load date."""
    first_valid_date = F.min(F.when(F.isnull(REASON), F.col(LOAD_DATE.name))).over(
        Window.partitionBy(key)
    )
    should_keep = F.coalesce(F.col(LOAD_DATE.name) <= first_valid_date, F.lit(True))
    return (
        candidates.withColumn("_in_time", should_keep)
        .where("_in_time")
        .drop("_in_time")
    )


def load_facts(
    staging: DataFrame,
    warehouse: Warehouse,
    dimensions: dict[TableSpec, DataFrame] | None = None,
) -> InsertResult:
    """Look up dimension keys for the staged sales and append those whose fact key does not exist yet."""
    dimensions = dimensions or warehouse.dimensions()
    return _append_facts(
        build_sales_fact(
            mask_erased_customers(staging, dimensions[CUSTOMER_DIM]), dimensions
        ),
        warehouse,
    )


def _append_facts(facts: DataFrame, warehouse: Warehouse) -> InsertResult:
    return insert_if_absent(
        facts, warehouse.table(SALES_FACT), FACT_KEY, warehouse.rejects(SALES_FACT)
    )


def load_staged(
    staging: DataFrame, warehouse: Warehouse, holidays: DataFrame | None = None
) -> dict[TableSpec, InsertResult]:
    """Load the six dimensions concurrently from staging, then load the facts against the updated dimensions.

    All rows are treated as one batch. In a dated warehouse, the single pass is instead equivalent to loading each
    ``load_date`` sequentially. A late-arriving batch sees everything written by earlier runs.
    """
    sales = mask_erased_customers(staging, warehouse.table(CUSTOMER_DIM).read())
    runs = (
        _register_deliveries(coalesce_if_small(staging), warehouse)
        if warehouse.dated
        else None
    )
    insert_results = _load_dimensions(
        sales, warehouse, DIMENSIONS, holidays, _LazyBatchId(staging)
    )
    facts = build_sales_fact(sales, warehouse.dimensions(), runs=runs)
    return {**insert_results, SALES_FACT: _append_facts(facts, warehouse)}


def _register_deliveries(staging: DataFrame, warehouse: Warehouse) -> RunsByLoadDate:
    """Record this run's new load dates before any other write, so that a restart preserves the load order.

    Returns run numbers by load date, or an empty mapping on the first run. The log has at most one row per date.
    """
    delivery_log = warehouse.deliveries()
    load_dates = staging.select(LOAD_DATE.name).dropna().distinct()
    if delivery_log.is_empty():
        delivery_log.append(load_dates.withColumn("run_no", F.lit(1)))
        return {}
    runs = dict(delivery_log.read().collect())
    run_no = max(runs.values()) + 1
    new_dates = [day for (day,) in load_dates.collect() if day not in runs]
    if new_dates:
        one_row = staging.sparkSession.range(1, numPartitions=1)
        delivery_log.append(
            one_row.select(F.explode(F.lit(new_dates)), F.lit(run_no)).toDF(
                *delivery_log.spec.names
            )
        )
    return runs | dict.fromkeys(new_dates, run_no)


def load_batch(
    spark: SparkSession,
    source: str,
    location: str,
    holidays: DataFrame | None = None,
    staging_location: str | None = None,
    names: NameMapping | None = None,
) -> list[TableLoadStats]:
    """Run a daily load from the CSV files at ``source`` into the warehouse at ``location``.

    Creates missing tables and appends to existing ones, applying the ``names`` mapping if given. The staging
    table is also stored at ``location`` unless ``staging_location`` is set. Returns load statistics for
    staging and the seven star schema tables.
    """
    batch = read_sales_csv(
        spark, source
    )  # A missing source fails here, before any table is modified.
    warehouse = Warehouse(spark, location, names=names).create()
    staging = Warehouse(spark, staging_location or location).staging()
    staging.truncate()
    staged_count, counts_before = run_concurrently(
        spark, lambda: stage_batch(batch, staging), warehouse.sizes
    )

    staged = staging.read()
    with scratch_scope(spark):
        insert_results, key_counts = run_concurrently(
            spark,
            lambda: load_staged(staged, warehouse, holidays),
            lambda: _distinct_key_counts(staged),
        )
    input_counts = {**key_counts, SALES_FACT.name: staged_count}
    counts_after = warehouse.sizes()

    def build_stats(name: str, result: InsertResult) -> TableLoadStats:
        rejected = result.rows_rejected
        inserted = result.rows_inserted
        existing = input_counts.get(name, 0) - rejected - inserted
        return TableLoadStats(
            name,
            counts_before[name],
            input_counts.get(name, 0),
            existing,
            rejected,
            inserted,
            counts_after[name],
        )

    staging_stats = TableLoadStats(
        STAGING.name, 0, staged_count, 0, 0, staged_count, staged_count
    )
    return [
        staging_stats,
        *(build_stats(spec.name, result) for spec, result in insert_results.items()),
    ]


def _distinct_key_counts(staging: DataFrame) -> dict[str, int]:
    keys = staging.select(
        *(
            F.col(key).cast("string").alias(spec.name)
            for spec, key in STAGED_KEY.items()
        )
    )
    distinct_keys = (
        coalesce_if_small(keys).select(F.posexplode(F.array("*"))).distinct()
    )
    return {
        keys.columns[pos]: count
        for pos, count in distinct_keys.groupBy("pos").count().collect()
    }
