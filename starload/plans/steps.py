"""The daily load split into steps that share state only through tables, so a scheduler can order and retry them."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.rows import union_all
from starload.plans.load import load_dimension, load_facts, stage_batch
from starload.plans.staging_jobs import restore_delivery
from starload.plans.warehouse import Warehouse
from starload.schema import SALES_FACT, STAGING, STAR_TABLES, TableSpec
from starload.session import map_concurrently
from starload.sources import filesystem
from starload.sources.csv_files import read_sales_csv
from starload.sources.folder import FolderTable
from starload.sources.locations import open_table, read_table, write_snapshot
from starload.sources.renamed import NameMapping
from starload.sources.scratch import new_scratch_path, scratch_scope

# The six dimension steps can run in any order or in parallel.
STEPS = (
    "reset_staging",
    "stage",
    "customer_dim",
    "date_dim",
    "product_dim",
    "store_dim",
    "promotion_dim",
    "payment_method_dim",
    "sales_fact",
)

_TABLES = {spec.name: spec for spec in STAR_TABLES}


def run_step(
    spark: SparkSession,
    step: str,
    location: str,
    source: str | None = None,
    holidays: DataFrame | None = None,
    staging_location: str | None = None,
    names: NameMapping | None = None,
) -> int:
    """Run one of the ``STEPS`` on the warehouse at ``location`` and return the number of rows inserted.

    Only ``stage`` needs the CSV files at ``source``. Downstream steps read their batch from the staging table,
    fail if it does not exist, and are idempotent. See ``load_batch`` for the other arguments.
    """
    if step not in STEPS or (step == "stage" and not source):
        raise ValueError(
            f"Expected one of the steps {', '.join(STEPS)}, and a source to stage"
        )
    staging_table = open_table(spark, staging_location or location, STAGING)
    if step == "reset_staging":
        staging_table.create().truncate()
        return 0
    if step == "stage":
        return stage_batch(read_sales_csv(spark, source), staging_table.create())

    staged, spec = staging_table.read(), _TABLES[step]
    warehouse = Warehouse(spark, location, names=names).create([spec])
    with scratch_scope(spark):
        if spec == SALES_FACT:
            return load_facts(staged, warehouse).rows_inserted
        return load_dimension(staged, warehouse, spec, holidays).rows_inserted


def run_load_steps(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the archived CSV delivery step by step and return each table's row and null counts after each step.

    The star schema is first copied to the ``output`` directory as plain snapshots, which the steps update in place.
    """
    output_dir = output or new_scratch_path(spark, "warehouse")
    source = restore_delivery(spark, location)
    missing = [
        spec
        for spec in STAR_TABLES
        if not filesystem.exists(spark, f"{output_dir}/{spec.name}.parquet")
    ]
    map_concurrently(
        spark,
        lambda spec: write_snapshot(
            read_table(spark, location, spec), output_dir, spec.name
        ),
        missing,
    )

    # Recount a table only when its data directories have changed.
    counts_by_state = {}
    steps_by_state = defaultdict(list)
    for step_no, step in enumerate(STEPS, start=1):
        run_step(spark, step, output_dir, source)
        for table in (
            FolderTable(spark, output_dir, spec) for spec in (STAGING, *STAR_TABLES)
        ):
            state = (table.spec, *table.current_folders())
            if state not in counts_by_state:
                counts_by_state[state] = _count(table.spec, table.read())
            steps_by_state[state].append(step_no)
    return union_all(
        df.select(F.explode(F.lit(steps_by_state[state])).alias("step_no"), "*")
        for state, df in counts_by_state.items()
    )


def _count(spec: TableSpec, rows: DataFrame) -> DataFrame:
    null_count_sql = " + ".join(f"count_if({name} IS NULL)" for name in spec.names)
    return rows.selectExpr(
        f"'{spec.name}' AS table_name",
        "count(*) AS row_count",
        f"{null_count_sql} AS null_values",
    )
