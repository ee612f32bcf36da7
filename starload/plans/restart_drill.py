"""Recovery test that runs on a copy of real tables to verify that a load is restartable and idempotent."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.measures import money_sum
from starload.operators.rows import literal_rows, union_all
from starload.plans.load import load_staged
from starload.plans.warehouse import Warehouse
from starload.schema import (
    PAYMENT_METHOD_DIM,
    PROMOTION_DIM,
    SALES_FACT,
    STAGED_SALES,
    STAR_TABLES,
    STORE_DIM,
    TableSpec,
)
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from starload.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_STOP_MESSAGE = "Stopped by the restart drill"


class _FailBeforeLoadTable(FolderTable):
    def read(self) -> DataFrame:
        raise RuntimeError(_STOP_MESSAGE)


class _FailDuringWriteTable(FolderTable):
    """Simulates a partial write by failing on the last row, while the other rows are already being written."""

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        row_id = F.col(self.spec.id_column)
        is_last = row_id == rows.agg(F.max(row_id)).first()[0]
        id_or_error = F.when(is_last, F.raise_error(_STOP_MESSAGE)).otherwise(row_id)
        super().append(rows.withColumn(self.spec.id_column, id_or_error), label)


class _FaultInjectingWarehouse(Warehouse):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stops: Mapping[TableSpec, type[FolderTable]],
    ) -> None:
        super().__init__(spark, folder)
        self._stops = stops

    def table(self, spec: TableSpec) -> FolderTable:
        return self._stops.get(spec, FolderTable)(self.spark, self.location, spec)


# Attempt 1 fails between dimension loads, attempt 2 fails during the fact write, and the last two have no faults.
_FAULTS_BY_ATTEMPT = (
    dict.fromkeys((STORE_DIM, PAYMENT_METHOD_DIM, PROMOTION_DIM), _FailBeforeLoadTable),
    {SALES_FACT: _FailDuringWriteTable},
    {},
    {},
)


def resume_stopped_load(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Fail the staged backlog load twice, then complete and rerun it, snapshotting the tables after each attempt.

    Each attempt runs the regular load, and the only state shared between attempts is the ``output`` directory.
    Returns ``rows_inserted`` and ``rows_after`` per attempt and table, plus ``total_sales`` for the fact table.
    """
    staged = read_table(spark, location, STAGED_SALES)
    warehouse = Warehouse.copy_of(spark, location, output)
    snapshots = [_snapshot_tables(warehouse, attempt=0)]
    for attempt, faults in enumerate(_FAULTS_BY_ATTEMPT, start=1):
        _attempt_load(
            attempt, staged, _FaultInjectingWarehouse(spark, warehouse.location, faults)
        )
        snapshots.append(_snapshot_tables(warehouse, attempt))

    rows_before = F.lag("rows_after").over(
        Window.partitionBy("table_name").orderBy("attempt")
    )
    return (
        union_all(snapshots)
        .groupBy("attempt", "table_name")
        .agg(
            F.count("is_row").alias("rows_after"),
            money_sum("total_sales").alias("total_sales"),
        )
        .withColumn("rows_inserted", F.col("rows_after") - rows_before)
        .where(F.col("attempt") > 0)
        .select("attempt", "table_name", "rows_inserted", "rows_after", "total_sales")
    )


def _snapshot_tables(warehouse: Warehouse, attempt: int) -> DataFrame:
    """Return one row per stored row plus a placeholder per table. Later writes to folder tables do not affect it."""
    placeholder_df = literal_rows(
        warehouse.spark, ({"table_name": spec.name} for spec in STAR_TABLES)
    )
    table_dfs = (
        warehouse.table(spec)
        .read()
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "true AS is_row",
            *(["total_sales"] if spec == SALES_FACT else []),
        )
        for spec in STAR_TABLES
    )
    return union_all([placeholder_df, *table_dfs]).withColumn("attempt", F.lit(attempt))


def _attempt_load(attempt: int, staged: DataFrame, warehouse: Warehouse) -> None:
    try:
        with scratch_scope(warehouse.spark):
            load_staged(staged, warehouse)
    except Exception as error:
        if _STOP_MESSAGE not in str(error):
            raise
        logger.warning("Attempt %d failed: %s", attempt, _STOP_MESSAGE)
    else:
        logger.info("Attempt %d finished", attempt)
