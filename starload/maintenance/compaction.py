"""Compact the small files produced by incremental loads without changing any rows."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.ordering import clustered, number_rows
from starload.operators.rows import union_all
from starload.schema import STAGING, STAR_TABLES, ColumnSpec, TableSpec
from starload.session import map_concurrently
from starload.sources import filesystem
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from starload.sources.scratch import new_scratch_path, scratch_scope

TARGET_FILE_BYTES = 128 << 20

# Small files shrink when merged, so the file count may need to be recomputed from the new size.
_MAX_REWRITES = 3


def compact_table(table: FolderTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite files that are under a quarter of or over twice the target size. One small file may remain.

    Other files are left untouched, so the cost scales with recent loads rather than the full history. Each rewrite
    is atomic. A target smaller than Parquet's metadata overhead cannot be met.
    """
    for _ in range(_MAX_REWRITES):
        sizes = table.file_sizes()
        small_files = [name for name, size in sizes.items() if 4 * size < target_bytes]
        large_files = [name for name, size in sizes.items() if size > 2 * target_bytes]
        if len(small_files) <= 1 and not large_files:
            return
        num_partitions = max(
            round(
                sum(sizes[name] for name in small_files + large_files) / target_bytes
            ),
            1,
        )
        table.replace_files(
            small_files + large_files,
            partial(clustered, order_by=table.spec.file_order, parts=num_partitions),
        )


def compact_tables(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the star schema tables in ``folder``, preserving extra columns in their files, such as ``load_date``.

    Nothing is deleted, as a running query may still read the old files. Returns the obsolete paths,
    including those of earlier deliveries in staging.
    """

    def compact(spec: TableSpec) -> list[str]:
        folders = FolderTable(spark, folder, spec).current_folders()
        stored_dtypes = (
            spark.read.option("mergeSchema", "true").parquet(*folders).dtypes
            if folders
            else []
        )
        extra_columns = (
            ColumnSpec(name, data_type)
            for name, data_type in stored_dtypes
            if name not in spec.names
        )
        table = FolderTable(
            spark, folder, replace(spec, columns=(*spec.columns, *extra_columns))
        )
        compact_table(table, target_bytes)
        return table.obsolete_paths()

    obsolete_paths = [
        path
        for paths in map_concurrently(spark, compact, STAR_TABLES)
        for path in paths
    ]
    staging = FolderTable(spark, folder, STAGING)
    return obsolete_paths + (
        staging.obsolete_paths() if filesystem.exists(spark, staging.path) else []
    )


def compact_warehouse(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    appends: int = 20,
) -> DataFrame:
    """Copy the star schema to the folder ``output`` in batches, compact the copy, and return per-table checksums.

    Files written by this run and then replaced are deleted. Rerunning is a no-op.
    """
    folder = output or new_scratch_path(spark, "warehouse")

    def compact(spec: TableSpec) -> DataFrame:
        table = FolderTable(spark, folder, spec).create()
        _append_in_batches(read_table(spark, location, spec), table, appends)
        files_before = len(table.file_sizes())
        compact_table(table, target_bytes)
        table.remove_own_obsolete_folders()
        file_count_exprs = [
            f"{files_before}L AS files_before",
            f"{len(table.file_sizes())}L AS files_after",
        ]
        return table.read().selectExpr(
            f"'{spec.name}' AS table_name",
            *file_count_exprs,
            *_checksum_expressions(spec),
        )

    return union_all(map_concurrently(spark, compact, STAR_TABLES))


def _append_in_batches(rows: DataFrame, table: FolderTable, parts: int) -> None:
    """Append rows in id order in roughly equal batches, resuming after the rows already in the table."""
    row_count = rows.count()
    stored_count = table.row_count()
    if stored_count >= row_count:
        return
    with scratch_scope(table.spark):
        numbered = number_rows(
            rows, "_number", [table.spec.id_column], row_count=row_count
        )
        boundaries = sorted(
            {max(part * row_count // parts, stored_count) for part in range(parts + 1)}
        )
        for lower, upper in pairwise(boundaries):
            table.append(numbered.where(F.col("_number").between(lower + 1, upper)))


def _checksum_expressions(spec: TableSpec) -> list[str]:
    def build_sum_expr(template: str, *types: str) -> str:
        names = [
            column.name for column in spec.columns if column.data_type.startswith(types)
        ]
        return " + ".join(
            ["0", *(f"coalesce(sum({template.format(name)}), 0)" for name in names)]
        )

    return [
        "count(*) AS row_count",
        f"bigint({build_sum_expr('int({} IS NULL)', '')}) AS null_values",
        f"bigint({build_sum_expr('length({})', 'string')}) AS text_length",
        f"CAST({build_sum_expr('CAST({} AS decimal(20,0))', 'int', 'bigint')} AS decimal(38,0)) AS integer_sum",
        f"CAST({build_sum_expr('CAST({} AS decimal(20,2))', 'decimal')} AS decimal(38,2)) AS decimal_sum",
    ]
