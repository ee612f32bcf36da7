"""Resolve tables by location: a folder, ``catalog:<namespace>`` or a ``jdbc:`` URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.schema import TableSpec
from starload.sources import filesystem
from starload.sources.catalog import CatalogTable
from starload.sources.folder import FolderTable
from starload.sources.jdbc import JdbcConnection, JdbcTable
from starload.sources.table import Table

CATALOG_PREFIX = "catalog:"


def open_table(spark: SparkSession, location: str, spec: TableSpec) -> Table:
    """Return a table handle for ``spec`` at ``location``. The table does not need to exist yet."""
    if location.startswith("jdbc:"):
        return JdbcTable(spark, JdbcConnection.from_settings(spark, location), spec)
    if location.startswith(CATALOG_PREFIX):
        return CatalogTable(spark, location.removeprefix(CATALOG_PREFIX), spec)
    return FolderTable(spark, location, spec)


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read a table. A folder table may consist of a plain ``<name>.parquet`` snapshot plus any later commits."""
    table = open_table(spark, location, spec)
    if isinstance(table, FolderTable) and not filesystem.exists(spark, table.path):
        return spark.read.schema(spec.ddl).parquet(f"{table.path}.parquet")
    return table.read()


def write_snapshot(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write plain Parquet to ``<folder>/<name>.parquet``, which must not exist yet, and read it back."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
