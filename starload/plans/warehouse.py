"""Access to a warehouse's tables: staging, the star schema, and one rejects table per star schema table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.ordering import clustered
from starload.schema import (
    DELIVERIES,
    DIMENSIONS,
    LOAD_DATE,
    STAGING,
    STAR_TABLES,
    TableSpec,
    build_rejects_spec,
)
from starload.session import map_concurrently
from starload.sources.folder import require_folder_table
from starload.sources.locations import open_table, read_table
from starload.sources.renamed import NameMapping, RenamedTable, rename_spec
from starload.sources.scratch import new_scratch_path
from starload.sources.table import Table


class Warehouse:
    """A star schema warehouse at a given location.

    In a ``dated`` warehouse, every fact and dimension row also records its ``load_date``. This allows multiple
    deliveries to be loaded at once, or retried after a failure, with the same result as loading them sequentially.
    ``names`` maps the star schema's tables and columns to their physical names when another tool created them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dated: bool = False,
        names: NameMapping | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.dated = dated
        self.names = names

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        source: str,
        location: str | None = None,
        tables: Sequence[TableSpec] = STAR_TABLES,
        dated: bool = False,
        names: NameMapping | None = None,
    ) -> Warehouse:
        """Create a working copy of ``tables`` from ``source``, by default in a new shared scratch directory.

        Non-empty tables at ``location`` are skipped, so a rerun resumes the previous run. For databases, dimensions
        are written before the facts that reference them. For files, facts are clustered by date.
        """
        warehouse = cls(
            spark, location or new_scratch_path(spark, "warehouse"), dated, names
        ).create(tables)

        def copy_table(spec: TableSpec) -> None:
            target = warehouse.table(spec)
            if target.is_empty():
                source_df = read_table(spark, source, spec).withColumn(
                    LOAD_DATE.name, F.lit(None).cast("date")
                )
                should_cluster = spec.cluster_by and not target.generates_ids
                target.append(
                    clustered(source_df, spec.file_order)
                    if should_cluster
                    else source_df
                )

        dependent_tables = [
            spec
            for spec in tables
            if spec.parents and warehouse.table(spec).generates_ids
        ]
        map_concurrently(
            spark, copy_table, (spec for spec in tables if spec not in dependent_tables)
        )
        map_concurrently(spark, copy_table, dependent_tables)
        return warehouse

    @classmethod
    def changeable_copy_of(
        cls,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        tables: Sequence[TableSpec] = STAR_TABLES,
        dated: bool = False,
    ) -> Warehouse:
        """Like ``copy_of``, for jobs that modify existing rows. Fails before writing if the target is not a folder."""
        if folder:
            require_folder_table(open_table(spark, folder, tables[0]))
        return cls.copy_of(spark, source, folder, tables, dated)

    def create(self, tables: Sequence[TableSpec] = STAR_TABLES) -> Warehouse:
        """Create the given tables if they do not exist."""
        for spec in tables:
            self.table(spec).create()
        return self

    def table(self, spec: TableSpec) -> Table:
        """Return the fact or dimension table for ``spec``."""
        spec = spec.with_column(LOAD_DATE) if self.dated else spec
        if not self.names:
            return open_table(self.spark, self.location, spec)
        return RenamedTable(
            open_table(self.spark, self.location, rename_spec(spec, self.names)), spec
        )

    def rejects(self, spec: TableSpec) -> Table:
        """Return the rejects table for ``spec``, creating it on first use."""
        return open_table(self.spark, self.location, build_rejects_spec(spec)).create()

    def staging(self) -> Table:
        """Return the staging table for the current delivery's raw rows, creating it on first use."""
        return open_table(self.spark, self.location, STAGING).create()

    def deliveries(self) -> Table:
        """Return the control table of deliveries registered by dated loads, creating it on first use."""
        return open_table(self.spark, self.location, DELIVERIES).create()

    def dimensions(self) -> dict[TableSpec, DataFrame]:
        """Read the current contents of the six dimension tables."""
        return {spec: self.table(spec).read() for spec in DIMENSIONS}

    def sizes(self) -> dict[str, int]:
        """Return the current row count of each star schema table."""
        return {spec.name: self.table(spec).row_count() for spec in STAR_TABLES}


def read_dimensions(spark: SparkSession, location: str) -> dict[TableSpec, DataFrame]:
    """Read the six dimension tables at ``location``."""
    return {spec: read_table(spark, location, spec) for spec in DIMENSIONS}
