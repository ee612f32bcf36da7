"""Tables registered in a Spark catalog namespace, so they can be queried by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.schema import TableSpec
from starload.sources.table import Table


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_namespace(
    spark: SparkSession, namespace: str, folder: str | None = None
) -> None:
    """Create a namespace if it does not exist, using ``folder`` or the catalog's default location."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}"
    if folder:
        escaped = folder.replace("\\", "\\\\").replace("'", "\\'")
        statement += f" LOCATION '{escaped}'"
    spark.sql(statement)


class CatalogTable(Table):
    """A Parquet table defined by ``spec`` in ``namespace``. Append atomicity depends on the output committer."""

    def __init__(self, spark: SparkSession, namespace: str, spec: TableSpec) -> None:
        super().__init__(spark, spec)
        self.namespace = namespace
        self.name = _quote_identifier(f"{namespace}.{spec.name}")

    def create(self) -> CatalogTable:
        create_namespace(self.spark, self.namespace)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.ddl}) USING parquet"
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        df.select(*self.spec.names).write.insertInto(self.name)

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.name}")
