"""Table and column name mapping for tables created by external tools."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from starload.schema import TableSpec
from starload.sources.table import Table

# Maps ``<table>`` and ``<table>.<column>`` to their physical names where these differ from ``starload.schema``.
NameMapping = Mapping[str, str]


def rename_spec(spec: TableSpec, name_mapping: NameMapping) -> TableSpec:
    """Return a table spec that uses the physical table and column names."""
    column_mapping = {
        name: name_mapping.get(f"{spec.name}.{name}", name) for name in spec.names
    }
    return TableSpec(
        name_mapping.get(spec.name, spec.name),
        tuple(
            replace(column, name=column_mapping[column.name]) for column in spec.columns
        ),
        id_column=column_mapping.get(spec.id_column),
        natural_key=column_mapping.get(spec.natural_key),
        parents=tuple(rename_spec(parent, name_mapping) for parent in spec.parents),
        cluster_by=column_mapping.get(spec.cluster_by),
    )


class RenamedTable(Table):
    """An adapter that exposes the ``stored`` table with the names and data types of ``spec``."""

    def __init__(self, stored: Table, spec: TableSpec) -> None:
        super().__init__(stored.spark, spec)
        self._stored = stored
        self._stored_names = dict(zip(spec.names, stored.spec.names))
        self.generates_ids = stored.generates_ids

    def create(self) -> RenamedTable:
        self._stored.create()
        return self

    def read(self) -> DataFrame:
        columns = (
            f"CAST(`{self._stored_names[c.name]}` AS {c.data_type}) `{c.name}`"
            for c in self.spec.columns
        )
        return self._stored.read().selectExpr(*columns)

    def append(self, df: DataFrame) -> None:
        input_columns = [name for name in self.spec.names if name in df.columns]
        self._stored.append(
            df.select(*input_columns).toDF(*map(self._stored_names.get, input_columns))
        )

    def truncate(self) -> None:
        self._stored.truncate()

    def row_count(self) -> int:
        return self._stored.row_count()

    def greatest_id(self) -> int:
        return self._stored.greatest_id()
