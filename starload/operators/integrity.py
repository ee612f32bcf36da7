"""Relational integrity constraint checks for storage that does not enforce them on insert."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import join_labels
from starload.operators.joins import lookup, lookup_all, filter_new_rows
from starload.operators.rows import dedupe_by_key, union_all
from starload.schema import ColumnSpec, TableSpec

REASON = "reason"
_SOURCE_ROW = "offered"


class _ColumnMapping(NamedTuple):
    """A target column, its source expression, and whether that expression needs a cast to the target type."""

    column: ColumnSpec
    value: Column
    needs_cast: bool

    @property
    def fitted(self) -> Column:
        return (
            self.value.try_cast(self.column.data_type)
            if self.needs_cast
            else self.value
        )

    @property
    def overflows(self) -> Column:
        return F.isnotnull(self.value) & F.isnull(self.fitted)


def _resolve_columns(df: DataFrame, spec: TableSpec) -> list[_ColumnMapping]:
    """Map each value column to the source column of the same name (case-insensitive), or to its default."""
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if len(source_types) < len(df.columns):
        raise ValueError(
            f"Column names must differ by more than their case: {df.columns}"
        )
    source_names = {name.lower(): name for name in df.columns}
    return [
        (
            _ColumnMapping(
                column,
                F.col(source_names[name]),
                source_types[name] != column.data_type,
            )
            if (name := column.name.lower()) in source_names
            else _ColumnMapping(
                column, F.lit(column.default).cast(column.data_type), False
            )
        )
        for column in spec.value_columns
    ]


def column_rules(column: ColumnSpec, value: Column) -> dict[str, Column]:
    """Map each of the column's constraint names to the condition under which ``value`` violates it."""
    rules = {}
    if column.required:
        rules["not_null"] = F.isnull(value)
    if column.max_length is not None:
        rules["too_long"] = F.length(value) > column.max_length
    return rules


def conform_to_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform rows to the schema of a table's value columns, as an insert would.

    Column names are matched case-insensitively, and missing columns take their defaults. Decimals are rounded
    half away from zero. Values that cannot be cast become null, and their columns are listed in ``overflow_columns``.
    """
    mappings = _resolve_columns(df, spec)
    overflow_columns = join_labels(
        *(F.when(m.overflows, m.column.name) for m in mappings if m.needs_cast)
    )
    return df.select(*(m.fitted for m in mappings), overflow_columns).toDF(
        *spec.value_names, "overflow_columns"
    )


def with_reject_reasons(
    df: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame] | None = None
) -> DataFrame:
    """Add a ``reason`` column listing violations, such as ``email:not_null,city:too_long``, or null for valid rows.

    Foreign keys missing from the given ``parents`` are reported as ``orphan``. Null foreign keys are allowed.
    """
    violations = []
    for mapping in _resolve_columns(df, spec):
        rules = column_rules(mapping.column, mapping.value) | (
            {"overflow": mapping.overflows} if mapping.needs_cast else {}
        )
        violations += [
            F.when(condition, f"{mapping.column.name}:{rule}")
            for rule, condition in rules.items()
        ]
    parent_ids = {
        parent.id_column: parent_df.selectExpr(
            parent.id_column, f"true AS _has_{parent.id_column}"
        )
        for parent, parent_df in (parents or {}).items()
    }
    violations += [
        F.when(F.isnotnull(key) & F.isnull(f"_has_{key}"), f"{key}:orphan")
        for key in parent_ids
    ]
    return lookup_all(df, parent_ids).select(
        *df.columns, join_labels(*violations).alias(REASON)
    )


def validate_rows(
    df: DataFrame, spec: TableSpec, parents: Mapping[TableSpec, DataFrame] | None = None
) -> DataFrame:
    """Conform rows to a table's value columns and add their reject ``reason`` in preparation for writing.

    Source values are retained only for rows that are rejected or may still fail the natural key check. Other
    rows carry only the table's narrower types.
    """
    cast_cols = (mapping.fitted for mapping in _resolve_columns(df, spec))
    source_row = F.when(
        F.isnotnull(REASON) | F.lit(bool(spec.natural_key)), F.struct(*df.columns)
    )
    validated = with_reject_reasons(df, spec, parents).select(
        *cast_cols, REASON, source_row
    )
    return validated.toDF(*spec.value_names, REASON, _SOURCE_ROW)


def reject_duplicate_keys(
    validated: DataFrame, spec: TableSpec, existing: DataFrame
) -> DataFrame:
    """Flag valid rows as ``unique`` violations, except the first row for each natural key not in ``existing``."""
    key = spec.natural_key
    valid_rows = validated.where(F.isnull(REASON))
    deduplicated = dedupe_by_key(valid_rows, [key], spec.storage_order)
    accepted = filter_new_rows(deduplicated, existing, [key])
    duplicates = valid_rows.exceptAll(accepted).withColumn(
        REASON, F.lit(f"{key}:unique")
    )
    return union_all([accepted, duplicates, validated.where(F.isnotnull(REASON))])


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate_rows``, with their source values and ``reason``."""
    return validated.where(F.isnotnull(REASON)).select(f"{_SOURCE_ROW}.*", REASON)


def check_constraints(
    df: DataFrame,
    spec: TableSpec,
    existing: DataFrame | None = None,
    parents: Mapping[TableSpec, DataFrame] | None = None,
) -> DataFrame:
    """Return the rows that violate the table's constraints, each with its ``reason``.

    In addition to the ``with_reject_reasons`` checks, ids and natural keys must be ``unique`` across ``df`` and
    ``existing``, and the id column, if present, must not be null.
    """
    unique_keys = [
        key for key in (spec.id_column, spec.natural_key) if key in df.columns
    ]
    checked = with_reject_reasons(df, spec, parents)
    violations = [F.col(REASON)]
    if spec.id_column in unique_keys:
        violations.append(
            F.when(F.isnull(spec.id_column), f"{spec.id_column}:not_null")
        )
    for key in unique_keys:
        key_values = (
            df.select(key)
            if existing is None
            else df.select(key).union(existing.select(key))
        )
        flag_col = f"_repeated_{key}"
        duplicate_keys = (
            key_values.groupBy(key)
            .agg((F.count("*") > 1).alias(flag_col))
            .where(flag_col)
        )
        checked = lookup(checked, duplicate_keys, [key], key_source=df)
        violations.append(F.when(F.col(flag_col), f"{key}:unique"))
    return checked.select(*df.columns, join_labels(*violations).alias(REASON)).where(
        F.isnotnull(REASON)
    )
