"""Copy-on-write upserts and deletes. Only files with affected rows are rewritten, and the old files stay active
until the new ones are complete. Tables that are not folder-backed are rejected before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import content_digest
from starload.operators.insert import record_rejects, build_pruning_filter
from starload.operators.integrity import REASON, get_rejected_rows, validate_rows
from starload.operators.joins import lookup, intersect_keys
from starload.operators.ordering import clustered, number_batch
from starload.schema import TableSpec
from starload.sources.folder import require_folder_table
from starload.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from starload.sources.table import Table, PruningFilter


def delete_and_insert(
    target: Table,
    delete_keys: DataFrame,
    insert_df: DataFrame,
    pruning_filter: PruningFilter | None = None,
    among: Column | None = None,
) -> None:
    """Atomically delete the rows matching the distinct ``delete_keys`` (null-safe) and insert ``insert_df``.

    If the predicate ``among`` is given, rows for which it is false or null are retained and skip the join.
    """
    table = require_folder_table(target)
    keys = delete_keys.columns

    def join_delete_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df if among is None else df.where(among),
            delete_keys,
            keys,
            how,
            null_safe=True,
        )

    def rewrite(df: DataFrame) -> DataFrame:
        retained_df = join_delete_keys(df, "left_anti")
        if among is not None:
            retained_df = retained_df.unionByName(df.where(~among.eqNullSafe(True)))
        return clustered(retained_df.unionByName(insert_df), table.spec.file_order)

    table.replace_files(
        table.files_with(lambda df: join_delete_keys(df, "left_semi"), pruning_filter),
        rewrite,
    )


def delete_rows(target: Table, condition: Column) -> None:
    """Delete the rows for which ``condition`` is true. Nothing is written if no rows match."""
    table = require_folder_table(target)
    if files := table.files_with(lambda df: df.where(condition)):
        table.replace_files(files, lambda df: df.where(~condition.eqNullSafe(True)))


def merge_by_natural_key(source_df: DataFrame, target: Table) -> DataFrame:
    """Upsert valid rows, one per natural key, into a dimension and return it with an ``action`` column.

    Existing rows keep their id and are overwritten by non-null source values (``updated``, or ``unchanged`` if the
    values are the same). New keys are ``inserted``. Nothing is written if nothing changes.
    """
    spec = require_folder_table(target).spec
    key, existing_df = spec.natural_key, target.read()
    before_df = existing_df.select(
        spec.id_column, key, F.struct(*spec.attributes).alias("_before")
    )
    merged_cols = (
        F.coalesce(name, f"_before.{name}").alias(name) for name in spec.attributes
    )
    changes_df, change_count = materialize_and_count(
        source_df.join(before_df, key, "left")
        .withColumn("_after", F.struct(*merged_cols))
        .where(~F.equal_null("_after", "_before"))
        .select(spec.id_column, key, "_after.*")
    )
    is_new = F.isnull(spec.id_column)
    if change_count:
        new_df = changes_df.where(is_new).drop(spec.id_column)
        insert_df = number_batch(
            new_df, spec.id_column, [key], target.greatest_id(), change_count
        )
        delete_and_insert(
            target,
            changes_df.select(key),
            changes_df.where(~is_new).unionByName(materialize(insert_df)),
        )

    actions_df = changes_df.select(
        key, F.when(is_new, "inserted").otherwise("updated").alias("action")
    )
    return (
        target.read()
        .join(actions_df, key, "left")
        .select(*spec.names, "action")
        .fillna({"action": "unchanged"})
    )


def replace_by_key(
    source_df: DataFrame,
    target: Table,
    keys: Sequence[str],
    rejects: Table,
    parents: Mapping[TableSpec, DataFrame] | None = None,
) -> DataFrame:
    """Insert the valid source rows, replacing all target rows with the same keys (null-safe).

    Returns the table with an ``origin`` column: ``kept`` for an untouched row, ``replacement`` for an inserted row
    whose key already existed, otherwise ``new``. Inserted rows get new ids. Rejected rows delete nothing. If the
    target is clustered by one of the keys, the scan is pruned to the parts that the batch affects.
    """
    spec = require_folder_table(target).spec
    previous_max_id = target.greatest_id()
    validated_df, metrics = materialize_and_measure(
        validate_rows(source_df, spec, parents),
        accepted=F.count_if(F.isnull(REASON)),
        digest=content_digest(*spec.value_names),
    )
    record_rejects(get_rejected_rows(validated_df), rejects, lambda: metrics["digest"])

    accepted_df = validated_df.where(F.isnull(REASON)).select(*spec.value_names)
    pruning_filter = build_pruning_filter(accepted_df, target, keys)
    existing_df = (
        target.read_touched(pruning_filter) if pruning_filter else target.read()
    )
    replaced_keys = materialize(intersect_keys(accepted_df, existing_df, keys))
    if metrics["accepted"]:
        insert_df = number_batch(
            accepted_df,
            spec.id_column,
            spec.storage_order,
            previous_max_id,
            metrics["accepted"],
        )
        delete_and_insert(target, replaced_keys, materialize(insert_df), pruning_filter)

    target_df = target.read()
    is_inserted = F.col(spec.id_column) > previous_max_id
    origins_df = replaced_keys.withColumn("origin", F.lit("replacement"))
    tagged_inserts = lookup(
        target_df.where(is_inserted), origins_df, keys, null_safe=True
    ).fillna({"origin": "new"})
    return (
        target_df.where(~is_inserted)
        .withColumn("origin", F.lit("kept"))
        .unionByName(tagged_inserts)
    )
