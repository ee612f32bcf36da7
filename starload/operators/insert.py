"""Insert-only table writer: skip existing rows, reject invalid rows, and append the rest with new ids.

Recording rejected rows and appending accepted rows are both idempotent, so an interrupted write can safely
be retried. Rejects are recorded first wherever an appended row could cause the retry to skip a rejected
one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import zero_if_null
from starload.functions.text import content_digest
from starload.operators.integrity import (
    REASON,
    reject_duplicate_keys,
    get_rejected_rows,
    validate_rows,
)
from starload.operators.joins import lookup, prefilter_by_keys, filter_new_rows
from starload.operators.ordering import number_batch
from starload.operators.rows import union_all
from starload.operators.skew import fits_broadcast
from starload.schema import LOAD_DATE, TableSpec
from starload.session import run_concurrently
from starload.sources.scratch import materialize_and_measure
from starload.sources.table import Table, PruningFilter

logger = logging.getLogger(__name__)

# Batches are ordered by load date in epoch days. Existing rows use this sentinel to sort before every batch.
_MIN_BATCH_ORDER = -(2**31)


@dataclass(frozen=True)
class InsertResult:
    """The result of inserting rows into a table.

    Attributes:
        previous_id: The maximum id before the write. All inserted rows have higher ids.
        rejected: The rejected rows, with their source values and ``reason``.
        known: The rows skipped because their key already existed, or None if the writer did not check.
    """

    target: Table
    previous_id: int
    rows_inserted: int
    rows_rejected: int
    rejected: DataFrame
    known: DataFrame | None = None

    @property
    def inserted(self) -> DataFrame:
        """The rows added since ``previous_id``, read back from the table."""
        return self.target.read().where(
            F.col(self.target.spec.id_column) > self.previous_id
        )


def record_rejects(
    rejected: DataFrame, rejects_table: Table, batch_id: Callable[[], str] | None = None
) -> None:
    """Append rows with a ``reason`` to a rejects table, skipping those already recorded for the same batch.

    The batch is identified by ``load_date`` if that column is present, and otherwise by calling ``batch_id``.
    """
    value_cols = [
        name for name in rejected.columns if name not in (REASON, LOAD_DATE.name)
    ]
    has_load_date = LOAD_DATE.name in rejected.columns
    load_date = F.col(LOAD_DATE.name) if has_load_date else F.lit(None).cast("date")
    batch = F.lit(None if has_load_date else batch_id()).cast("string")
    records = rejected.select(
        load_date, REASON, F.to_json(F.struct(*value_cols)), batch
    ).toDF(*rejects_table.spec.names)
    if not rejects_table.is_empty():
        records = filter_new_rows(
            records,
            rejects_table.read().where(F.col("batch_id").eqNullSafe(batch)),
            records.columns,
        )
    rejects_table.append(records)


def build_pruning_filter(
    batch: DataFrame, target: Table, keys: Sequence[str]
) -> PruningFilter | None:
    """Return a filter that prunes a large, clustered table by the batch's keys, or None for a full scan."""
    cluster_col = target.spec.cluster_by
    return (
        PruningFilter.by(batch, cluster_col)
        if cluster_col in keys and not fits_broadcast(target.read())
        else None
    )


def _split_existing_and_new(
    validated: DataFrame, counts: dict[str, int], target: Table, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Return the rows with existing keys, the new rows, and the outcome counts for the new rows.

    A key exists if it is in the target or was accepted on an earlier ``load_date``. Key comparison is null-safe.
    A single aggregation over both sides finds the few conflicting keys, and only these are joined back.
    ``validated`` is read several times, so it should be materialized.

    A key may conflict only for its rows with later load dates. To avoid joining all rows, these still count toward
    ``rows_inserted``, which is then an upper bound that is 0 if and only if there is nothing to insert.
    """
    has_load_date = LOAD_DATE.name in validated.columns
    if not has_load_date and target.is_empty():
        return validated.limit(0), validated, counts
    pruning = build_pruning_filter(validated, target, keys)
    batch_order = F.unix_date(LOAD_DATE.name) if has_load_date else F.lit(0)
    target_keys = prefilter_by_keys(
        validated,
        (target.read_touched(pruning) if pruning else target.read()).select(*keys),
        keys,
    )
    incoming = validated.withColumns(
        {"_batch": batch_order, "_accepted_in": F.when(F.isnull(REASON), batch_order)}
    )
    is_in_target = F.col("_accepted_in") == _MIN_BATCH_ORDER
    conflicting_keys, conflict_counts = materialize_and_measure(
        union_all(
            [incoming, target_keys.withColumn("_accepted_in", F.lit(_MIN_BATCH_ORDER))]
        )
        .groupBy(*keys)
        .agg(F.min("_accepted_in"), F.max("_batch"), F.count("_batch"), F.count(REASON))
        .toDF(*keys, "_accepted_in", "_last_batch", "_offered", "_refused")
        .where("_accepted_in < _last_batch"),
        keys=F.count("*"),
        rows_inserted=zero_if_null(
            F.sum(F.when(is_in_target, F.col("_offered") - F.col("_refused")))
        ),
        rows_rejected=zero_if_null(F.sum("_refused")),
    )
    if not conflict_counts["keys"]:
        return validated.limit(0), validated, counts

    joined = lookup(
        validated, conflicting_keys.select(*keys, "_accepted_in"), keys, null_safe=True
    )
    key_exists = (batch_order > F.col("_accepted_in")).eqNullSafe(True)
    existing_rows, new_rows = (
        joined.where(condition).drop("_accepted_in")
        for condition in (key_exists, ~key_exists)
    )
    new_counts = {name: counts[name] - conflict_counts[name] for name in counts}
    if has_load_date and conflict_counts["rows_rejected"]:
        new_counts["rows_rejected"] = get_rejected_rows(new_rows).count()
    return existing_rows, new_rows, new_counts


def _outcome_counts() -> dict[str, Column]:
    return {
        "rows_inserted": F.count_if(F.isnull(REASON)),
        "rows_rejected": F.count(REASON),
    }


def append_validated(
    validated: DataFrame,
    target: Table,
    rejects_table: Table,
    batch_id: Callable[[], str],
) -> InsertResult:
    """Append the rows that passed ``validate_rows`` with new ids, and record the rest as rejects.

    Ids are gapless and follow the table's storage order, so they are deterministic. Id assignment is skipped
    for tables that generate their own. There must be at most one row per key and load date.
    """
    materialized, counts = materialize_and_measure(validated, **_outcome_counts())
    return _append_counted(
        materialized,
        target,
        rejects_table,
        batch_id,
        LOAD_DATE in target.spec.columns,
        **counts,
    )


def _append_counted(
    validated: DataFrame,
    target: Table,
    rejects_table: Table,
    batch_id: Callable[[], str],
    rejects_first: bool,
    rows_inserted: int,
    rows_rejected: int,
) -> InsertResult:
    """Append valid rows and record rejects, using precomputed counts.

    For a table with a ``load_date``, ``rows_inserted`` may be an upper bound. The exact count is then taken from
    the change in the table's row count.
    """
    spec = target.spec
    rows_before = (
        target.row_count() if rows_inserted and LOAD_DATE.name in spec.names else None
    )
    result = InsertResult(
        target,
        target.greatest_id(),
        rows_inserted,
        rows_rejected,
        get_rejected_rows(validated),
    )

    def write_rejected() -> None:
        if rows_rejected:
            record_rejects(result.rejected, rejects_table, batch_id)

    def write_accepted() -> None:
        if not rows_inserted:
            return
        accepted = validated.where(F.isnull(REASON)).select(*spec.value_names)
        if not target.generates_ids:
            accepted = number_batch(
                accepted,
                spec.id_column,
                spec.storage_order,
                result.previous_id,
                rows_inserted,
            )
        target.append(accepted)

    if rejects_first:
        write_rejected()
        write_accepted()
    else:
        run_concurrently(target.spark, write_rejected, write_accepted)
    if rows_before is not None:
        result = replace(result, rows_inserted=target.row_count() - rows_before)
    logger.info(
        "%s: inserted %d rows and rejected %d",
        spec.name,
        result.rows_inserted,
        rows_rejected,
    )
    return result


def insert_if_absent(
    source: DataFrame,
    target: Table,
    keys: Sequence[str],
    rejects_table: Table,
    parents: Mapping[TableSpec, DataFrame] | None = None,
) -> InsertResult:
    """Append source rows whose ``keys`` are not in the target (null-safe). Existing rows are never updated.

    Rows within a batch are not deduplicated on ``keys``, but natural keys must be unique, so duplicates of
    those are rejected. If the target has a ``load_date`` column, each load date is a separate batch; otherwise
    all rows form one batch. If the target is clustered by one of the keys, the scan is pruned to the data that
    may contain the batch's keys.
    """
    spec = target.spec
    has_load_date = LOAD_DATE.name in target.spec.names
    # When present, the load date identifies the batch for rejects, so no content hash is needed.
    digest = F.lit("") if has_load_date else content_digest(*spec.value_names)
    validated, counts = materialize_and_measure(
        validate_rows(source, spec, parents), digest=digest, **_outcome_counts()
    )
    batch_id = counts.pop("digest")
    existing_rows, new_rows, counts = _split_existing_and_new(
        validated, counts, target, keys
    )
    if spec.natural_key:
        checked = reject_duplicate_keys(new_rows, spec, target.read())
        new_rows, counts = materialize_and_measure(checked, **_outcome_counts())
    result = _append_counted(
        new_rows, target, rejects_table, lambda: batch_id, rejects_first=True, **counts
    )
    return replace(result, known=existing_rows.select(*spec.value_names))
