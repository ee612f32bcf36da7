"""Incrementally maintained aggregate tables that apply each batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.rows import latest_by_key
from starload.sources.folder import FolderTable


class IncrementalAggregateTable:
    """A table holding the result of applying ``combine`` to all ingested batches.

    ``combine`` must accept its own output mixed with new rows and return the same result regardless of how
    the rows were batched, e.g. a sum or the latest record per key.

    With ``max_pending=0``, every batch rewrites the table, which suits small summaries. For large tables, a higher
    value appends up to that many batches and merges them on read before the table is compacted.
    """

    def __init__(
        self,
        table: FolderTable,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = 0,
    ) -> None:
        self.table = table.create()
        self._combine = combine
        self._max_pending = max_pending

    @classmethod
    def of_sums(
        cls, table: FolderTable, keys: Sequence[str], max_pending: int = 0
    ) -> IncrementalAggregateTable:
        """Create a table that keeps one row per key, summing all non-key columns."""
        sum_exprs = [
            F.sum(c.name).cast(c.data_type).alias(c.name)
            for c in table.spec.columns
            if c.name not in keys
        ]
        return cls(table, lambda df: df.groupBy(*keys).agg(*sum_exprs), max_pending)

    @classmethod
    def of_latest(
        cls,
        table: FolderTable,
        keys: Sequence[str],
        version_col: str,
        max_pending: int = 0,
    ) -> IncrementalAggregateTable:
        """Create a table that keeps the row with the greatest ``version_col`` for each key."""
        return cls(
            table, lambda df: latest_by_key(df, keys, [version_col]), max_pending
        )

    def fold_in(self, batch: DataFrame, label: str) -> None:
        """Merge a pre-aggregated batch into the table. Replaying a previously seen ``label`` is a no-op."""
        if len(self.table.current_folders()) <= self._max_pending:
            self.table.append(batch, label)
        else:
            stored_df = self.table.read()
            self.table.replace(
                self._combine(stored_df.unionByName(batch.select(*stored_df.columns))),
                label,
            )

    def read(self) -> DataFrame:
        """Read the table, merging any pending batches."""
        stored_df = self.table.read()
        return (
            stored_df
            if len(self.table.current_folders()) <= 1
            else self._combine(stored_df).select(*stored_df.columns)
        )
