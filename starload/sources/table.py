"""Storage-agnostic table interface used by the load jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.schema import TableSpec

# Maximum number of literals in an IN list, enough for 27 years of daily values.
_MAX_LISTED_VALUES = 10_000


def get_max_value(df: DataFrame, column: str) -> int | None:
    """Return the maximum of an integer column, or None if it has no non-null values."""
    max_row = df.select(column).orderBy(F.desc(column)).first()
    return max_row[0] if max_row else None


@dataclass(frozen=True)
class PruningFilter:
    """Filter on an integer column that matches a batch's values and nulls.

    ``values`` is sorted, and each value is right-shifted by ``shift`` bits.
    """

    column: str
    values: list[int]
    shift: int = 0

    @classmethod
    def by(cls, batch_df: DataFrame, column: str) -> PruningFilter:
        """Build a filter from a batch's distinct values, bucketing them into wider ranges if there are too many."""
        for shift in count(0, 4):
            buckets = (
                batch_df.select(F.shiftright(column, shift))
                .dropna()
                .distinct()
                .take(_MAX_LISTED_VALUES + 1)
            )
            if len(buckets) <= _MAX_LISTED_VALUES:
                return cls(column, sorted(value for (value,) in buckets), shift)

    @property
    def condition(self) -> Column:
        """The filter predicate. Values are inlined as literals so it can be pushed down to the scan."""
        value_sql = (
            f"shiftright(`{self.column}`, {self.shift})"
            if self.shift
            else f"`{self.column}`"
        )
        in_predicate = (
            f"{value_sql} IN ({', '.join(map(str, self.values))})"
            if self.values
            else "false"
        )
        return F.isnull(self.column) | F.expr(in_predicate)

    def overlaps(self, low: int | None, high: int | None, has_null: bool) -> bool:
        """Return whether data with these min, max and null statistics could match the filter."""
        if has_null or low is None:
            return has_null
        index = bisect_left(self.values, low >> self.shift)
        return index < len(self.values) and self.values[index] <= high >> self.shift


class Table(ABC):
    """A persistent table with a declared schema. Concurrent writers are not supported."""

    # Whether the storage backend generates ids for rows appended without one.
    generates_ids = False

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def create(self) -> Table:
        """Create the table if it does not exist, and return it."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. If the write fails, no rows are added."""

    @abstractmethod
    def truncate(self) -> None:
        """Delete all rows but keep the table definition."""

    def read_touched(self, pruning_filter: PruningFilter) -> DataFrame:
        """Read the rows that match a pruning filter on the table's clustering column."""
        return self.read().where(pruning_filter.condition)

    def row_count(self) -> int:
        """Return the number of rows."""
        return self.read().count()

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.read().isEmpty()

    def greatest_id(self) -> int:
        """Return the maximum id, or 0 if the table is empty."""
        return get_max_value(self.read(), self.spec.id_column) or 0
