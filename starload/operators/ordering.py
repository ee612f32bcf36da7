"""Distributed row numbering, running totals, exact percentiles and lag over a global sort order.

A window over a whole table or a skewed group runs in a single task. These operators instead range-partition
the data, process each partition independently, and carry one summary row per partition across the boundaries.

Adaptive query execution sizes partitions by compressed bytes, so it would coalesce many exact duplicates back into
one task. If the input may have duplicates, pass an exact or approximate ``row_count`` to size the partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.measures import zero_if_null
from starload.operators.rows import union_all
from starload.operators.skew import fits_broadcast
from starload.session import fits_one_task, partitions_for
from starload.sources.scratch import materialize
from starload.sources.table import get_max_value

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _sort_order(order_by: Sequence[Column | str]) -> list[Column]:
    return [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def _partition_by_range(
    rows: DataFrame, sort_cols: Sequence[Column], row_count: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding the partition id ``_range`` and the 0-based index within it, ``_place``.

    Ties are broken by input partition, so even identical rows are distributed. Spark resamples the range
    boundaries for each query, so the result is materialized before anything depends on it.
    """
    partition_args = (
        [] if row_count is None else [partitions_for(rows.sparkSession, row_count)]
    )
    partitioned_df = (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index}
        )
    )


def number_rows(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at ``after + 1``.

    Column names in ``order_by`` sort ascending with nulls last. Tied rows get consecutive numbers.
    """
    partitioned_df = _partition_by_range(rows, _sort_order(order_by), row_count)
    partition_sizes = dict(
        partitioned_df.groupBy("_range").count().collect()
    )  # One row per shuffle partition.
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    row_number = F.expr(f"array({', '.join(map(str, offsets))})[_range] + _place")
    return partitioned_df.select(row_number.alias(output_col), *rows.columns)


def number_batch(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    after: int,
    row_count: int,
) -> DataFrame:
    """Like ``number_rows``, for at most ``row_count`` rows that are read once. Small batches need no extra job."""
    if not fits_one_task(row_count):
        return number_rows(rows, output_col, order_by, after, row_count)
    sorted_df = rows.coalesce(1).sortWithinPartitions(*_sort_order(order_by))
    return sorted_df.select(
        (F.monotonically_increasing_id() + after + 1).alias(output_col), *rows.columns
    )


def clustered(
    rows: DataFrame, order_by: Sequence[str], parts: int | None = None
) -> DataFrame:
    """Sort rows into ``parts`` range partitions (sized by Spark by default) so output files do not overlap."""
    if parts == 1 or (parts is None and fits_broadcast(rows)):
        return rows.coalesce(1).sortWithinPartitions(*order_by)
    return rows.repartitionByRange(
        *([parts] if parts else []), *order_by
    ).sortWithinPartitions(*order_by)


def assign_surrogate_keys(
    rows: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys to new rows, starting after the maximum id in ``existing``.

    If no two distinct rows tie on ``order_by``, the ids do not depend on input order or partitioning.
    """
    max_id = None if existing is None else get_max_value(existing, id_column)
    return number_rows(
        rows, id_column, order_by, after=max_id or 0, row_count=rows.count()
    )


def _prepend_carry_rows(partitioned_df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Add each carry row at index -1 of its group and partition, so it comes first in the window."""
    return union_all([partitioned_df, carry_df.withColumn("_place", F.lit(-1))])


def running_total(
    rows: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group ``running_count``, plus the ``running_total`` and ``group_total`` of ``value_col``."""
    if not group_by:
        return running_total(
            rows.withColumn("_group", F.lit(0)), value_col, order_by, ["_group"]
        ).drop("_group")
    partitioned_df = _partition_by_range(rows, _sort_order([*group_by, *order_by]))
    partition_cols = [*group_by, "_range"]

    # These windows process only one row per group and range partition.
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.count("*").alias("_count"), F.sum(value_col).alias("_sum"))
        .select(
            *partition_cols,
            F.sum("_count").over(preceding_window).alias("_count"),
            F.sum("_sum").over(preceding_window).alias("_sum"),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        "running_count": F.sum("_count").over(running_window),
        "running_total": zero_if_null(F.sum("_sum").over(running_window)),
        "group_total": F.first("group_total").over(running_window),
    }
    combined_df = _prepend_carry_rows(
        partitioned_df.withColumns({"_count": F.lit(1), "_sum": F.col(value_col)}),
        carry_df,
    )
    return (
        combined_df.withColumns(totals)
        .where("_place >= 0")
        .select(*rows.columns, *totals)
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile: the value at 1-based rank ``ceil(percent * n / 100)``.

    Apply it to a histogram whose counts ``running_total`` has summed in ascending order of ``value_col``.
    """
    return F.min(
        F.when(
            F.col("running_total") * 100 >= F.col("group_total") * percent,
            F.col(value_col),
        )
    )


def with_previous_value(
    rows: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the ``value_col`` of the previous row in the group, or null for the first row."""
    partitioned_df = _partition_by_range(
        rows, _sort_order([*group_by, *order_by]), row_count
    )
    partition_cols = [*group_by, "_range"]

    # This window processes one row per group and range partition; only groups spanning a boundary have several.
    range_window = Window.partitionBy(*group_by).orderBy("_range")
    carry_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.max_by(value_col, "_place").alias("_last"))
        .select(*partition_cols, F.lag("_last").over(range_window).alias(value_col))
        .where(F.isnotnull(value_col))
    )
    previous_value = F.lag(value_col).over(
        Window.partitionBy(*partition_cols).orderBy("_place")
    )
    return (
        _prepend_carry_rows(partitioned_df, carry_df)
        .withColumn(output_col, previous_value)
        .where("_place >= 0")
        .select(*rows.columns, output_col)
    )
