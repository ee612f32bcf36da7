"""Projection, union and deduplication helpers.

Deduplication uses an aggregation rather than a window, so map-side partial aggregation shuffles a hot key
only once per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import as_column


def project_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select and alias columns. ``mapping`` maps each output name to its source column or expression."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def count_by_key_and_source(parts: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per ``key``, with a row count column for each named DataFrame in ``parts``."""
    tagged_df = union_all(
        df.select(key, F.lit(name).alias("_part")) for name, df in parts.items()
    )
    return tagged_df.groupBy(key).agg(
        *(F.count_if(F.col("_part") == name).alias(name) for name in parts)
    )


def literal_rows(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few records without starting a Python worker. Integers are cast to bigint."""

    def to_literal(name: str, value: object) -> Column:
        return (
            F.lit(value).cast("bigint") if type(value) is int else F.lit(value)
        ).alias(name)

    structs = (
        F.struct(*(to_literal(name, value) for name, value in record.items()))
        for record in records
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def distinct_rows(
    df: DataFrame, columns: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the distinct combinations of ``columns``, including nulls, optionally with their row counts."""
    if count_as:
        return df.groupBy(*columns).agg(F.count("*").alias(count_as))
    return df.select(*columns).distinct()


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorting by ``order_by`` and breaking ties on all other columns.

    The sort is ascending with nulls last and covers the whole row, so the result does not depend on input
    order or partitioning. Null keys form one group.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not sort_cols:
        return df.distinct()
    nulls_last_fields = (
        field
        for name in sort_cols
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    )
    deduped_df = df.groupBy(*keys).agg(
        F.min(F.struct(*nulls_last_fields)).alias("_first")
    )
    return deduped_df.select(*keys, "_first.*").select(*df.columns)


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key, treating nulls as smallest.

    ``count_as`` names an extra column with the input row count per key. Also supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_exprs = {count_as: F.count("*").alias(count_as)} if count_as else {}
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    grouped_df = df.groupBy(*keys).agg(latest, *count_exprs.values())
    return grouped_df.select(*keys, "_latest.*", *count_exprs).select(
        *df.columns, *count_exprs
    )
