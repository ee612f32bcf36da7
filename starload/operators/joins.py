"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.rows import union_all
from starload.operators.skew import (
    SALT,
    Key,
    hint_hash_join,
    fits_broadcast,
    estimate_salt_counts,
    replicate_per_salt,
    add_salt,
)
from starload.session import partitions_for, shuffle_partitions


def _join(
    rows: DataFrame,
    table: DataFrame,
    join_key: Key,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    right_aliases = {name: f"_their_{name}" for name in join_key}
    condition = " AND ".join(
        f"`{left_col}` {'<=>' if null_safe else '='} `{right_col}`"
        for left_col, right_col in right_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(SALT, *right_aliases.values())


def prefilter_by_keys(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``table`` rows whose key occurs in ``batch``, using null-safe equality.

    Spark cannot broadcast the left side of an outer or anti join, so it would shuffle a large table even for a
    small batch. If the batch is within the broadcast threshold, its keys filter the table during the scan instead.
    """
    if fits_broadcast(table) or not fits_broadcast(batch):
        return table
    return _join(
        table, batch.select(*keys).distinct(), tuple(keys), "left_semi", null_safe=True
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key.

    If either side is within the broadcast threshold, the other is not shuffled. Otherwise, the hot keys of
    ``rows`` are salted and only the lookup rows for those keys are replicated.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        key_source: A DataFrame with the same key distribution as ``rows`` that is cheaper to scan.
    """
    join_key = tuple(keys)
    stats_df = rows if key_source is None else key_source
    if fits_broadcast(table) or fits_broadcast(stats_df):
        return _join(
            rows, prefilter_by_keys(rows, table, join_key), join_key, how, null_safe
        )
    table = hint_hash_join(table)
    salt_count = estimate_salt_counts(stats_df, [join_key]).get(join_key)
    if salt_count is None:
        return _join(rows, table, join_key, how, null_safe)
    return _join(
        add_salt(rows, salt_count),
        replicate_per_salt(table, salt_count),
        (*join_key, SALT),
        how,
        null_safe,
    )


def lookup_all(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    key_replacements: Mapping[str, Column] | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to several lookup tables. ``tables`` maps each join column to its table.

    ``key_replacements`` maps a join column to an expression that replaces it right after its join, reducing the
    data in later shuffles. See ``lookup`` for ``key_source``.
    """
    stats_df = rows if key_source is None else key_source
    large_table_keys = [
        name for name, table in tables.items() if not fits_broadcast(table)
    ]
    if large_table_keys and not fits_broadcast(stats_df):
        salt_counts = estimate_salt_counts(
            stats_df, [(name,) for name in large_table_keys]
        )
        prepared_tables = {
            name: hint_hash_join(tables[name]) for name in large_table_keys
        }
    else:
        salt_counts = {}
        prepared_tables = {
            name: prefilter_by_keys(rows, tables[name], [name])
            for name in large_table_keys
        }

    # Derive every salt from one hash of all keys, so no key column has to be retained after its own join.
    joined_df = rows.withColumn("_keys", F.hash(*tables)) if salt_counts else rows
    for name in _plan_join_order(tables, large_table_keys):
        table, salt_count = prepared_tables.get(name, tables[name]), salt_counts.get(
            (name,)
        )
        if salt_count is None:
            joined_df = _join(joined_df, table, (name,))
        else:
            joined_df = _join(
                add_salt(joined_df, salt_count, ["_keys"]),
                replicate_per_salt(table, salt_count),
                (name, SALT),
            )
        if key_replacements and name in key_replacements:
            joined_df = joined_df.withColumn(name, key_replacements[name])
    return joined_df.drop("_keys")


def _plan_join_order(
    tables: Mapping[str, DataFrame], large_table_keys: Sequence[str]
) -> list[str]:
    """Order the joins to minimize the string columns added before each shuffle join with a large table."""
    string_col_counts = {
        key: sum(
            data_type == "string" for column, data_type in table.dtypes if column != key
        )
        for key, table in tables.items()
    }
    small_table_keys = [key for key in tables if key not in large_table_keys]
    return [
        *(key for key in small_table_keys if not string_col_counts[key]),
        *sorted(large_table_keys, key=string_col_counts.get),
        *(key for key in small_table_keys if string_col_counts[key]),
    ]


def shuffled_lookup(
    rows: DataFrame, table: DataFrame, join_key: Key, salt_count: Column | None = None
) -> DataFrame:
    """Left-join ``rows`` to a table without broadcasting it, e.g. when the table is rebuilt on every iteration.

    ``salt_count`` is the result of ``estimate_salt_counts`` for the key, so all iterations can reuse one estimate.
    """
    fits_hash_join = fits_broadcast(table, shuffle_partitions(rows.sparkSession))
    table = table.hint("shuffle_hash" if fits_hash_join else "merge")
    if salt_count is None:
        return _join(rows, table, join_key)
    return _join(
        add_salt(rows, salt_count),
        replicate_per_salt(table, salt_count),
        (*join_key, SALT),
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that left-joins ``rows`` to a given table, for use in iterative algorithms.

    The rows are salted, repartitioned and cached once, so each iteration shuffles only its lookup table.
    Even small tables are not broadcast, since the broadcasts from all iterations would accumulate in one process.
    """
    join_key = tuple(keys)
    salt_count = estimate_salt_counts(rows, [join_key]).get(join_key, F.lit(1))
    salted_key = (*join_key, SALT)
    partitioned_df = add_salt(rows, salt_count).repartition(
        partitions_for(rows.sparkSession, rows.count()), *salted_key
    )
    cached_df = partitioned_df.sortWithinPartitions(*salted_key).persist()
    try:
        yield lambda table: _join(
            cached_df, replicate_per_salt(table, salt_count).hint("merge"), salted_key
        )
    finally:
        cached_df.unpersist()


def join_as_of(
    rows: DataFrame, observations: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to the latest observation for its key on or before its date, adding ``observed_on``.

    ``observations`` must have one row per key and date. An observation with a null date applies until the first
    dated one, and to rows with a null date. Both sides are merged in date order in a single shuffle, with the
    rows of hot keys salted and their observations replicated.
    """
    value_cols = [name for name in observations.columns if name not in (key, date_col)]
    observation_struct = F.struct(
        F.col(date_col).alias("observed_on"), *value_cols
    ).alias("_seen")
    packed_observations = observations.where(F.isnotnull(key)).select(
        key, date_col, observation_struct
    )
    # Each salt replicates the key's full history, so use fewer salts than for a regular lookup.
    salt_count = estimate_salt_counts(rows, [(key,)], salts_per_partition=4).get(
        (key,), F.lit(1)
    )
    date_window = Window.partitionBy(key, SALT).orderBy(date_col, F.isnull("_seen"))
    latest = F.last("_seen", ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all(
            [
                add_salt(rows, salt_count),
                replicate_per_salt(packed_observations, salt_count),
            ]
        )
        .withColumn("_latest", latest)
        .where(F.isnull("_seen"))
        .select(*rows.columns, "_latest.*")
    )


def intersect_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present on both sides, using null-safe equality.

    A single aggregation over both sides shuffles each key once per task, regardless of duplicates.
    """
    return _filter_keys_by_side(left, right, keys, F.min("_side") < F.max("_side"))


def subtract_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present only in ``left``, using the same null-safe approach as ``intersect_keys``."""
    return _filter_keys_by_side(left, right, keys, F.max("_side") == 1)


def _filter_keys_by_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    tagged_keys = left.select(*keys, F.lit(1).alias("_side")).union(
        prefilter_by_keys(left, right, keys).select(*keys, F.lit(2))
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(condition.alias("_wanted"))
        .where("_wanted")
        .select(*keys)
    )


def filter_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    null_safe: bool = True,
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``, preserving duplicates.

    With ``null_safe=False``, a key containing a null never matches, so its row is always treated as new.
    """
    existing_keys = existing.select(*keys)
    keys_to_exclude = (
        existing_keys
        if fits_broadcast(existing_keys)
        else intersect_keys(incoming, existing_keys, keys)
    )
    return lookup(incoming, keys_to_exclude, keys, "left_anti", null_safe=null_safe)
