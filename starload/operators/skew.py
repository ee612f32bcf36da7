"""Size estimation, hot key detection and salting for skewed joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import shuffle_partitions

Key = tuple[str, ...]

SALT = "_salt"

# Fraction of rows sampled to estimate key frequencies. The estimates affect partitioning, never join results.
_SAMPLE_FRACTION = 0.02


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, parts: float = 1) -> bool:
    """Return whether the estimated size of ``df`` divided by ``parts`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold * parts


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Put rows that are within the broadcast limit into one partition, where aggregating them needs no shuffle."""
    return df.coalesce(1) if fits_broadcast(df) else df


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if each shuffle partition of ``table`` is small, to avoid sorting the other side."""
    use_hash_join = not fits_broadcast(table) and fits_broadcast(
        table, shuffle_partitions(table.sparkSession)
    )
    return table.hint("shuffle_hash") if use_hash_join else table


def estimate_salt_counts(
    df: DataFrame, keys: Sequence[Key], salts_per_partition: int = 16
) -> dict[Key, Column]:
    """Map each skewed join key to an expression for the number of salts that a row's key value needs.

    All keys are sampled in one pass. A value is hot if it fills over half a shuffle partition, at any partition count,
    and gets partitions roughly in proportion to its row share. Salts hash to arbitrary partitions, so an even load
    needs several per partition. Salt counts are powers of two, so a few set lookups resolve a value's count.
    """
    # Cast so the hash matches on both sides of a join whose key types differ.
    key_hashes = [
        F.hash(*(F.col(name).try_cast(df.schema[name].dataType) for name in key))
        for key in keys
    ]
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).select(
        F.posexplode(F.array(*key_hashes)).alias("key_no", "value")
    )
    value_counts = sample_df.groupBy("key_no", "value").count()
    row_fraction = (
        F.col("count") * len(keys) / value_counts.agg(F.sum("count")).scalar()
    )
    num_partitions = shuffle_partitions(df.sparkSession)
    hot_values = value_counts.where(row_fraction > 1 / (2 * num_partitions))
    log2_salt_count = F.greatest(
        F.ceil(F.log2(row_fraction * num_partitions * salts_per_partition)), F.lit(0)
    )

    salt_tiers = defaultdict(lambda: defaultdict(list))
    for key_index, value, exponent in hot_values.select(
        "key_no", "value", log2_salt_count
    ).collect():
        salt_tiers[key_index][1 << exponent].append(value)
    return {
        keys[key_index]: F.coalesce(
            *(
                F.when(key_hashes[key_index].isin(values), n)
                for n, values in values_by_salt_count.items()
            ),
            F.lit(1),
        )
        for key_index, values_by_salt_count in salt_tiers.items()
    }


def add_salt(
    df: DataFrame, salt_count: Column, salt_by: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``SALT`` column in ``[0, salt_count)`` that is deterministic across task retries.

    The salt hashes the input partition id, which separates exact duplicates, and the ``salt_by`` columns. These
    default to the integer and date columns, which hash quickly and, unlike floats, recompute exactly.
    """
    if salt_by is None:
        salt_by = [
            name
            for name, data_type in df.dtypes
            if data_type in ("bigint", "int", "date")
        ]
    return df.withColumn(
        SALT, F.pmod(F.hash(F.spark_partition_id(), *salt_by), salt_count)
    )


def replicate_per_salt(table: DataFrame, salt_count: Column) -> DataFrame:
    """Replicate each row for every ``SALT`` value that ``add_salt`` can assign to its key."""
    return table.withColumn(SALT, F.explode(F.sequence(F.lit(0), salt_count - 1)))
