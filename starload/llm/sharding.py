"""Partition a corpus into equal-sized shards along a Hilbert curve, to enable data skipping on multiple columns.

A lexicographic sort only clusters the first column. The Hilbert curve preserves locality across all of them, so
each contiguous range has a compact bounding box and each file has a narrow min/max range in every column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.frames import unwrap_input_columns, wrap_input_columns
from starload.operators.ordering import number_rows, running_total
from starload.session import map_concurrently
from starload.sources.scratch import scratch_scope

_INDEX_BITS = 63


def assign_shards(
    docs: DataFrame, cluster_cols: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the consecutive zero-based position in the shard.

    Each column in ``cluster_cols`` is quantized into 2 ** ``bits`` buckets by exact quantiles, which preserves its
    order regardless of type or skew. Shards are contiguous curve ranges whose row counts differ by at most one.
    The input is scanned several times, so materialize it first if it is expensive to compute.

    Nulls go to the lowest bucket. Ties are broken by ``doc_id``, so a hot key can span several shards. Duplicate
    rows each get a slot. With fewer rows than shards, some shards are empty. The text column is not inspected.
    """
    if num_shards < 1 or bits < 1 or not 0 < bits * len(cluster_cols) <= _INDEX_BITS:
        raise ValueError(
            f"Expected a positive number of shards, and from 1 to {_INDEX_BITS} bits in all dimensions"
        )
    with scratch_scope(docs.sparkSession):
        column_dfs = [docs.select(F.col(name).alias("value")) for name in cluster_cols]
        quantiles = map_concurrently(
            docs.sparkSession,
            lambda column_df: _compute_quantiles(column_df, 1 << bits),
            column_dfs,
        )

    @F.arrow_udf("long")
    def curve_index(*batch: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.stack([_quantize(*pair) for pair in zip(batch, quantiles)]), bits
            )
        )

    indexed = wrap_input_columns(
        docs, curve_index=curve_index(*cluster_cols), tie=F.col("doc_id")
    )
    row_count = docs.count()
    numbered = number_rows(
        indexed, "number", ["curve_index", "tie"], after=-1, row_count=row_count
    )
    shard = F.expr(f"int(number * {num_shards} div {max(row_count, 1)})")
    slot = F.expr(
        f"number - (shard * {row_count}L + {num_shards - 1}) div {num_shards}"
    )
    sharded = numbered.withColumn("shard", shard)
    return unwrap_input_columns(
        sharded, curve_index=F.col("curve_index"), shard=F.col("shard"), slot=slot
    )


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(folder)


def shard_bounds(sharded: DataFrame, cluster_cols: Sequence[str]) -> DataFrame:
    """Return each shard's ``row_count`` and the min/max of each clustering column, for data skipping."""
    bounds = (
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in cluster_cols
        for agg_func in (F.min, F.max)
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("row_count"), *bounds)


def _compute_quantiles(column_df: DataFrame, num_buckets: int) -> pa.Array:
    """Return the ``num_buckets - 1`` quantile boundaries, unordered. Frequent values can appear more than once."""
    cumulative_counts = running_total(
        column_df.where(F.isnotnull("value")).groupBy("value").count(),
        "count",
        ["value"],
    )
    bucket_template = "least(({}) * {cells} div group_total, {cells} - 1)"
    repeat_count = f"{bucket_template.format('running_total', cells=num_buckets)} - {bucket_template.format('running_total - count', cells=num_buckets)}"
    return (
        cumulative_counts.selectExpr(
            f"explode(array_repeat(value, int({repeat_count})))"
        )
        .toArrow()
        .column(0)
        .combine_chunks()
    )


def _quantize(values: pa.Array, quantiles: pa.Array) -> np.ndarray:
    """Map each value to its quantile bucket, using the middle bucket if it spans several."""
    ranks = pc.rank(
        pa.concat_arrays([quantiles.cast(values.type), values]), tiebreaker="dense"
    ).to_numpy()
    bounds = np.sort(ranks[: len(quantiles)])
    ranks = ranks[len(quantiles) :]
    buckets = (
        np.searchsorted(bounds, ranks, "left")
        + np.searchsorted(bounds, ranks, "right")
        + 1
    ) // 2
    return np.where(values.is_valid(), buckets, 0)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point in ``coordinates``, shaped (dimensions, points) (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = axis >> level & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_upper_half, lower_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits form a Gray code. Decode it with a prefix XOR to get the index.
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
