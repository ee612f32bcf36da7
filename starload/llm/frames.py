"""Shared DataFrame helpers for tokenization, materialization and size-bounded batching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.arrays import lengths_to_offsets, run_starts
from starload.session import setting
from starload.sources.scratch import materialize, materialize_and_measure

Columns = Mapping[str, np.ndarray | pa.Array]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Config key for the bytes of text a task processes per batch. A batch may exceed this by at most one document.
BATCH_BYTES_CONF = "spark.starload.text.batchBytes"
_DEFAULT_BATCH_BYTES = str(4 << 20)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), body)[0]


def is_bottom_k_candidate(hash_col: Column, k: int, row_count: Column | int) -> Column:
    """Return a prefilter that leaves few rows to sort but keeps the ``k`` lowest hashes with very high probability."""
    return (hash_col / 2.0**64 + 0.5) * row_count <= 2 * k + 100


def materialize_and_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files, which can be as large as the corpus."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_and_cleanup``, but also compute the named aggregates in the same pass."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_and_measure(rows, **aggregates)


def wrap_input_columns(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in the ``given`` struct to avoid name collisions with the added ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("given"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_input_columns(rows: DataFrame, /, **output_columns: Column) -> DataFrame:
    """Undo ``wrap_input_columns`` and add ``output_columns``, replacing any input columns with the same name."""
    input_struct = F.col("given")
    for name, column in output_columns.items():
        input_struct = input_struct.withField(name, column)
    return rows.select(input_struct.alias("given")).select("given.*")


def configure_batch_bytes(spark: SparkSession) -> int:
    """Return the session's ``BATCH_BYTES_CONF`` value. A Python worker needs about 50 times that much memory.

    Also lowers Spark's Arrow batch size from its 64 MB default, unless it is set explicitly. The change persists
    for the session, because Spark reads the setting only at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES)
    return int(spark.conf.get(BATCH_BYTES_CONF, _DEFAULT_BATCH_BYTES))


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``batch_bytes`` of text, excluding its last document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*run_starts(lengths_to_offsets(sizes)[:-1] // batch_bytes), len(batch)]
        ):
            yield batch[start:end]
    # Python workers are reused across tasks, so release unused memory instead of staying at peak usage.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with the fields in ``columns_ddl`` appended, replacing any with the same name."""
    fields = StructType.fromDDL(columns_ddl).fields
    names = {field.name for field in fields}
    return StructType(
        [*(field for field in schema if field.name.lower() not in names), *fields]
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the batch's columns keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def extend_batches(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    columns_ddl: str,
    batch_bytes: int,
) -> DataFrame:
    """Add the columns in ``columns_ddl`` by applying ``compute`` to each batch of texts, without a shuffle."""
    schema = extend_schema(docs.schema, columns_ddl)
    arrow_schema = to_arrow_schema(schema)

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield pa.record_batch(
                {**batch_to_columns(batch), **compute(batch["text"])},
                schema=arrow_schema,
            )

    return docs.mapInArrow(add_columns, schema)
