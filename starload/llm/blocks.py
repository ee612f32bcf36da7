"""Look up corpus-wide n-gram statistics for document blocks using a request/reply shuffle.

The corpus is materialized once, in compressed blocks of a few megabytes. Each block sends one request per distinct
key, which limits skew: a hot key covering a third of the corpus costs no more than one that occurs once per block.
Spark groups requests into buckets by key, and replies by block. Replies preserve request order, so positions and
document IDs do not need to be shuffled with them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.arrays import HashGroups, hash_integers
from starload.llm.frames import (
    Columns,
    configure_batch_bytes,
    split_batches,
    batch_to_columns,
    extend_schema,
    materialize_and_cleanup,
    materialize_with_metrics,
)
from starload.llm.parcels import (
    PARCEL_SCHEMA,
    Records,
    ShuffleRoute,
    required_bits,
    compress,
    decompress,
    route_parcels,
    pack,
    build_parcel_table,
    unpack,
)
from starload.operators.rows import union_all

# Request bytes that a task processes at a time, as a multiple of a block's text size.
_BUCKET_SIZE = 6


class Block(NamedTuple):
    """A batch of documents and the address used to route replies to it."""

    address: int
    rows: pa.RecordBatch


@dataclass(frozen=True)
class BlockStore:
    """Document blocks materialized in shared storage.

    Callbacks receive each ``Block``, followed by that block's records from each DataFrame in ``replies``.
    """

    stored: DataFrame
    schema: StructType
    count: int
    row_count: int
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, size_factor: float = 1) -> BlockStore:
        """Materialize documents without a shuffle, in blocks of ``size_factor`` times the configured batch size."""
        block_bytes = math.ceil(configure_batch_bytes(docs.sparkSession) * size_factor)

        def serialize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(
                split_batches(batches, block_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                block = _serialize_block(
                    hash_integers(np.array([index])).view(np.int64)[0], batch
                )
                with_stats = block.append_column("rows", [[len(batch)]]).append_column(
                    "bytes", [[batch["text"].nbytes]]
                )
                yield from with_stats.to_batches()

        blocks = docs.mapInArrow(
            serialize_batches, f"{PARCEL_SCHEMA}, rows long, bytes long"
        )
        stored, metrics = materialize_with_metrics(
            blocks, count=F.count("*"), rows=F.sum("rows"), bytes=F.sum("bytes")
        )
        return cls(
            stored,
            docs.schema,
            metrics["count"],
            metrics["rows"] or 0,
            metrics["bytes"] or 0,
        )

    def ask(
        self,
        request_fn: Callable[..., Records],
        reply_fn: Callable[[Records], Records],
        *replies: DataFrame,
        size: float,
    ) -> DataFrame:
        """Shuffle the requests from all blocks by ``key``, then compute and materialize the replies.

        Args:
            request_fn: Builds a block's request records, with a 64-bit hash as ``key``.
            reply_fn: Receives the requests for a key range, along with the source ``block`` and the lower bound
                of the ``bucket``. If it returns one record per request, each block receives its replies in key
                order. It may also return other records, specifying the destination ``block`` for each.
            size: Estimated total request size in bytes, which determines the number of buckets.
        """
        bits = required_bits(
            math.ceil(
                size / (_BUCKET_SIZE * configure_batch_bytes(self.stored.sparkSession))
            )
        )
        request_route = ShuffleRoute.between(
            self.count, 1 << bits, "key", bits, origin="block"
        )
        reply_route = ShuffleRoute.between(1 << bits, self.count, "block", 64)

        def build_requests(block: Block, *known: Records) -> pa.Table:
            return request_route.start(request_fn(block, *known), block.address)

        def build_replies(parcels: pa.Table) -> pa.Table:
            records = unpack(parcels, request_route.origin)
            bucket = np.int64(parcels["address"][0].as_py())
            records["bucket"] = np.broadcast_to(
                bucket.view(np.uint64), len(records["key"])
            )
            return reply_route.start(
                {"block": records["block"], **reply_fn(records)}, bucket
            )

        requests = route_parcels(
            self._apply(build_requests, PARCEL_SCHEMA, replies), request_route
        )
        return materialize_and_cleanup(
            route_parcels(
                requests.groupBy("address").applyInArrow(build_replies, PARCEL_SCHEMA),
                reply_route,
            )
        )

    def select(
        self,
        compute: Callable[..., Columns],
        schema: StructType | str,
        *replies: DataFrame,
    ) -> DataFrame:
        """Apply ``compute`` to each block and return the results as a DataFrame."""
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return self._apply(
            lambda *known: pa.table(compute(*known), schema=arrow_schema),
            schema,
            replies,
        )

    def extend(
        self, compute: Callable[..., Columns], added_schema: str, *replies: DataFrame
    ) -> DataFrame:
        """Return the documents as a DataFrame, adding the ``added_schema`` columns produced by ``compute``."""
        return self.select(
            partial(_add_computed_columns, compute),
            extend_schema(self.schema, added_schema),
            *replies,
        )

    def rewrite(
        self, compute: Callable[..., Columns], added_schema: str, *replies: DataFrame
    ) -> BlockStore:
        """Materialize a copy of the blocks, adding the ``added_schema`` columns produced by ``compute``."""

        def rewrite_block(block: Block, *known: Records) -> pa.Table:
            return _serialize_block(
                block.address,
                pa.record_batch(_add_computed_columns(compute, block, *known)),
            )

        stored = materialize_and_cleanup(
            self._apply(rewrite_block, PARCEL_SCHEMA, replies)
        )
        return replace(
            self, stored=stored, schema=extend_schema(self.schema, added_schema)
        )

    def _apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        replies: Sequence[DataFrame],
    ) -> DataFrame:
        topics = range(1, len(replies) + 1)

        def apply_without_replies(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in _deserialize_blocks(batch):
                    yield from func(block).to_batches()

        def apply_with_replies(parcels: pa.Table) -> pa.Table:
            (block,) = _deserialize_blocks(
                parcels.filter(pc.equal(parcels["topic"], 0))
            )
            return func(
                block,
                *(
                    _unpack_or_empty(parcels.filter(pc.equal(parcels["topic"], topic)))
                    for topic in topics
                ),
            )

        if not replies:
            return self.stored.mapInArrow(apply_without_replies, schema)
        parcels = union_all(
            [
                df.select("address", "sender", "content", F.lit(topic).alias("topic"))
                for topic, df in enumerate([self.stored, *replies])
            ]
        )
        return parcels.groupBy("address").applyInArrow(apply_with_replies, schema)


def store_as_replies(df: DataFrame) -> DataFrame:
    """Materialize rows as unordered replies, routed by their ``block`` column. Values must be numeric and non-null."""

    def pack_replies(group: pa.Table) -> pa.Table:
        return pack(
            {name: group[name].to_numpy() for name in group.column_names},
            "block",
            64,
            sender=0,
        )

    return materialize_and_cleanup(
        df.groupBy("block").applyInArrow(pack_replies, PARCEL_SCHEMA)
    )


def build_count_requests(groups: HashGroups) -> Records:
    """Build requests for the corpus-wide count of each hash."""
    return {"key": groups.hashes, "count": groups.sizes}


def total_counts(questions: Records) -> Records:
    """Return the corpus-wide key count for each request from ``build_count_requests``."""
    groups = HashGroups(questions["key"])
    return {"count": groups.spread(groups.sum(questions["count"]))}


def _serialize_block(address: int, rows: pa.RecordBatch | pa.Table) -> pa.Table:
    return build_parcel_table(np.array([address], np.int64), address, [compress(rows)])


def _deserialize_blocks(serialized: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for address, content in zip(serialized["address"], serialized["content"]):
        yield Block(address.as_py(), decompress(content))


def _unpack_or_empty(parcels: pa.Table) -> Records:
    return (
        unpack(parcels) if len(parcels) else defaultdict(partial(np.zeros, 0, np.int64))
    )


def _add_computed_columns(
    compute: Callable[..., Columns], block: Block, *known: Records
) -> Columns:
    return {**batch_to_columns(block.rows), **compute(block, *known)}
