"""Pack many small records into a single Spark row to reduce shuffle overhead.

A corpus has roughly as many n-grams as words. Shuffling each as a separate row would cost several times the payload
size. A parcel is a compressed Arrow table of the records from one ``sender`` to one destination ``address``.
Both identifiers are 64-bit hashes or hash prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import run_starts

# Equal-length columns keyed by name. A two-dimensional column holds a fixed number of values per record.
Records = dict[str, np.ndarray]

PARCEL_SCHEMA = "address long, sender long, content binary"

# Limit each sender to 2 ** _FAN_OUT_BITS parcels to avoid tiny parcels as the corpus grows.
_FAN_OUT_BITS = 9


def compress(table: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 2), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def decompress(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by ``compress``."""
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def build_parcel_table(
    addresses: np.ndarray, sender: int, payloads: Iterable[bytes]
) -> pa.Table:
    """Build an Arrow table that matches ``PARCEL_SCHEMA``."""
    senders = np.full(len(addresses), sender, np.int64)
    return pa.table(
        {
            "address": addresses.view(np.int64),
            "sender": senders,
            "content": pa.array(payloads, "binary"),
        }
    )


def pack(records: Records, key_column: str, prefix_bits: int, sender: int) -> pa.Table:
    """Partition records into parcels by the leading ``prefix_bits`` of ``key_column``, preserving record order.

    When all 64 bits are used, the key column duplicates the address and is omitted from the payload.
    """
    addresses = records[key_column].view(np.uint64) & (
        (1 << 64) - (1 << 64 - prefix_bits)
    )
    columns = {
        name: _downcast(column)
        for name, column in records.items()
        if name != key_column or prefix_bits < 64
    }
    if (addresses[1:] < addresses[:-1]).any():
        order = np.argsort(addresses, kind="stable")
        addresses, columns = addresses[order], {
            name: column[order] for name, column in columns.items()
        }
    starts = run_starts(addresses)
    payloads = [
        compress(
            pa.record_batch(
                [_to_arrow(column[start:end]) for column in columns.values()],
                list(columns),
            )
        )
        for start, end in pairwise([*starts, len(addresses)])
    ]
    return build_parcel_table(addresses[starts], sender, payloads)


def unpack(parcels: pa.Table | pa.RecordBatch, origin: str | None = None) -> Records:
    """Unpack one or more parcels into records ordered by sender. Signed integers are upcast to int64.

    If ``origin`` names a column that does not exist yet, it is added and filled with each record's sender.
    """
    payloads = list(parcels["content"])
    senders = parcels["sender"].to_numpy()
    order = np.argsort(senders.view(np.uint64))
    batches = [decompress(payloads[index]) for index in order]
    records = {}
    for index, name in enumerate(batches[0].schema.names):
        chunks = [_to_numpy(batch.column(index)) for batch in batches]
        records[name] = np.concatenate(
            chunks, dtype=np.int64 if chunks[0].dtype.kind == "i" else None
        )
    if origin and origin not in records:
        records[origin] = np.repeat(senders[order], [len(batch) for batch in batches])
    return records


def _downcast(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind != "i" or not len(column):
        return column
    return column.astype(
        np.min_scalar_type(min(int(column.min()), -int(column.max()) - 1)), copy=False
    )


def _to_arrow(column: np.ndarray) -> pa.Array:
    """Convert a column to Arrow, byte-shuffling numbers since high bytes of small or sorted values compress well."""
    if column.ndim > 1:
        return pa.FixedSizeListArray.from_arrays(column.ravel(), column.shape[1])
    if column.dtype == bool:
        data = np.packbits(column, bitorder="little")
    else:
        data = (
            np.ascontiguousarray(column)
            .view(np.uint8)
            .reshape(len(column), column.itemsize)
            .T.ravel()
        )
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(column.dtype), len(column), [None, pa.py_buffer(data)]
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_fixed_size_list(column.type):
        return column.flatten().to_numpy().reshape(-1, column.type.list_size)
    data = np.frombuffer(column.buffers()[1], np.uint8)
    if pa.types.is_boolean(column.type):
        return np.unpackbits(data, count=len(column), bitorder="little").view(bool)
    values = np.empty(len(column), column.type.to_pandas_dtype())
    for byte_index, byte_plane in enumerate(
        data[: values.nbytes].reshape(values.itemsize, len(values))
    ):
        values.view(np.uint8)[byte_index :: values.itemsize] = byte_plane
    return values


class ShuffleRoute(NamedTuple):
    """A shuffle plan that partitions records by increasingly long prefixes of column ``by``, from ``steps[0]`` bits.

    A single shuffle suffices for a few receivers. With many, each additional stage partitions on the next bits, as in
    a radix sort. If receivers need each record's original sender, ``origin`` names the column that stores it.
    """

    by: str
    steps: tuple[int, ...]
    sender_bits: int
    origin: str | None

    @classmethod
    def between(
        cls,
        num_senders: int,
        num_receivers: int,
        key_column: str,
        address_bits: int,
        origin: str | None = None,
    ) -> ShuffleRoute:
        """Plan a route for the given sender and receiver counts, with receiver addresses of ``address_bits`` bits."""
        intermediate_steps = range(
            _FAN_OUT_BITS, required_bits(num_receivers), _FAN_OUT_BITS
        )
        return cls(
            key_column,
            (*intermediate_steps, address_bits),
            required_bits(num_senders),
            origin,
        )

    def start(self, records: Records, sender: int) -> pa.Table:
        """Pack a sender's records for the first shuffle."""
        return pack(records, self.by, self.steps[0], sender)


def route_parcels(parcels_df: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Repack parcels from ``route.start`` through the remaining shuffle stages until they have their final address."""
    for partitioned_bits, prefix_bits in pairwise(route.steps):
        parcels_df = _repack(
            parcels_df, route, prefix_bits, max(route.sender_bits - partitioned_bits, 1)
        )
    return parcels_df


def _repack(
    parcels_df: DataFrame, route: ShuffleRoute, prefix_bits: int, sender_bits: int
) -> DataFrame:
    def repack_group(group: pa.Table) -> pa.Table:
        return pack(
            unpack(group, route.origin),
            route.by,
            prefix_bits,
            group["sender"].to_numpy().min(),
        )

    bucketed_df = parcels_df.withColumn(
        "senders", F.shiftrightunsigned("sender", 64 - sender_bits)
    )
    return bucketed_df.groupBy("address", "senders").applyInArrow(
        repack_group, PARCEL_SCHEMA
    )


def required_bits(count: int) -> int:
    """Return the number of bits needed to represent ``count`` distinct values."""
    return max(count - 1, 0).bit_length()
