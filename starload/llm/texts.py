"""Vectorized operations on a batch of texts stored as a flat array of bytes, words or characters."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starload.llm.arrays import (
    hash_windows,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    hash_integers,
)

# Batch sizes for winnowing windows and hashing spans, chosen to keep the working set in the CPU cache.
_WINNOWED_AT_ONCE = 1 << 15
_HASHED_AT_ONCE = 1 << 14


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row r is ``items[offsets[r]:offsets[r + 1]]``."""

    items: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of items in each row."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each item position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all windows of ``length`` items that fit within a single row."""
        return concat_ranges(self.offsets[:-1], self.offsets[1:] - length + 1)

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each row and return their row indices, starts and ends."""
        rows = self.rows_at(starts)
        starts, ends = merge_spans(starts + rows, ends + rows)
        rows = (
            np.searchsorted(
                self.offsets + np.arange(len(self.offsets)), starts, "right"
            )
            - 1
        )
        return rows, starts - rows, ends - rows

    def span_lists(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Collect the spans from ``merged`` into one list per row, with row-relative offsets."""
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[rows], ends - self.offsets[rows]], ["start", "end"]
        )
        return collect_lists_by_row(spans, rows, len(self.offsets) - 1)


def collect_lists_by_row(
    values: pa.Array | np.ndarray, rows: np.ndarray, row_count: int
) -> pa.Array:
    """Collect values into one list per row. The values must already be sorted by row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), values
    )


def flatten_lists(lists: pa.Array) -> RaggedArray:
    """Flatten an Arrow array of numeric lists into a ragged array."""
    return RaggedArray(
        lists.flatten().to_numpy(), lengths_to_offsets(lists.value_lengths().to_numpy())
    )


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a byte array into Arrow binary values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def pack_byte_windows(data: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack the ``width`` bytes starting at each position into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return windows if width == 8 else windows & ((1 << 8 * width) - 1)


def hash_spans(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full content. Spans must be non-empty."""
    chunks = pack_byte_windows(items.view(np.uint8))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _HASHED_AT_ONCE):
        batch = slice(batch_start, batch_start + _HASHED_AT_ONCE)
        hashes[batch] = _hash_chunks(
            chunks, starts[batch] * items.itemsize, ends[batch] * items.itemsize
        )
    return hashes


def _hash_chunks(
    chunks: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each span's 8-byte chunks. The first two take a fast path, as few words are longer."""

    def read_chunks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return chunks[positions] << (8 * np.maximum(positions + 8 - limits, 0)).view(
            np.uint64
        )

    def hash_tail_chunks(
        span_indices: np.ndarray, chunk_indices: np.ndarray
    ) -> np.ndarray:
        return hash_integers(
            read_chunks(starts[span_indices] + 8 * chunk_indices, ends[span_indices])
            ^ hash_integers(chunk_indices)
        )

    sizes = ends - starts
    hashes = hash_integers(read_chunks(starts, ends)) + sizes.view(np.uint64)
    over_one_chunk = np.flatnonzero(sizes > 8)
    hashes[over_one_chunk] += hash_tail_chunks(over_one_chunk, np.array([1]))
    over_two_chunks = np.flatnonzero(sizes > 16)
    counts = (sizes[over_two_chunks] - 9) // 8
    remaining_hashes = hash_tail_chunks(
        np.repeat(over_two_chunks, counts),
        concat_ranges(np.full_like(counts, 2), counts + 2),
    )
    hashes[over_two_chunks] += np.add.reduceat(
        remaining_hashes, lengths_to_offsets(counts)[:-1]
    )
    return hashes


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values in ``mask``, split at row boundaries."""
    padded = np.concatenate([[False], mask, [False]])
    before, after = padded[:-1], padded[1:]
    is_start, is_end = after > before, before > after
    is_start[offsets], is_end[offsets] = after[offsets], before[offsets]
    return np.flatnonzero(is_start), np.flatnonzero(is_end)


def find_word_spans(text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words in UTF-8 texts, splitting on ASCII whitespace."""
    return find_runs(
        (text.items != 0x20) & (text.items - 0x09 > 0x0D - 0x09), text.offsets
    )


def hash_words(texts: pa.Array, fold_case: bool = False) -> RaggedArray:
    """Return a 64-bit hash of each word in each text. ``fold_case`` lowercases ASCII letters only."""
    text = utf8_bytes(texts)
    data = (
        text.items | (text.items - ord("A") < 26).view(np.uint8) * 0x20
        if fold_case
        else text.items
    )
    starts, ends = find_word_spans(text)
    return RaggedArray(
        hash_spans(data, starts, ends), np.searchsorted(starts, text.offsets)
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text, treating null as empty."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))
    return RaggedArray(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


def normalize_characters(codes: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase characters in the given major Unicode categories, such as L for letters, and map all others to 0."""
    lookup_table = np.zeros(int(codes.max(initial=127)) + 1, np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in categories:
            lookup_table[code] = ord(chr(code).lower()[0])
    return lookup_table.take(codes)


class Anchors(NamedTuple):
    """Winnowed n-grams, each selected by the windows starting at ``first_window`` through ``last_window``."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        """Return the anchors selected by ``mask``."""
        return Anchors(*(column[mask] for column in self))


def winnow(
    symbols: RaggedArray, window: int, gram: int, symbol_width: int = 1
) -> Anchors:
    """Select the n-gram of ``gram`` items with the minimum hash in each window of ``window`` items.

    Identical windows select the same n-gram at the same offset, so comparing only anchors misses no duplicates
    (Schleimer, Wilkerson and Aiken, 2003). Each symbol already encodes ``symbol_width`` items; see ``hash_windows``.
    """
    batches = []
    for start in range(0, max(len(symbols.items), 1), _WINNOWED_AT_ONCE):
        hashes = hash_windows(
            symbols.items[start : start + _WINNOWED_AT_ONCE + window - symbol_width],
            gram,
            symbol_width,
        )
        minima = _sliding_min(
            hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
            window - gram + 1,
        )
        first_windows = run_starts(minima)
        last_windows = first_windows + np.diff(first_windows, append=len(minima)) - 1
        positions = (minima[first_windows] & 0xFFFFFFFF).view(np.int64)
        batches.append(
            (
                hashes[positions],
                start + positions,
                start + first_windows,
                start + last_windows,
            )
        )
    hashes, positions, first_windows, last_windows = map(np.concatenate, zip(*batches))
    rows = symbols.rows_at(positions)
    first_windows = np.maximum(first_windows, symbols.offsets[rows])
    last_windows = np.minimum(last_windows, symbols.offsets[rows + 1] - window)
    return Anchors(hashes, rows, positions, first_windows, last_windows).where(
        first_windows <= last_windows
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
