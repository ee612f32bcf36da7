"""Hashing, grouping and span utilities for task-local NumPy arrays."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants (Steele, Lea and Flood, 2014).
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to uniformly distributed 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _FIRST_MIXER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MIXER
    hashes ^= hashes >> 31
    return hashes


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of unsigned 64-bit integers. For a fixed ``left``, distinct ``right`` values never collide."""
    return hash_integers(left * _GOLDEN + right)


def hash_windows(
    symbols: np.ndarray, window_size: int, ngram_size: int = 1
) -> np.ndarray:
    """Hash each sliding window of ``window_size`` items.

    Each input symbol represents the ``ngram_size`` items starting at its index.
    """
    hashes = symbols.astype(np.uint64, copy=False)
    while ngram_size < window_size:
        step = min(ngram_size, window_size - ngram_size)
        combined = hashes[:-step] * pow(_GOLDEN, ngram_size, 1 << 64)
        combined += hashes[step:]
        hashes, ngram_size = combined, ngram_size + step
    return hashes * _FIRST_MIXER


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    lengths = np.maximum(ends - starts, 0)
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert spans to a boolean mask of length ``size``. The spans must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


class HashGroups:
    """Items grouped by a 64-bit hash. Groups are sorted by ascending hash and preserve the input order of their items.

    ``check`` is an optional secondary key that resolves hash collisions.
    """

    def __init__(self, hashes: np.ndarray, check: np.ndarray | None = None) -> None:
        # sort is much faster than argsort, so pack each index into the low bits of its hash.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~index_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        order = packed.view(np.int64)
        sorted_hashes = hashes.take(order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            permutation = np.argsort(sorted_hashes, kind="stable")
            order = order[permutation]
            sorted_hashes = sorted_hashes[permutation]
        starts = run_starts(sorted_hashes)
        if check is not None and len(
            run_starts(sorted_hashes, check.take(order))
        ) > len(starts):
            order = np.lexsort((check, hashes))
            starts = run_starts(sorted_hashes, check[order])
        self._order = order
        self._ordered = sorted_hashes
        self._starts = starts

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each group."""
        return self._ordered.take(self._starts)

    @property
    def firsts(self) -> np.ndarray:
        """The input index of the first item in each group."""
        return self._order.take(self._starts)

    @property
    def sizes(self) -> np.ndarray:
        """The number of items in each group."""
        return np.diff(self._starts, append=len(self._order))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean values per group."""
        prefix_sums = lengths_to_offsets(values.take(self._order))
        return np.diff(prefix_sums.take(self._starts), append=prefix_sums[-1])

    def min(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value per group."""
        return np.minimum.reduceat(values.take(self._order), self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-group values to per-item values, in input order."""
        per_item = np.empty(len(self._order), values.dtype)
        per_item[self._order] = np.repeat(values, self.sizes)
        return per_item

    def first_among(self, eligible: np.ndarray) -> np.ndarray:
        """Return a mask selecting the first eligible item in each group, if any."""
        count = len(eligible)
        mask = np.zeros(count + 1, bool)
        mask[self.min(np.where(eligible, np.arange(count), count))] = True
        return mask[:count]
