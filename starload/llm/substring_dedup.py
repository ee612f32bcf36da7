"""Exact substring deduplication: remove long repeated word sequences using seed-and-extend.

Winnowing selects a seed from each word window, so identical windows always share one. All occurrences of a seed
are shuffled to one task with their surrounding context, and matches are extended in both directions. Matches that
reach the minimum length are sent back to their documents and merged into maximal duplicate spans.

Seeds too frequent to process in one task fall back to hashing their full windows. These need no extension, so each
block pre-aggregates its own occurrences and only the counts are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starload.llm.arrays import HashGroups, hash_windows, spans_to_mask, concat_ranges
from starload.llm.blocks import Block, BlockStore, build_count_requests, total_counts
from starload.llm.frames import Columns
from starload.llm.parcels import Records
from starload.llm.texts import (
    as_binary,
    utf8_bytes,
    winnow,
    hash_words,
    find_word_spans,
)

_RESULT_SCHEMA = "n_words long, kept_text string, removed_spans array<struct<start: long, end: long>>"

# Maximum number of occurrences of one seed to shuffle to a single task.
_MOST_OCCURRENCES = 4096
# Sentinel that pads the context outside the windows that selected a seed. It never matches.
_PADDING_WORD = 0


def remove_repeated_words(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs at another position in any document.

    Adds ``n_words``; ``removed_spans``, the maximal removed spans as zero-based, end-exclusive word offsets; and
    ``kept_text``, the remaining words joined by single spaces. All occurrences are removed, including the first.

    Words are split on ASCII whitespace and compared by 64-bit hash. Duplicates are detected on the original input.
    Null texts have no words. IDs are ignored, so duplicate rows match each other. Texts are never truncated.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    corpus = BlockStore.of(docs)
    text_bytes = corpus.text_bytes
    counts = corpus.ask(
        partial(_build_seed_requests, min_words),
        total_counts,
        size=20 * text_bytes / min_words,
    )
    matches = corpus.ask(
        partial(_extract_seed_contexts, min_words),
        _extend_matches,
        counts,
        size=5 * text_bytes,
    )
    window_counts = corpus.ask(
        partial(_build_frequent_window_requests, min_words),
        total_counts,
        counts,
        size=text_bytes,
    )
    return corpus.extend(
        partial(_remove_duplicate_spans, min_words),
        _RESULT_SCHEMA,
        counts,
        matches,
        window_counts,
    )


class _Seeds:
    """A block's hashed words and the seeds selected from them by winnowing."""

    def __init__(self, block: Block, min_words: int) -> None:
        self.min_words = min_words
        self.length = 2 * min_words // 3
        self.words = hash_words(block.rows["text"])
        self.anchors = winnow(self.words, min_words, self.length)
        self.groups = HashGroups(self.anchors.hashes)

    def crowded_windows(self, counts: Records) -> tuple[np.ndarray, HashGroups]:
        """Return the start offsets and content hash groups of windows whose seed exceeds the occurrence limit."""
        frequent_seeds = self.anchors.where(
            self.groups.spread(counts["count"] > _MOST_OCCURRENCES)
        )
        starts = concat_ranges(
            frequent_seeds.first_window, frequent_seeds.last_window + 1
        )
        return starts, HashGroups(
            hash_windows(self.words.items, self.min_words)[starts]
        )


def _build_seed_requests(min_words: int, block: Block) -> Records:
    return build_count_requests(_Seeds(block, min_words).groups)


def _build_frequent_window_requests(
    min_words: int, block: Block, counts: Records
) -> Records:
    if counts["count"].max(initial=0) <= _MOST_OCCURRENCES:
        return build_count_requests(HashGroups(np.zeros(0, np.uint64)))
    return build_count_requests(_Seeds(block, min_words).crowded_windows(counts)[1])


def _extract_seed_contexts(min_words: int, block: Block, counts: Records) -> Records:
    """Return each occurrence of a repeated seed with the context words ``before`` and ``after`` it, nearest first."""
    seeds = _Seeds(block, min_words)
    occurrences = seeds.groups.spread(counts["count"])
    repeated = seeds.anchors.where(
        (occurrences > 1) & (occurrences <= _MOST_OCCURRENCES)
    )
    starts = repeated.places
    ends = repeated.places + seeds.length
    offsets = np.arange(min_words - seeds.length)

    def get_context_words(positions: np.ndarray) -> np.ndarray:
        in_windows = (positions >= repeated.first_window[:, None]) & (
            positions < repeated.last_window[:, None] + min_words
        )
        return np.where(
            in_windows, seeds.words.items.take(positions, mode="clip"), _PADDING_WORD
        )

    before = get_context_words(starts[:, None] - 1 - offsets)
    after = get_context_words(ends[:, None] + offsets)
    return {
        "key": repeated.hashes,
        "start": starts,
        "end": ends,
        "before": before,
        "after": after,
    }


def _extend_matches(seeds: Records) -> Records:
    """Extend all occurrences of each seed in one batch, and return the matches that reach the minimum length.

    Matches are extended left one word at a time, which splits the occurrences into progressively smaller groups.
    Each group stays sorted by right context, so an occurrence shares its longest common prefix with an adjacent
    one and only adjacent pairs need to be compared.
    """
    before, after = seeds["before"], seeds["after"]
    num_occurrences, required_extension = after.shape
    left_extension = np.full(num_occurrences, -1)
    right_extension = np.full(num_occurrences, -1)
    order = np.lexsort((*after.T[::-1], seeds["key"]))
    matches_next = seeds["key"][order[:-1]] == seeds["key"][order[1:]]
    for left_len in range(required_extension + 1):
        current_idx = order[:-1][matches_next]
        next_idx = order[1:][matches_next]
        right_context = after[current_idx]
        right_len = np.logical_and.accumulate(
            (right_context == after[next_idx]) & (right_context != _PADDING_WORD),
            axis=1,
        ).sum(axis=1)
        is_long_enough = left_len + right_len >= required_extension
        for idx in (current_idx[is_long_enough], next_idx[is_long_enough]):
            left_extension[idx], right_extension[idx] = left_len, np.maximum(
                right_extension[idx], right_len[is_long_enough]
            )
        if left_len < required_extension:
            order, matches_next = _split_groups_by_word(
                before[:, left_len], order, matches_next
            )
    has_match = left_extension >= 0
    starts = seeds["start"] - left_extension
    ends = seeds["end"] + right_extension
    return {
        "block": seeds["block"][has_match],
        "start": starts[has_match],
        "end": ends[has_match],
    }


def _split_groups_by_word(
    words: np.ndarray, order: np.ndarray, matches_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stably partition each group by one more word. ``matches_next`` marks adjacent occurrences in the same group."""
    group_ids = np.cumulative_sum(~matches_next, include_initial=True)
    order = order[np.lexsort((words[order], group_ids))]
    words = words[order]
    return order, matches_next & (words[:-1] == words[1:]) & (
        words[1:] != _PADDING_WORD
    )


def _remove_duplicate_spans(
    min_words: int,
    block: Block,
    counts: Records,
    matches: Records,
    window_counts: Records,
) -> Columns:
    seeds = _Seeds(block, min_words)
    window_starts, window_groups = seeds.crowded_windows(counts)
    duplicate_starts = window_starts[window_groups.spread(window_counts["count"] > 1)]
    rows, starts, ends = seeds.words.merged(
        np.concatenate([matches["start"], duplicate_starts]),
        np.concatenate([matches["end"], duplicate_starts + min_words]),
    )
    return {
        "n_words": seeds.words.lengths,
        "kept_text": _join_words(
            block.rows["text"], ~spans_to_mask(starts, ends, len(seeds.words.items))
        ),
        "removed_spans": seeds.words.span_lists(rows, starts, ends),
    }


def _join_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    text = utf8_bytes(texts)
    starts, ends = (offsets[keep_mask] for offsets in find_word_spans(text))
    words = as_binary(
        text.items[spans_to_mask(starts, ends, len(text.items))], ends - starts
    )
    words_by_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, text.offsets), words
    )
    return pc.binary_join(words_by_text, b" ").view(pa.string())
