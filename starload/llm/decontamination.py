"""Detect benchmark contamination in documents using approximate substring matching.

Two strings of length n within e edits share at least n + 1 - q * (e + 1) of their q-grams, and these lie on at most
e + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, and only regions that
reach this bound are verified by banded alignment (Rasmussen, Stoye and Myers, 2006). The filter has no false
negatives. The benchmark is broadcast in chunks of bounded size, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starload.llm.arrays import (
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from starload.llm.frames import (
    configure_batch_bytes,
    split_batches,
    batch_to_columns,
    materialize_and_cleanup,
)
from starload.llm.texts import (
    RaggedArray,
    code_points,
    normalize_characters,
    collect_lists_by_row,
)
from starload.operators.ordering import running_total
from starload.sources.scratch import delete_materialized

_MATCHES_TYPE = "array<struct<item_id: long, start: long, end: long, edits: long>>"

# Batch sizes for counting q-gram hits and for aligning candidate regions.
_HITS_AT_ONCE, _REGIONS_AT_ONCE = 1 << 20, 1 << 12
# Number of leading hash bits used to quickly reject q-grams that are not in the benchmark.
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching a benchmark passage.

    Attributes:
        passage_chars: Passage length. Any substring of an item of this length can match; shorter items match in full.
        edit_percent: Edits allowed per 100 characters of a passage. The budget is capped for short items so that
            at least one q-gram stays intact.
        min_chars: Minimum item length. Shorter items are not evidence of contamination and are ignored.
        gram_chars: The length q of the q-grams.
    """

    passage_chars: int = 80
    edit_percent: int = 8
    min_chars: int = 30
    gram_chars: int = 10

    def __post_init__(self) -> None:
        if (
            not 0 < self.gram_chars <= self.min_chars <= self.passage_chars
            or self.edit_percent < 0
        ):
            raise ValueError(
                "Expected 0 < gram_chars <= min_chars <= passage_chars and edit_percent >= 0"
            )
        if (
            self.edits(self.passage_chars)
            < self.passage_chars * self.edit_percent // 100
        ):
            raise ValueError(
                "So many edits could leave no q-gram intact; lower gram_chars"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            lengths * self.edit_percent // 100, lengths // self.gram_chars - 1
        )

    def least_hits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-gram hits a match must have for each passage length."""
        return lengths + 1 - self.gram_chars * (self.edits(lengths) + 1)

    @property
    def band_step(self) -> int:
        """Stride between bands, in diagonals. Bands are two strides wide, so every match fits entirely in one."""
        return int(self.edits(self.passage_chars)) + 1


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    broadcast_chars: int = 4_000_000,
) -> DataFrame:
    """Add a ``matches`` column with the best match for each ``benchmark`` item (``item_id``, ``text``) in a document.

    A match contains the integer ``item_id``, zero-based character offsets ``start`` and ``end`` (exclusive), and the
    edit distance ``edits``. Texts are compared in lowercase, with each run of characters other than letters, marks
    and digits collapsed to one space. The documents are scanned once per ``broadcast_chars`` of benchmark text.

    Null and empty texts on either side produce no matches, nor does an empty benchmark. Duplicate documents are
    matched independently, while items with the same id yield one match; a null id is treated as -1. Ties go to
    the earliest passage. Texts are never truncated.
    """
    result_df = docs.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    materialized = []
    for chunk_idx, items in enumerate(_split_benchmark(benchmark, broadcast_chars)):
        if chunk_idx:
            result_df = materialize_and_cleanup(result_df)
            delete_materialized(*materialized)
            materialized = [result_df]
        result_df = _add_matches(result_df, _QGramIndex.of(items, rule), rule)
    return result_df


def _split_benchmark(benchmark: DataFrame, max_chars: int) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in chunks of at most ``max_chars`` characters, excluding each chunk's first item."""
    items = benchmark.selectExpr(
        "coalesce(bigint(item_id), -1) AS item_id", "text", "length(text) AS chars"
    )
    items = items.where("chars > 0")
    total_chars = items.agg(F.sum("chars")).first()[0] or 0
    chunks = [items]
    if total_chars > max_chars:
        cumulative_df = running_total(items, "chars", ["item_id", "text"])
        chunk_idx = F.expr(f"(running_total - 1) div {max_chars}")
        chunks = [
            cumulative_df.where(chunk_idx == i)
            for i in range((total_chars - 1) // max_chars + 1)
        ]
    for chunk in chunks:
        yield from chunk.select(
            "item_id", "text"
        ).toArrow().combine_chunks().to_batches()


def _normalize_text(text: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the normalized characters, with spaces encoded as 0, and their positions in the original text."""
    normalized = normalize_characters(text.items, "LMN")
    in_word = normalized != 0
    after_word = np.roll(in_word, 1)
    after_word[text.offsets[:-1][text.lengths > 0]] = False
    raw_positions = np.flatnonzero(in_word | after_word)
    return (
        RaggedArray(
            normalized[raw_positions], np.searchsorted(raw_positions, text.offsets)
        ),
        raw_positions,
    )


class _QGramIndex(NamedTuple):
    """Concatenated benchmark items and an inverted index of their q-grams."""

    ids: np.ndarray
    chars: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    may_have: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray
    gram_items: np.ndarray
    gram_places: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, rule: MatchRule) -> _QGramIndex:
        """Index the items with at least ``rule.min_chars`` characters, ignoring any trailing space."""
        text, _ = _normalize_text(code_points(items["text"]))
        starts = text.offsets[:-1]
        lengths = text.lengths - (np.append(text.items, 0)[text.offsets[1:] - 1] == 0)
        positions = concat_ranges(
            starts,
            np.where(
                lengths >= rule.min_chars,
                starts + lengths - rule.gram_chars + 1,
                starts,
            ),
        )
        hashes = hash_windows(text.items, rule.gram_chars)[positions]
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = positions[order]
        posting_starts = run_starts(hashes)
        item_indices = text.rows_at(positions)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> 64 - _PREFILTER_BITS] = True
        postings = (
            np.append(posting_starts, len(hashes)),
            item_indices,
            positions - starts[item_indices],
        )
        ids = items["item_id"].to_numpy()
        return cls(
            ids,
            text.items,
            starts,
            lengths,
            prefilter,
            hashes[posting_starts],
            *(a.astype(np.int32) for a in postings),
        )


def _add_matches(docs: DataFrame, index: _QGramIndex, rule: MatchRule) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
    arrow_schema = to_arrow_schema(docs.schema)
    batch_bytes = configure_batch_bytes(docs.sparkSession) // 8 + 1

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            new_matches = _find_matches(
                batch["text"], _QGramIndex(*broadcast_index.value), rule
            )
            matches = _select_best_matches(new_matches, batch["matches"])
            yield pa.record_batch(
                {**batch_to_columns(batch), "matches": matches}, schema=arrow_schema
            )

    return docs.mapInArrow(match_batches, docs.schema)


def _find_matches(
    texts: pa.Array, index: _QGramIndex, rule: MatchRule
) -> Iterator[np.ndarray]:
    """Yield matches as arrays of shape (5, n): row index, item id, start, end and edit distance."""
    raw_text = code_points(texts)
    text, raw_positions = _normalize_text(raw_text)
    for hits in _find_shared_qgrams(text, index, rule):
        regions = _find_candidate_regions(text, *hits, index, rule)
        # One match per (text, item) pair is enough, so align the remaining regions only if the top candidate fails.
        top_indices = run_starts(*regions[:2])
        top_alignments = _align(regions[:, top_indices], text, index, rule)
        failed = top_alignments[2] < 0
        fallbacks = regions[
            :,
            concat_ranges(
                top_indices[failed] + 1,
                np.append(top_indices[1:], regions.shape[1])[: len(top_indices)][
                    failed
                ],
            ),
        ]
        aligned_pairs = np.hstack([regions[:2, top_indices], fallbacks[:2]])
        alignments = np.vstack(
            [
                aligned_pairs,
                np.hstack([top_alignments, _align(fallbacks, text, index, rule)]),
            ]
        )
        rows, items, starts, ends, edits = alignments[:, alignments[4] >= 0]
        starts = raw_positions[starts] - raw_text.offsets[rows]
        ends = raw_positions[ends - 1] + 1 - raw_text.offsets[rows]
        yield np.stack([rows, index.ids[items], starts, ends, edits])


def _find_shared_qgrams(
    text: RaggedArray, index: _QGramIndex, rule: MatchRule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text position, item and item position of each q-gram hit, in chunks overlapping by one match length."""
    hashes = hash_windows(text.items, rule.gram_chars)
    positions = np.flatnonzero(
        index.may_have.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
    )
    grams = np.searchsorted(index.grams, hashes[positions], "right") - 1
    is_hit = index.grams[grams] == hashes[positions]
    positions = positions[is_hit]
    posting_starts = index.gram_offsets[grams[is_hit]]
    posting_ends = index.gram_offsets[grams[is_hit] + 1]
    chunk_starts = run_starts(
        lengths_to_offsets(posting_ends - posting_starts)[:-1] // _HITS_AT_ONCE
    )
    for start, end in pairwise([*chunk_starts, len(positions)]):
        chunk = slice(
            start,
            np.searchsorted(
                positions, positions[end - 1] + rule.passage_chars + rule.band_step
            ),
        )
        postings = concat_ranges(posting_starts[chunk], posting_ends[chunk])
        text_positions = np.repeat(
            positions[chunk], posting_ends[chunk] - posting_starts[chunk]
        )
        yield text_positions, index.gram_items[postings].astype(
            np.int64
        ), index.gram_places[postings].astype(np.int64)


def _find_candidate_regions(
    text: RaggedArray,
    text_positions: np.ndarray,
    items: np.ndarray,
    item_positions: np.ndarray,
    index: _QGramIndex,
    rule: MatchRule,
) -> np.ndarray:
    """Return the row, item, passage start and lowest diagonal of each (band, passage) pair with enough q-gram hits.

    Regions are sorted by row, item and descending hit count.
    """
    passage_lengths = np.minimum(index.lengths[items], rule.passage_chars)
    min_hits = rule.least_hits(passage_lengths)
    max_length = index.lengths.max()
    # A band spans two adjacent bins of diagonals. Each item has its own range of bins.
    shift = (max_length // rule.band_step + 2) * rule.band_step
    bins_per_item = (len(text.items) + shift) // rule.band_step + 2
    bins = (
        items * bins_per_item
        + (text_positions - item_positions + shift) // rule.band_step
    )
    hits = np.tile(np.arange(len(bins)), 2)
    bands = np.concatenate([bins, bins - 1])
    _, band_indices, band_sizes = np.unique(
        bands, return_inverse=True, return_counts=True
    )
    in_candidate_band = band_sizes[band_indices] >= min_hits[hits]
    hits = hits[in_candidate_band]
    bands = bands[in_candidate_band]

    rows = text.rows_at(text_positions[hits])
    order = np.lexsort((item_positions[hits], rows, bands))
    hits = hits[order]
    bands = bands[order]
    rows = rows[order]
    group_starts = run_starts(bands, rows)
    group_sizes = np.diff(group_starts, append=len(hits))
    first_hits = hits[group_starts]
    last_hits = hits[group_starts + group_sizes - 1]
    spans = passage_lengths[first_hits] - rule.gram_chars
    min_starts = np.maximum(item_positions[first_hits] - spans, 0)
    max_starts = np.minimum(
        item_positions[last_hits],
        index.lengths[items[first_hits]] - passage_lengths[first_hits],
    )
    group_ids = np.repeat(np.arange(len(group_starts)), max_starts - min_starts + 1)
    starts = concat_ranges(min_starts, max_starts + 1)
    hit_keys = (
        np.repeat(np.arange(len(group_starts)), group_sizes) * max_length
        + item_positions[hits]
    )
    start_keys = group_ids * max_length + starts
    hit_counts = np.searchsorted(
        hit_keys, start_keys + spans[group_ids], "right"
    ) - np.searchsorted(hit_keys, start_keys)

    is_candidate = hit_counts >= min_hits[first_hits][group_ids]
    candidates = group_starts[group_ids[is_candidate]]
    starts = starts[is_candidate]
    hit_counts = hit_counts[is_candidate]
    diagonals = bands[candidates] % bins_per_item * rule.band_step - shift
    regions = np.stack([rows[candidates], items[hits[candidates]], starts, diagonals])
    return regions[
        :, np.lexsort((regions[2] + regions[3], -hit_counts, regions[1], regions[0]))
    ]


def _align(
    regions: np.ndarray, text: RaggedArray, index: _QGramIndex, rule: MatchRule
) -> np.ndarray:
    """Return the start, end and edit distance (-1 if over budget) of each region's best banded alignment."""
    if regions.shape[1] > _REGIONS_AT_ONCE:
        return np.hstack(
            [
                _align(half, text, index, rule)
                for half in np.array_split(regions, 2, axis=1)
            ]
        )
    rows, items, passage_starts, diagonals = regions
    lengths = np.minimum(index.lengths[items], rule.passage_chars)
    width = 2 * rule.band_step
    max_length = lengths.max(initial=0)
    band_starts = passage_starts + diagonals
    diag_offsets = np.arange(width, dtype=np.int32)
    row_starts = text.offsets[rows]
    row_ends = text.offsets[rows + 1]
    positions = band_starts[:, None] + np.arange(max_length + width)
    in_row = (positions >= row_starts[:, None]) & (positions < row_ends[:, None])
    band = np.where(
        in_row, text.items.take(positions, mode="clip"), np.iinfo(np.uint32).max
    )
    passages = index.chars.take(
        (index.starts[items] + passage_starts)[:, None] + np.arange(max_length),
        mode="clip",
    )

    # Each DP cell is encoded as edit distance * width + the diagonal offset at which its alignment started.
    dp = np.tile(diag_offsets, (len(rows), 1))
    final_dp = dp.copy()
    for i in range(max_length):
        costs = dp + width * (band[:, i : i + width] != passages[:, i, None])
        costs[:, :-1] = np.minimum(costs[:, :-1], dp[:, 1:] + width)
        dp = (
            np.minimum.accumulate(costs - width * diag_offsets, axis=1)
            + width * diag_offsets
        )
        final_dp[lengths == i + 1] = dp[lengths == i + 1]
    edits, start_offsets = np.divmod(final_dp.min(axis=1), width)
    starts = np.maximum(band_starts + start_offsets, row_starts)
    ends = np.minimum(band_starts + lengths + final_dp.argmin(axis=1), row_ends)
    return np.stack([starts, ends, np.where(edits <= rule.edits(lengths), edits, -1)])


def _select_best_matches(
    new_matches: Iterable[np.ndarray], existing_matches: pa.ListArray
) -> pa.Array:
    flattened = np.stack(
        [
            column.to_numpy()
            for column in (
                existing_matches.value_parent_indices(),
                *existing_matches.flatten().flatten(),
            )
        ]
    )
    rows, ids, starts, ends, edits = np.hstack([flattened, *new_matches])
    order = np.lexsort((starts, edits, ids, rows))
    best = order[run_starts(rows[order], ids[order])]
    fields = [column[best] for column in (ids, starts, ends, edits)]
    return collect_lists_by_row(
        pa.StructArray.from_arrays(fields, type=existing_matches.type.value_type),
        rows[best],
        len(existing_matches),
    )
