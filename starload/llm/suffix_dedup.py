"""Exact substring deduplication across documents, using prefix doubling to rank suffixes.

A position's rank identifies the prefix that starts there, initially seven bytes long. Each iteration pairs it with
the rank of a later position, then sorts and numbers the pairs across the corpus, doubling the prefix length
(Manber and Myers, 1993). Positions are discarded once their rank is unique (Dementiev et al., 2008), and iteration
stops at the target length. Only prefix equality matters, so pairs are sorted by hash first, which balances the
buckets. Pair comparison is still exact.

Two prefilters exclude most positions from ranking without missing any duplicates: later exact duplicates of a whole
document are removed directly, and a substring can only repeat if its winnowed anchor does.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.arrays import HashGroups, hash_pairs, spans_to_mask, concat_ranges
from starload.llm.blocks import Block, BlockStore, store_as_replies
from starload.llm.copies import DuplicateInfo, doc_ids, find_exact_duplicates
from starload.llm.frames import Columns, materialize_and_cleanup
from starload.llm.parcels import Records
from starload.llm.texts import (
    Anchors,
    RaggedArray,
    as_binary,
    flatten_lists,
    pack_byte_windows,
    utf8_bytes,
    winnow,
)
from starload.sources.scratch import delete_materialized

_RESULT_SCHEMA = (
    "n_bytes long, kept binary, removed_spans array<struct<start: long, end: long>>"
)
_PASSAGE_SCHEMA = "block long, start long, doc_id long, text binary, lowest_anchor long"
_SPAN_SCHEMA = "block long, start long, end long"

# Seven bytes pack directly into an initial rank and leave room for the sentinel that marks a position as unique.
_FIRST_LENGTH, _UNIQUE = 7, 0
# Longer passages are split into overlapping chunks, so that no task has to rank an entire large document.
_PIECE_STRINGS = 1 << 16


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of length ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, the UTF-8 size of the text; ``removed_spans``, the maximal removed byte ranges, zero-based
    and end-exclusive; and ``kept``, the remaining bytes. A span boundary may split a multi-byte character.

    Substrings never cross documents and are matched against the original input. Null text is treated as empty.
    Rows with the same id, such as duplicate rows, are not deduplicated against each other, and null ids sort last.
    Texts are never truncated.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = BlockStore.of(docs)
    copies = find_exact_duplicates(corpus)
    passages = _find_shared_passages(corpus, copies, min_bytes)
    spans = _find_duplicate_spans(passages, min_bytes)
    return corpus.extend(
        partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA, copies, spans
    )


def _find_shared_passages(
    corpus: BlockStore, copies: DataFrame, min_bytes: int
) -> BlockStore:
    """Return the passages whose anchors occur in multiple documents.

    Similar passages are co-located in one block, which greatly reduces the distinct pairs it has to look up.
    """
    anchor_replies = corpus.ask(
        partial(_build_anchor_requests, min_bytes),
        _build_anchor_replies,
        copies,
        size=2 * corpus.text_bytes,
    )
    passages = materialize_and_cleanup(
        corpus.select(
            partial(_extract_passages, min_bytes),
            _PASSAGE_SCHEMA,
            copies,
            anchor_replies,
        )
    )
    sort_columns = ["lowest_anchor", "block", "start"]
    blocks = BlockStore.of(
        passages.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        size_factor=1 / 4,
    )
    delete_materialized(anchor_replies, passages)
    return blocks


def _is_later_duplicate(block: Block, copies: Records) -> np.ndarray:
    return DuplicateInfo(block, copies).first_id < doc_ids(block)


def _select_anchors(min_bytes: int, block: Block, copies: Records) -> Anchors:
    text = utf8_bytes(block.rows["text"])
    ngram_size = max(2 * min_bytes // 3, 1)
    width = min(ngram_size, 8)
    anchors = winnow(
        RaggedArray(pack_byte_windows(text.items, width), text.offsets),
        min_bytes,
        ngram_size,
        width,
    )
    return anchors.where(~_is_later_duplicate(block, copies)[anchors.rows])


def _build_anchor_requests(min_bytes: int, block: Block, copies: Records) -> Records:
    anchors = _select_anchors(min_bytes, block, copies)
    groups = HashGroups(anchors.hashes)
    return {
        "key": groups.hashes,
        "repeats": groups.min(anchors.rows) < -groups.min(-anchors.rows),
    }


def _is_repeated(groups: HashGroups, questions: Records) -> np.ndarray:
    return questions["repeats"] | groups.spread(groups.sizes > 1)


def _build_anchor_replies(questions: Records) -> Records:
    return {"shared": _is_repeated(HashGroups(questions["key"]), questions)}


def _extract_passages(
    min_bytes: int, block: Block, copies: Records, replies: Records
) -> Columns:
    text = utf8_bytes(block.rows["text"])
    anchors = _select_anchors(min_bytes, block, copies)
    shared_anchors = anchors.where(HashGroups(anchors.hashes).spread(replies["shared"]))
    rows, starts, ends = text.merged(
        shared_anchors.first_window, shared_anchors.last_window + min_bytes
    )
    chunk_counts = (ends - starts - min_bytes) // _PIECE_STRINGS + 1
    rows, starts, ends = (
        np.repeat(column, chunk_counts) for column in (rows, starts, ends)
    )
    starts += concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _PIECE_STRINGS
    ends = np.minimum(ends, starts + _PIECE_STRINGS + min_bytes - 1)
    return {
        "block": np.full(len(rows), block.address),
        "start": starts,
        "doc_id": doc_ids(block)[rows],
        "text": as_binary(text.items[concat_ranges(starts, ends)], ends - starts),
        "lowest_anchor": np.minimum.reduceat(
            shared_anchors.hashes, np.searchsorted(shared_anchors.places, starts)
        ).view(np.int64),
    }


class _RankPairs:
    """A block's candidate duplicate positions, grouped by their rank and the rank ``offset`` bytes later."""

    def __init__(self, block: Block, length: int, offset: int) -> None:
        self.text = utf8_bytes(block.rows["text"])
        if "ranks" in block.rows.schema.names:
            ranks = flatten_lists(block.rows["ranks"]).items.view(np.uint64)
        else:
            ranks = pack_byte_windows(self.text.items, length) + 1
        in_bounds = spans_to_mask(
            self.text.offsets[:-1],
            self.text.offsets[1:] - length - offset + 1,
            len(ranks),
        )
        may_repeat = ranks != _UNIQUE
        self.places = np.flatnonzero(
            in_bounds & may_repeat & np.roll(may_repeat, -offset)
        )
        self._left = ranks.take(self.places)
        self.groups = HashGroups(
            hash_pairs(self._left, ranks[offset:].take(self.places)), self._left
        )

    def distinct(self) -> Records:
        """Return the distinct pairs, each uniquely identified by its hash and left rank."""
        return {"key": self.groups.hashes, "left": self._left[self.groups.firsts]}


def _find_duplicate_spans(passages: BlockStore, min_bytes: int) -> DataFrame:
    """Return replies that give each corpus block the spans of ``min_bytes`` substrings found in earlier documents."""
    length = min(_FIRST_LENGTH, min_bytes)
    size = 12 * passages.text_bytes
    while 2 * length < min_bytes:
        ranks = passages.ask(
            partial(_build_rank_requests, length), _rank_pairs, size=size
        )
        reranked = passages.rewrite(
            partial(_update_ranks, length), "ranks array<long>", ranks
        )
        delete_materialized(passages.stored, ranks)
        passages, length = reranked, 2 * length

    offset = min_bytes - length
    first_ids = passages.ask(
        partial(_build_first_id_requests, length, offset),
        _build_first_id_replies,
        size=size,
    )
    spans = store_as_replies(
        passages.select(
            partial(_find_later_occurrences, length, offset), _SPAN_SCHEMA, first_ids
        )
    )
    delete_materialized(passages.stored, first_ids)
    return spans


def _build_rank_requests(length: int, block: Block) -> Records:
    pairs = _RankPairs(block, length, length)
    return {**pairs.distinct(), "repeats": pairs.groups.sizes > 1}


def _rank_pairs(questions: Records) -> Records:
    """Rank the sorted pairs, offset by the bucket's lowest key so that ranks never collide across buckets."""
    pairs = HashGroups(questions["key"], questions["left"])
    ranks = questions["bucket"] + pairs.spread(
        np.arange(1, len(pairs) + 1, dtype=np.uint64)
    )
    return {"rank": np.where(_is_repeated(pairs, questions), ranks, _UNIQUE)}


def _update_ranks(length: int, block: Block, replies: Records) -> Columns:
    pairs = _RankPairs(block, length, length)
    ranks = np.full(len(pairs.text.items), _UNIQUE)
    ranks[pairs.places] = pairs.groups.spread(replies["rank"].view(np.int64))
    return {"ranks": pa.ListArray.from_arrays(pairs.text.offsets, ranks)}


def _build_first_id_requests(length: int, offset: int, block: Block) -> Records:
    pairs = _RankPairs(block, length, offset)
    ids = np.repeat(doc_ids(block), pairs.text.lengths)[pairs.places]
    return {**pairs.distinct(), "first_id": pairs.groups.min(ids)}


def _build_first_id_replies(questions: Records) -> Records:
    pairs = HashGroups(questions["key"], questions["left"])
    return {"first_id": pairs.spread(pairs.min(questions["first_id"]))}


def _find_later_occurrences(
    length: int, offset: int, block: Block, replies: Records
) -> Columns:
    pairs = _RankPairs(block, length, offset)
    ids = np.repeat(doc_ids(block), pairs.text.lengths)[pairs.places]
    duplicate_positions = pairs.places[pairs.groups.spread(replies["first_id"]) < ids]
    rows, starts, ends = pairs.text.merged(
        duplicate_positions, duplicate_positions + length + offset
    )
    shift = (block.rows["start"].to_numpy() - pairs.text.offsets[:-1])[rows]
    return {
        "block": block.rows["block"].take(rows),
        "start": starts + shift,
        "end": ends + shift,
    }


def _remove_duplicate_spans(
    min_bytes: int, block: Block, copies: Records, spans: Records
) -> Columns:
    text = utf8_bytes(block.rows["text"])
    duplicate_rows = np.flatnonzero(
        _is_later_duplicate(block, copies) & (text.lengths >= min_bytes)
    )
    rows, starts, ends = text.merged(
        np.concatenate([spans["start"], text.offsets[duplicate_rows]]),
        np.concatenate([spans["end"], text.offsets[duplicate_rows + 1]]),
    )
    removed_bytes = np.bincount(rows, ends - starts, len(block.rows)).astype(np.int64)
    return {
        "n_bytes": text.lengths,
        "kept": as_binary(
            text.items[~spans_to_mask(starts, ends, len(text.items))],
            text.lengths - removed_bytes,
        ),
        "removed_spans": text.span_lists(rows, starts, ends),
    }
