"""Link documents with an exact Jaccard similarity join on word shingles and group them into connected components.

The join uses prefix filtering: shingles are sorted by ascending frequency, so similar sets must share a shingle in
their short prefixes. Each prefix shingle is assigned to a bucket (``home``), keyed by the first set in its posting
list. A set is replicated to the buckets of its prefix, which are few for near-duplicates, and each pair is counted
in the bucket of its first common shingle. Large buckets are split into tiles.

Within a tile the join follows Wang, Qin, Lin, Zhang and Chang (2017). Posting lists are grouped into blocks by set
size and sorted by position, and the rest of a block is skipped once an entry fails the positional filter. A set
that closely resembles an already probed set skips probing: its overlaps are derived incrementally from the few
shingles that differ. A tile emits link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    HashGroups,
    hash_windows,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from starload.llm.blocks import (
    Block,
    BlockStore,
    store_as_replies,
    build_count_requests,
    total_counts,
)
from starload.llm.copies import NO_ID, DuplicateInfo, doc_ids, find_exact_duplicates
from starload.llm.frames import Columns, materialize_and_cleanup
from starload.llm.parcels import Records
from starload.llm.texts import (
    RaggedArray,
    flatten_lists,
    collect_lists_by_row,
    hash_words,
)
from starload.operators.components import connected_components
from starload.operators.joins import lookup
from starload.sources.scratch import delete_materialized

_RESULT_SCHEMA = (
    "n_shingles long, component_id long, n_links long, is_representative boolean"
)
_MEMBER_SCHEMA = """block long, row long, text_id long, first_id long, leads boolean, copies long, size long,
    shared array<long>, shared_count long, prefix_length int"""

# Target shingle count per part when splitting a bucket. A tile joins two parts, or one part with itself.
_PART_SHINGLES = 400_000
# Minimum weight of a set, in shingles, because a tile's cost is quadratic in its number of sets.
_MIN_SET_WEIGHT = 200


def link_similar_documents(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` / 100.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms
    one shingle. Shingles are compared by a 64-bit hash. Adds ``n_shingles``; ``component_id``, the smallest
    doc_id in the document's connected component; ``n_links``, the number of directly linked documents; and
    ``is_representative``, which is true for exactly one row per component, chosen among those with the smallest id.

    Texts that are null or have no words are never linked. Duplicate rows are linked to each other, but rows that
    only share an id are not. Null ids sort last, so ``component_id`` is null only if every id in the component
    is null. Texts are never truncated.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    corpus = BlockStore.of(docs)
    duplicates = find_exact_duplicates(corpus)
    counts = corpus.ask(
        partial(_build_shingle_requests, shingle_words),
        total_counts,
        duplicates,
        size=3 * corpus.text_bytes,
    )
    members = materialize_and_cleanup(
        corpus.select(
            partial(_sort_shingles_by_frequency, shingle_words, min_percent),
            _MEMBER_SCHEMA,
            duplicates,
            counts,
        )
    )
    delete_materialized(duplicates, counts)

    def join_tile(sets: pa.Table) -> pa.Table:
        return _Tile(sets, min_percent).links()

    sets = members.where("prefix_length > 0")
    tiles = _assign_tiles(sets).join(
        sets.select("text_id", "first_id", "copies", "size", "shared"), "text_id"
    )
    links = tiles.groupBy("home", "low_part", "high_part").applyInArrow(
        join_tile, _Tile.LINKS
    )
    results = store_as_replies(
        _summarize_components(members, materialize_and_cleanup(links))
    )
    delete_materialized(members)
    return corpus.extend(_restore_row_order, _RESULT_SCHEMA, results)


def _build_shingle_sets(block: Block, shingle_words: int) -> RaggedArray:
    words = hash_words(block.rows["text"], fold_case=True)
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, shingle_words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], offsets[:-1] + words.lengths)] = words.items
    starts = RaggedArray(padded, offsets).window_starts(shingle_words)
    shingles = hash_windows(padded, shingle_words)[starts]
    rows = offsets_to_segment_ids(offsets)[starts]
    unique_indices = np.sort(HashGroups(shingles + rows.view(np.uint64), rows).firsts)
    return RaggedArray(
        shingles[unique_indices], np.searchsorted(starts[unique_indices], offsets)
    )


def _build_shingle_requests(
    shingle_words: int, block: Block, copies: Records
) -> Records:
    sets = _build_shingle_sets(block, shingle_words)
    return build_count_requests(
        HashGroups(
            sets.items[np.repeat(DuplicateInfo(block, copies).leads, sets.lengths)]
        )
    )


def _sort_shingles_by_frequency(
    shingle_words: int,
    min_percent: int,
    block: Block,
    replies: Records,
    counts: Records,
) -> Columns:
    """Return one row per document, listing ``shared`` shingles by ascending frequency once per distinct text.

    Shingles unique to a text sort first and only contribute to ``size``. If they fill the entire prefix, the set
    cannot match any other and ``shared`` is left empty.
    """
    sets = _build_shingle_sets(block, shingle_words)
    duplicates = DuplicateInfo(block, replies)
    sizes, row_count = sets.lengths, len(block.rows)
    is_requested = np.repeat(duplicates.leads, sizes)
    shingles = sets.items[is_requested]
    rows = offsets_to_segment_ids(sets.offsets)[is_requested]
    frequencies = HashGroups(shingles).spread(counts["count"])
    shared_counts = np.bincount(rows[frequencies > 1], minlength=row_count)
    prefix_lengths = np.where(
        sizes > 0, shared_counts - _ceil_div(min_percent * sizes, 100) + 1, 0
    )
    shared_indices = np.flatnonzero((frequencies > 1) & (prefix_lengths > 0)[rows])
    shared_indices = shared_indices[
        np.lexsort(
            (
                shingles[shared_indices],
                frequencies[shared_indices],
                rows[shared_indices],
            )
        )
    ]
    return {
        "block": np.full(row_count, block.address),
        "row": np.arange(row_count),
        "text_id": duplicates.text_id,
        "first_id": np.where(sizes > 0, duplicates.first_id, doc_ids(block)),
        "leads": duplicates.leads | (sizes == 0),
        "copies": np.where(sizes > 0, duplicates.count, 1),
        "size": sizes,
        "shared": collect_lists_by_row(
            shingles[shared_indices].view(np.int64), rows[shared_indices], row_count
        ),
        "shared_count": shared_counts,
        "prefix_length": prefix_lengths,
    }


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Return one row per set and tile, with the set's prefix shingles for that tile's bucket in ``at_home``."""
    prefixes = sets.selectExpr(
        "text_id", "shared_count", "explode(slice(shared, 1, prefix_length)) AS shingle"
    )
    posting_stats = prefixes.groupBy("shingle").agg(
        F.min("text_id").alias("home"), F.count("*").alias("length")
    )
    buckets = materialize_and_cleanup(posting_stats.where("length > 1").drop("length"))
    bucketed_prefixes = lookup(prefixes, buckets, ["shingle"], "inner")
    assignments = materialize_and_cleanup(
        bucketed_prefixes.groupBy("text_id", "shared_count", "home").agg(
            F.collect_list("shingle").alias("at_home")
        )
    )
    delete_materialized(buckets)

    weight = F.greatest("shared_count", F.lit(_MIN_SET_WEIGHT))
    part_counts = assignments.groupBy("home").agg(
        F.ceil(F.sum(weight) / _PART_SHINGLES).alias("parts")
    )
    n_parts = F.coalesce("parts", F.lit(1))
    part_pairs = lookup(
        assignments, materialize_and_cleanup(part_counts.where("parts > 1")), ["home"]
    ).select(
        "*",
        F.pmod(F.xxhash64("text_id"), n_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other_part"),
    )
    tile_keys = [
        F.least("part", "other_part").alias("low_part"),
        F.greatest("part", "other_part").alias("high_part"),
    ]
    return part_pairs.select("text_id", "at_home", "part", "home", *tile_keys)


class _Tile:
    """The sets in one or two parts of a bucket, with an inverted index of their shingles."""

    LINKS = "text_id long, first_id long, root long, links long"

    def __init__(self, sets: pa.Table, min_percent: int) -> None:
        (self._sets,) = (
            sets.sort_by([("part", "ascending"), ("text_id", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        self._min_percent, self._sizes, self._count = (
            min_percent,
            self._sets["size"].to_numpy(),
            len(sets),
        )
        # Each set in the low part is a query, compared only with sets in the high part that sort after it.
        parts = self._sets["part"].to_numpy()
        self._seekers = np.count_nonzero(parts == sets["low_part"][0].as_py())
        self._first_partner = np.count_nonzero(parts < sets["high_part"][0].as_py())

        hashes, self._offsets = flatten_lists(self._sets["shared"])
        unique_hashes, self._shingles = np.unique(hashes, return_inverse=True)
        self._at_home, self._marks = np.zeros((2, len(unique_hashes)), bool)
        self._at_home[
            np.searchsorted(unique_hashes, flatten_lists(self._sets["at_home"]).items)
        ] = True
        set_indices = offsets_to_segment_ids(self._offsets)
        self._positions = (
            np.arange(len(hashes)) + (self._sizes - self._offsets[1:])[set_indices]
        )

        order = np.lexsort((self._positions, self._sizes[set_indices], self._shingles))
        self._entries, entry_shingles = set_indices[order], self._shingles[order]
        self._block_starts = np.append(
            run_starts(entry_shingles, self._sizes[self._entries]), len(order)
        )
        self._first_blocks = np.searchsorted(
            entry_shingles[self._block_starts[:-1]], np.arange(len(unique_hashes) + 1)
        )
        self._stride = 2 * self._sizes.max() + 1
        self._block_and_position = (
            offsets_to_segment_ids(self._block_starts) * self._stride
            + self._positions[order]
        )

    def links(self) -> pa.Table:
        """Return the linked document count and spanning tree root of each set with links assigned to this tile."""
        duplicate_counts = self._sets["copies"].to_numpy()
        link_counts = np.zeros(self._count, np.int64)
        roots = np.arange(self._count)
        for query, matches in self._answers():
            neighbors = matches[self._at_home[self._first_common(query, matches)]]
            link_counts[query] += duplicate_counts[neighbors].sum()
            link_counts[neighbors] += duplicate_counts[query]
            merge_mask = np.zeros(self._count, bool)
            merge_mask[roots[neighbors]] = merge_mask[roots[query]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        ids = self._sets["text_id"]
        first_ids = self._sets["first_id"]
        result = pa.table(
            {
                "text_id": ids,
                "first_id": first_ids,
                "root": ids.take(roots),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    def _answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield query sets with their matches, a superset of the similar pairs assigned to this tile."""
        set_indices = np.arange(self._count)
        lengths = np.diff(self._offsets)
        pending = set_indices < self._seekers
        for pivot in range(min(self._seekers, self._count - 1)):
            if not pending[pivot]:
                continue
            pending[pivot] = False
            pivot_candidates = self._partners(pivot, self._probe(pivot))
            if not len(pivot_candidates):
                continue
            pivot_shingles = self._shingles_of(pivot)
            pivot_overlaps = self._overlaps(pivot_shingles)
            yield pivot, self._similar(pivot, pivot_candidates, pivot_overlaps)

            symmetric_diff_sizes = lengths + lengths[pivot] - 2 * pivot_overlaps
            for query in np.flatnonzero(pending & (2 * symmetric_diff_sizes < lengths)):
                pending[query] = False
                if len(query_candidates := self._partners(query, set_indices)):
                    query_shingles = self._shingles_of(query)
                    added = query_shingles[~self._among(query_shingles, pivot_shingles)]
                    removed = pivot_shingles[
                        ~self._among(pivot_shingles, query_shingles)
                    ]
                    query_overlaps = (
                        pivot_overlaps + self._overlaps(added) - self._overlaps(removed)
                    )
                    yield query, self._similar(query, query_candidates, query_overlaps)

    def _probe(self, query: int) -> np.ndarray:
        """Return the sets that share one of this bucket's shingles with the query and pass the positional filter."""
        indices = self._offsets[query] + np.flatnonzero(
            self._at_home[self._shingles_of(query)]
        )
        start_blocks, end_blocks = (
            self._first_blocks[self._shingles[indices] + step] for step in (0, 1)
        )
        blocks = concat_ranges(start_blocks, end_blocks)
        sizes = self._sizes[self._entries[self._block_starts[blocks]]]
        min_overlaps = self._needed_overlap(query, sizes)
        can_match = (
            self._sizes[query]
            - np.repeat(self._positions[indices], end_blocks - start_blocks)
            >= min_overlaps
        )
        scan_ends = np.searchsorted(
            self._block_and_position,
            blocks * self._stride + sizes - min_overlaps,
            "right",
        )
        return np.unique(
            self._entries[
                concat_ranges(
                    self._block_starts[blocks[can_match]], scan_ends[can_match]
                )
            ]
        )

    def _first_common(self, query: int, matches: np.ndarray) -> np.ndarray:
        """Return the first shingle each match shares with the query, scanning in exponentially growing windows."""
        query_shingles = self._shingles_of(query)
        first_common = np.zeros(len(matches), np.int64)
        pending, scan_offset = np.arange(len(matches)), 0
        while len(pending):
            indices = self._offsets[matches[pending], None] + np.arange(
                scan_offset, 2 * scan_offset + 4
            )
            shingles = self._shingles.take(indices, mode="clip")
            is_common = self._among(shingles, query_shingles)
            first_common[pending] = shingles[
                np.arange(len(pending)), is_common.argmax(axis=1)
            ]
            pending = pending[~is_common.any(axis=1)]
            scan_offset = 2 * scan_offset + 4
        return first_common

    def _shingles_of(self, set_idx: int) -> np.ndarray:
        return self._shingles[self._offsets[set_idx] : self._offsets[set_idx + 1]]

    def _among(self, shingles: np.ndarray, other_shingles: np.ndarray) -> np.ndarray:
        self._marks[other_shingles] = True
        is_member = self._marks[shingles]
        self._marks[other_shingles] = False
        return is_member

    def _overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of the given shingles each set contains."""
        starts, ends = (
            self._block_starts[self._first_blocks[shingles + step]] for step in (0, 1)
        )
        return np.bincount(
            self._entries[concat_ranges(starts, ends)], minlength=self._count
        )

    def _partners(self, query: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[candidates >= max(query + 1, self._first_partner)]

    def _needed_overlap(self, query: int, sizes: np.ndarray) -> np.ndarray:
        return _ceil_div(
            self._min_percent * (self._sizes[query] + sizes), 100 + self._min_percent
        )

    def _similar(
        self, query: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps[candidates] >= self._needed_overlap(query, self._sizes[candidates])
        ]


def _summarize_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each document's link count, the smallest id in its component and whether it is the representative."""
    forest = links.where("text_id != root").selectExpr(
        "root AS item_a", "text_id AS item_b"
    )
    components = connected_components(forest).selectExpr("item AS text_id", "component")
    link_counts = links.groupBy("text_id").agg(
        F.min("first_id").alias("first_id"), F.sum("links").alias("links")
    )
    linked_texts = materialize_and_cleanup(link_counts.join(components, "text_id"))
    representatives = materialize_and_cleanup(
        linked_texts.groupBy("component").agg(
            F.min(F.struct("first_id", "text_id")).alias("first")
        )
    )
    text_summaries = materialize_and_cleanup(
        lookup(linked_texts, representatives, ["component"]).select(
            "text_id", "links", "first"
        )
    )
    return lookup(members.drop("shared"), text_summaries, ["text_id"]).selectExpr(
        "block",
        "row",
        "size AS n_shingles",
        "coalesce(first.first_id, first_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "leads AND coalesce(first.text_id = text_id, true) AS is_representative",
    )


def _restore_row_order(block: Block, outcomes: Records) -> Columns:
    order = np.argsort(outcomes["row"])
    columns = {
        name: outcomes[name][order]
        for name in ("n_shingles", "component_id", "n_links", "is_representative")
    }
    return {
        **columns,
        "component_id": pa.array(
            columns["component_id"], mask=columns["component_id"] == NO_ID
        ),
    }


def _ceil_div(numerators: np.ndarray, denominator: int) -> np.ndarray:
    return -(-numerators // denominator)
