"""Tests for the array helpers and the request/response exchange between blocks."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.arrays import HashGroups, spans_to_mask, merge_spans
from starload.llm.blocks import BlockStore
from starload.llm.jaccard_join import link_similar_documents
from starload.llm.parcels import ShuffleRoute, pack, unpack
from starload.llm.texts import RaggedArray, winnow, hash_words
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def test_hash_groups_separate_hashes_differing_only_in_low_bits():
    groups = HashGroups(np.array([3, 1, 2, 1, 3, 2**63], np.uint64))
    assert groups.hashes.tolist() == [1, 2, 3, 2**63]
    assert groups.firsts.tolist() == [1, 2, 0, 5]
    assert groups.spread(groups.sizes).tolist() == [2, 2, 1, 2, 2, 1]


def test_secondary_hash_resolves_collisions():
    groups = HashGroups(np.array([5, 5, 5, 4], np.uint64), np.array([1, 2, 1, 2]))
    assert groups.spread(groups.sizes).tolist() == [2, 1, 2, 1]
    assert groups.first_among(np.array([False, False, True, True])).tolist() == [
        False,
        False,
        True,
        True,
    ]


def test_merges_adjacent_spans_but_not_across_rows():
    starts, ends = np.array([6, 0, 1, 4]), np.array([8, 4, 2, 5])
    assert [bounds.tolist() for bounds in merge_spans(starts, ends)] == [[0, 6], [5, 8]]
    rows, starts, ends = RaggedArray(np.zeros(9), np.array([0, 4, 4, 9])).merged(
        starts, ends
    )
    assert (rows.tolist(), starts.tolist(), ends.tolist()) == (
        [0, 2, 2],
        [0, 4, 6],
        [4, 5, 8],
    )
    assert np.flatnonzero(~spans_to_mask(starts, ends, 9)).tolist() == [5, 8]


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [text for _, text in make_edge_case_documents()] + [
        "a a\0 \0a",
        "12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh",
    ]
    hashes = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.items))) == len(set(words)) == len(set(hashes.items))
    )


def test_winnow_selects_one_consistent_anchor_per_window():
    symbols = np.random.default_rng(1).integers(1, 3, 70_000).astype(np.uint64)
    sequences = RaggedArray(symbols, np.array([0, 5, 5, 40_000, 70_000]))
    anchor_by_window = {}
    starts = []
    for hash_, _, pos, first, last in zip(*winnow(sequences, window=12, gram=7)):
        for start in range(first, last + 1):
            anchor = hash_, pos - start
            assert (
                anchor_by_window.setdefault(
                    symbols[start : start + 12].tobytes(), anchor
                )
                == anchor
            )
            starts.append(start)
    assert starts == sequences.window_starts(12).tolist()


@pytest.mark.parametrize(
    ("receivers", "steps"),
    [(1, (64,)), (512, (64,)), (513, (9, 64)), (25_000_000, (9, 18, 64))],
)
def test_shuffle_route_adds_step_per_512x_receivers(receivers, steps):
    assert ShuffleRoute.between(10, receivers, "block", 64).steps == steps


def test_pack_unpack_round_trip_preserves_values_and_origin():
    records = {
        "key": np.array([1, 2**63, 2**64 - 1], np.uint64),
        "narrow": np.array([-300, 0, 7]),
        "wide": np.array([-(2**63), 5, 2**63 - 1]),
        "flag": np.array([True, False, True]),
        "pairs": np.arange(6, dtype=np.uint64).reshape(3, 2),
    }
    packed = pa.concat_tables([pack(records, "key", 0, sender) for sender in (9, 4)])
    unpacked = unpack(pack(unpack(packed, "origin"), "key", 0, sender=1), "origin")
    assert unpacked.pop("origin").tolist() == [4, 4, 4, 9, 9, 9]
    assert {name: column.tolist() for name, column in unpacked.items()} == {
        name: column.tolist() * 2 for name, column in records.items()
    }


def test_block_store_limits_block_size_and_reports_stats(spark, small_batches):
    store = BlockStore.of(
        create_documents_df(spark, [(doc_id, "x" * 1000) for doc_id in range(120)])
    )
    assert store.row_count == 120 and store.count >= 20 and store.text_bytes >= 120_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(4 << 20)


def test_multi_step_shuffle_preserves_response_order(spark, small_batches, monkeypatch):
    monkeypatch.setattr("starload.llm.parcels._FAN_OUT_BITS", 2)
    monkeypatch.setattr("starload.llm.blocks._BUCKET_SIZE", 0.5)
    rng = random.Random(2)
    texts = rng.choices([generate_text(rng, 40) for _ in range(300)], k=600)
    rows = collect_and_check_rows(
        link_similar_documents(create_documents_df(spark, enumerate(texts))), len(texts)
    )
    expected = [(texts.index(text), texts.count(text) - 1) for text in texts]
    assert [(row.component_id, row.n_links) for row in rows] == expected
