"""Tests for prefix-doubling deduplication, using a brute-force index of all byte windows as the reference."""

import math

import pytest

from starload.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    find_consecutive_spans,
)


def brute_force_dedup(documents, min_length):
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_docs:
        starts = [
            start
            for start in range(len(data) - min_length + 1)
            if first_doc_ids[data[start : start + min_length]] < doc_id
        ]
        removed = {
            pos
            for start, end in find_consecutive_spans(starts)
            for pos in range(start, end + min_length - 1)
        }
        yield len(data), find_consecutive_spans(removed), bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def run_dedup(spark, documents, min_length):
    docs_df = create_documents_df(spark, documents, kept=[""] * len(documents))
    rows = collect_and_check_rows(
        remove_repeated_bytes(docs_df, min_length), len(documents)
    )
    return [
        (row.n_bytes, [tuple(span) for span in row.removed_spans], bytes(row.kept))
        for row in rows
    ]


@pytest.mark.parametrize("length", [50, 15])
def test_edge_cases_match_brute_force(spark, small_batches, monkeypatch, length):
    monkeypatch.setattr("starload.llm.suffix_dedup._PIECE_STRINGS", 700)
    documents = make_edge_case_documents()
    assert run_dedup(spark, documents, length) == list(
        brute_force_dedup(documents, length)
    )


def test_executor_loss_does_not_affect_results(spark, small_batches, losing_executors):
    documents = make_edge_case_documents()
    assert run_dedup(spark, documents, 20) == list(brute_force_dedup(documents, 20))


def test_matches_use_original_text_and_respect_document_boundaries(spark):
    documents = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "-abcdx-efgh"),
        (5, "bcdx!"),
        (6, "wxyzwxyz"),
    ]
    assert [result[1:] for result in run_dedup(spark, documents, 4)] == [
        ([], b"abcd"),
        ([], b"efgh"),
        ([], b"cdef"),
        ([(1, 5), (7, 11)], b"-x-"),
        ([(0, 4)], b"!"),
        ([], b"wxyzwxyz"),
    ]


@pytest.mark.parametrize("documents", [[], [(None, None), (1, "")]])
def test_handles_empty_input(spark, documents):
    assert run_dedup(spark, documents, 50) == [(0, [], b"")] * len(documents)
