"""Tests for seed-and-extend substring deduplication, using brute-force window counts as the reference."""

import random
from collections import Counter

import pytest

from starload.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    find_consecutive_spans,
    split_words,
)


def brute_force_dedup(documents, min_length):
    tokenized_docs = [tuple(split_words(text)) for _, text in documents]
    counts = Counter(
        words[start : start + min_length]
        for words in tokenized_docs
        for start in range(len(words) - min_length + 1)
    )
    for words in tokenized_docs:
        starts = [
            start
            for start in range(len(words))
            if counts[words[start : start + min_length]] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + min_length)}
        yield len(words), find_consecutive_spans(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def run_dedup(spark, documents, min_length):
    docs_df = create_documents_df(spark, documents, n_words=[""] * len(documents))
    rows = collect_and_check_rows(
        remove_repeated_words(docs_df, min_length), len(documents)
    )
    return [
        (row.n_words, [tuple(span) for span in row.removed_spans], row.kept_text)
        for row in rows
    ]


@pytest.mark.parametrize("most_occurrences", [4096, 5])
def test_edge_cases_match_brute_force_with_and_without_hot_seeds(
    spark, small_batches, monkeypatch, most_occurrences
):
    monkeypatch.setattr(
        "starload.llm.substring_dedup._MOST_OCCURRENCES", most_occurrences
    )
    documents = make_edge_case_documents()
    assert run_dedup(spark, documents, 35) == list(brute_force_dedup(documents, 35))


def test_handles_matches_diverging_on_either_side_of_seed(spark):
    rng = random.Random(3)
    documents = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    assert run_dedup(spark, documents, 15) == list(brute_force_dedup(documents, 15))


def test_removes_all_occurrences_within_and_across_documents(spark):
    documents = [(1, "a b c X a  b\nc"), (2, "A b c d e"), (3, "c d e f")]
    assert run_dedup(spark, documents, 3) == [
        (7, [(0, 3), (4, 7)], "X"),
        (5, [(2, 5)], "A b"),
        (4, [(0, 3)], "f"),
    ]


@pytest.mark.parametrize("documents", [[], [(None, None), (1, " ")]])
def test_handles_empty_input(spark, documents):
    assert run_dedup(spark, documents, 35) == [(0, [], "")] * len(documents)
