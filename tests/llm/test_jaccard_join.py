"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import random
from itertools import combinations

import pytest

from starload.llm.jaccard_join import link_similar_documents
from tests.llm.corpora import (
    create_documents_df,
    ascii_lower,
    collect_and_check_rows,
    make_edge_case_documents,
    split_words,
)


def assert_equals_brute_force(spark, documents, shingle_size, threshold_percent):
    tokenized_docs = [tuple(split_words(ascii_lower(text))) for _, text in documents]
    shingles = [
        {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_docs
    ]
    degrees, components = [0] * len(shingles), [{i} for i in range(len(shingles))]
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            components = [
                merged if i in merged else component
                for i, component in enumerate(components)
            ]
    component_ids = [
        min({documents[member][0] for member in component} - {None}, default=None)
        for component in components
    ]

    docs_df = create_documents_df(spark, documents, n_links=[""] * len(documents))
    rows = collect_and_check_rows(
        link_similar_documents(docs_df, shingle_size, threshold_percent), len(documents)
    )
    assert [(row.n_shingles, row.component_id, row.n_links) for row in rows] == list(
        zip(map(len, shingles), component_ids, degrees)
    )
    for component, component_id in zip(components, component_ids):
        assert [
            rows[member].doc_id
            for member in component
            if rows[member].is_representative
        ] == [component_id]
    return rows


def test_edge_cases_match_brute_force(spark, small_batches):
    assert_equals_brute_force(spark, make_edge_case_documents(), 5, 80)


def test_tiling_skewed_buckets_counts_each_link_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("starload.llm.jaccard_join._PART_SHINGLES", 8000)
    rng = random.Random(4)
    documents = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 15))))
        for doc_id in range(250)
    ]
    assert_equals_brute_force(spark, documents, 1, 75)


def test_similarity_threshold_is_inclusive(spark):
    documents = [(1, "a b c d e"), (2, "a b c d"), (3, "a b c"), (4, "a b c d e f")]
    rows = assert_equals_brute_force(spark, documents, 1, 80)
    assert [(row.component_id, row.n_links) for row in rows] == [
        (1, 2),
        (1, 1),
        (3, 0),
        (1, 1),
    ]


@pytest.mark.parametrize("documents", [[], [(None, None), (2, ""), (1, "")]])
def test_handles_empty_input(spark, documents):
    assert_equals_brute_force(spark, documents, 5, 80)
