"""Tests for q-gram filtering and alignment, using brute-force edit distance as the reference."""

import random
import re

import numpy as np
import pytest

from starload.llm.decontamination import MatchRule, find_benchmark_passages
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
)

# Synthetic benchmark question written for these tests.
QUESTION = "If a train leaves Zürich at 9 and covers 120 km each hour, when does it reach a town that lies 300 km away?"


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).selectExpr("doc_id AS item_id", "text")


def min_edit_distance(passages, text):
    """Return the minimum edit distance between any passage and any substring of the text.

    All passages must have the same length.
    """
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros((len(passages), len(text) + 1), int)
    for column in np.array([list(passage) for passage in passages]).T:
        dp_row = np.hstack(
            [
                dp_row[:, :1] + 1,
                np.minimum(
                    dp_row[:, :-1] + (chars != column[:, None]), dp_row[:, 1:] + 1
                ),
            ]
        )
        dp_row = np.minimum.accumulate(dp_row - offsets, axis=1) + offsets
    return dp_row.min()


def contains_fuzzy_match(text, item, rule):
    text, item = re.sub(" +", " ", text).lstrip(), item.strip()
    length = min(len(item), rule.passage_chars)
    passages = [item[start : start + length] for start in range(len(item) - length + 1)]
    return length >= rule.min_chars and min_edit_distance(passages, text) <= rule.edits(
        length
    )


def make_noisy_excerpt(rng, text):
    """Return a substring of the text with random typos injected."""
    chars = list(text[rng.randint(0, 12) : len(text) - rng.randint(0, 12)])
    for _ in range(rng.randint(0, 9)):
        pos = rng.randint(0, len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices("aekt", k=rng.randint(0, 1))
    return "".join(chars)


@pytest.mark.parametrize("in_pieces", [False, True])
def test_fuzzy_matching_has_no_false_negatives_or_positives(
    spark, monkeypatch, in_pieces
):
    if in_pieces:
        monkeypatch.setattr("starload.llm.decontamination._HITS_AT_ONCE", 70)
        monkeypatch.setattr("starload.llm.decontamination._REGIONS_AT_ONCE", 50)
    rng = random.Random(5)
    rule = MatchRule(passage_chars=40, edit_percent=10, min_chars=20, gram_chars=5)
    items = [generate_text(rng, length) for length in (2, 6, 7, 9, 11, 12, 14)] + [
        "ka " * 20
    ]
    texts = [
        generate_text(rng, rng.randint(0, 4))
        + make_noisy_excerpt(rng, rng.choice(items))
        + generate_text(rng, n % 3)
        for n in range(200)
    ]
    benchmark_df = create_benchmark_df(spark, enumerate(items))
    result_df = find_benchmark_passages(
        create_documents_df(spark, enumerate(texts)),
        benchmark_df,
        rule,
        150 if in_pieces else 10_000,
    )
    expected = [
        [
            item_id
            for item_id, item in enumerate(items)
            if contains_fuzzy_match(text, item, rule)
        ]
        for text in texts
    ]
    assert 40 < sum(map(bool, expected)) < 160
    assert [
        [match.item_id for match in row.matches]
        for row in collect_and_check_rows(result_df, len(texts))
    ] == expected


def test_finds_passages_despite_case_punctuation_and_typos(spark, small_batches):
    upper_punctuated = QUESTION.upper().replace(" ", "!! ")
    misspelled = (
        QUESTION.replace("covers", "cover")
        .replace("each", "eahc")
        .replace("reach", "reech")
    )
    variants = [
        f"Quiz: {QUESTION}",
        f"{'filler ' * 200_000}{upper_punctuated}",
        misspelled,
        QUESTION[:55],
        QUESTION[55:],
    ]
    documents = [*enumerate(variants), (0, variants[0]), *make_edge_case_documents()]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (7, QUESTION),
            (7, QUESTION),
            (8, None),
            (9, ""),
            (10, "one"),
            (None, "?" * 99),
        ],
    )
    docs_df = create_documents_df(spark, documents, matches=[""] * len(documents))
    rows = collect_and_check_rows(
        find_benchmark_passages(docs_df, benchmark_df), len(documents)
    )
    assert {row.position: len(row.matches) for row in rows if row.matches} == {
        0: 1,
        1: 1,
        2: 1,
        5: 1,
    }
    assert tuple(rows[0].matches[0]) == (7, 6, 87, 0)
    assert rows[1].matches[0].start == 1_400_000 and rows[2].matches[0].edits > 0


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        ([], [(1, QUESTION)]),
        ([(1, QUESTION)], []),
        ([(1, QUESTION)], [(1, "!")]),
        ([(1, None)], [(1, QUESTION)]),
    ],
)
def test_no_matches_when_either_input_is_empty(spark, documents, items):
    result_df = find_benchmark_passages(
        create_documents_df(spark, documents), create_benchmark_df(spark, items)
    )
    assert [
        row.matches for row in collect_and_check_rows(result_df, len(documents))
    ] == [[]] * len(documents)


def test_rejects_edit_threshold_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(edit_percent=20)
