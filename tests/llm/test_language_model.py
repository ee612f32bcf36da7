"""Tests for the n-gram automaton, using the recursive Kneser-Ney smoothing formula as the reference."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starload.llm.language_model import score_texts
from tests.llm.corpora import (
    create_documents_df,
    ascii_lower,
    collect_and_check_rows,
    make_edge_case_documents,
    split_words,
)

START, END = "start of text", "end of text"


def tokenize(text):
    return (START, *split_words(ascii_lower(text)), END)


def extract_ngrams(text, order):
    tokens = tokenize(text)
    return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]


class KneserNey:
    def __init__(self, texts, order):
        self.counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 1, -1):
            self.counts.update(
                [ngram[1:] for ngram in self.counts if len(ngram) == length]
            )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.mass = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.spectrum = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.followers[()] + 1)
        history = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if not self.mass[history]:
            return lower_order_prob
        n1 = self.spectrum[len(ngram), 1]
        n2 = self.spectrum[len(ngram), 2]
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        backoff_mass = discount * self.followers[history]
        return (
            max(self.counts[ngram] - discount, 0) + backoff_mass * lower_order_prob
        ) / self.mass[history]


def test_reference_probabilities_sum_to_one():
    model = KneserNey(["a b a c", "b a b", "", "c"], 3)
    for history in [(START,), (START, "a"), ("b", "a"), ("c", "c"), ("new", "new")]:
        assert sum(
            model.probability((*history, word)) for word in ["a", "b", "c", END, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_case_scores_match_reference(spark, small_batches, order):
    documents = make_edge_case_documents()
    train_texts = [text for doc_id, text in documents if doc_id is None or doc_id % 4]
    model = KneserNey(train_texts, order)
    token_counts = Counter(
        token for text in train_texts for token in tokenize(text)[1:]
    )
    total = token_counts.total()
    scored_df = score_texts(
        create_documents_df(spark, documents, score=[""] * len(documents)),
        F.col("doc_id") % 4 == 0,
        order,
    )
    for row in collect_and_check_rows(scored_df, len(documents)):
        tokens = tokenize(row.text)[1:]
        assert row.held_out == (row.doc_id is not None and row.doc_id % 4 == 0)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            sum(t in token_counts for t in tokens),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((token_counts[t] + 1) / (total + len(token_counts) + 1))
                for t in tokens
            )
        )
        probabilities = [
            model.probability(ngram) for ngram in extract_ngrams(row.text, order)
        ]
        assert row.score == pytest.approx(sum(map(math.log10, probabilities)))


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, "never seen")]])
def test_scores_are_zero_without_training_data(spark, documents):
    for row in collect_and_check_rows(
        score_texts(create_documents_df(spark, documents), F.lit(True)), len(documents)
    ):
        assert (row.n_known, row.train_tokens, row.base_score, row.score) == (
            0,
            0,
            0,
            0,
        )
