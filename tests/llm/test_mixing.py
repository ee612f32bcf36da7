"""Tests for domain classification on held-out texts and for sampling rates against the target mixture."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.domains import fit_domain_classifier
from starload.llm.mixing import mix_to_targets, repeat_by_copies
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
)

DOMAIN_TERMS = {
    "law": "court appeal verdict clause",
    "code": "def return import while",
    "plain": "",
}


def create_posteriors_df(spark, token_counts, posteriors):
    columns = {
        "n_tokens": [None if count is None else str(count) for count in token_counts],
        "rate": [""] * len(token_counts),
    }
    columns["posterior"] = [
        None if p is None else '{"a": %r, "b": %r, "c": %r}' % tuple(p)
        for p in posteriors
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, None) for doc_id in range(len(token_counts))], **columns
    )
    typed_columns = {
        "n_tokens": F.col("n_tokens").cast("long"),
        "posterior": F.from_json("posterior", "map<string, double>"),
    }
    return docs_df.withColumns(typed_columns)


def test_predicts_domain_of_held_out_texts(spark):
    rng = random.Random(10)
    domains = [*DOMAIN_TERMS] * 80
    texts = [
        " ".join(
            [
                generate_text(rng, 30),
                *rng.sample(DOMAIN_TERMS[d].split(), 3 if DOMAIN_TERMS[d] else 0),
            ]
        )
        for d in domains
    ]
    documents = [*enumerate(texts, 1000), (1000, texts[0]), *make_edge_case_documents()]
    labels = [
        *enumerate(domains[:150], 1000),
        (1000, domains[0]),
        (None, "law"),
        (1200, None),
        (-99, "absent"),
    ]
    docs_df = create_documents_df(spark, documents, posterior=[""] * len(documents))
    labels_df = create_documents_df(spark, labels).withColumnRenamed("text", "domain")
    classifier = fit_domain_classifier(docs_df, labels_df, max_examples=120)
    rows = collect_and_check_rows(classifier.classify(docs_df), len(documents))
    assert [
        max(row.posterior, key=row.posterior.get) for row in rows[150:240]
    ] == domains[150:]
    assert all(row.posterior.keys() == DOMAIN_TERMS.keys() for row in rows)
    assert all(sum(row.posterior.values()) == pytest.approx(1) for row in rows)
    assert {row.n_tokens for row in rows if not row.text} == {0}


def test_expected_token_counts_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(11)
    token_counts = rng.integers(1, 500, 2000)
    posteriors = rng.dirichlet([0.9, 0.3, 0.1], 2000)
    classified_df = create_posteriors_df(
        spark, [*token_counts, None, 0], [*posteriors.tolist(), [1, 0, 0], None]
    )
    mixed_df = mix_to_targets(
        classified_df,
        {"a": 4, "b": 3, "c": 3, "absent": 5},
        total_tokens=300_000,
        max_rate=3,
    )
    rows = collect_and_check_rows(mixed_df, 2002)
    rates, copies = np.array([(row.rate, row.copies) for row in rows]).T
    assert (rates[:2000] * token_counts) @ posteriors == pytest.approx(
        [120_000, 90_000, 90_000], rel=1e-3
    )
    assert (
        0 <= rates.min() < 0.01
        and 2.99 < rates.max() <= 3
        and np.abs(copies - rates).max() < 1
    )
    assert (copies[:2000] * token_counts) @ posteriors == pytest.approx(
        [120_000, 90_000, 90_000], rel=0.08
    )
    assert sorted(row.position for row in repeat_by_copies(mixed_df).collect()) == [
        row.position for row in rows for _ in range(row.copies)
    ]


@pytest.mark.parametrize(("max_rate", "rates"), [(10, [0.625, 2.5]), (2, [0.625, 2])])
def test_one_hot_posteriors_give_capped_ratio_of_target_to_available_tokens(
    spark, max_rate, rates
):
    classified_df = create_posteriors_df(spark, [80, 20], [[1, 0, 0], [0, 1, 0]])
    mixed_df = mix_to_targets(classified_df, {"a": 1, "b": 1}, max_rate=max_rate)
    assert [row.rate for row in collect_and_check_rows(mixed_df, 2)] == pytest.approx(
        rates
    )


@pytest.mark.parametrize("documents", [[], [(None, None), (1, "some text")]])
def test_keeps_each_document_once_without_labels(spark, documents):
    docs_df = create_documents_df(spark, documents)
    labels_df = create_documents_df(spark, [], domain=[])
    mixed_df = mix_to_targets(
        fit_domain_classifier(docs_df, labels_df).classify(docs_df), {"a": 1}
    )
    assert [
        (row.posterior, row.copies)
        for row in collect_and_check_rows(mixed_df, len(documents))
    ] == [({}, 1)] * len(documents)
