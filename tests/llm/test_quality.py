"""Tests for text statistics against a pure Python reference, and for robust estimation with injected outliers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.quality import evaluate_quality, add_text_statistics
from starload.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_squared_distance,
)
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    documents = [
        *make_edge_case_documents(),
        (1, "a b c\n\n \na b c\na b c \r\n \n<#1> 50% & $2*|"),
        (2, "a a a a"),
        (3, "a a a"),
    ]
    rows = collect_and_check_rows(
        add_text_statistics(
            create_documents_df(spark, documents, n_words=[""] * len(documents))
        ),
        len(documents),
    )
    actual = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in rows
    ]
    assert actual == [brute_force_metrics(text) for _, text in documents]


def test_estimate_is_robust_to_large_outlier_cluster(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 1]])
    inliers = rng.multivariate_normal([5, 5, 0], covariance, 8000)
    # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
    outliers = rng.normal([7.2, 2.8, 0], 0.2, (1500, 3))
    points = np.vstack([inliers, inliers, outliers])
    table = pa.table(
        {"group": ["clean"] * 8000 + ["spoilt"] * 9500, "x": points.tolist()}
    )
    points_df = spark.createDataFrame(table)
    estimates_df = fit_robust_covariance(points_df, [0.01] * 3, support=0.7)
    estimates = {row.group: row for row in estimates_df.collect()}
    factor = np.zeros((3, 3))
    factor[np.tril_indices(3)] = estimates["clean"].factor
    assert factor @ factor.T == pytest.approx(covariance, abs=0.12)
    assert estimates["spoilt"].center == pytest.approx([5, 5, 0], abs=0.1)
    distances_df = with_squared_distance(points_df.join(estimates_df, "group"), 3)
    assert (
        1500
        <= distances_df.where(
            f"squared_distance > {chi_square_quantile(0.999, 3)}"
        ).count()
        < 1560
    )


def test_detects_outliers_per_group(spark, as_if_large):
    rng = random.Random(9)
    normal_texts = [generate_text(rng, 80) for _ in range(120)]
    uppercase_texts = [generate_text(rng, 80).upper() for _ in range(50)]
    # The outliers are deliberately corrupted texts.
    outliers = [
        generate_text(rng, 80).upper(),
        generate_text(rng, 80).replace(" ", "### "),
        " ".join(map(str, range(100, 180))),
    ]
    base_rule_failures = [None, "", generate_text(rng, 49), "one two three " * 30]
    texts = [
        *normal_texts,
        *uppercase_texts,
        *outliers,
        *base_rule_failures,
        normal_texts[0],
    ]
    sources = (
        [None] * 60 + [f"tiny {i}" for i in range(60)] + ["loud"] * 50 + [None] * 8
    )
    docs_df = create_documents_df(
        spark,
        [(None, text) for text in texts],
        lang=["aa"] * len(texts),
        source=sources,
        kept=sources,
    )
    rows = collect_and_check_rows(
        evaluate_quality(add_text_statistics(docs_df)), len(texts)
    )
    assert [row.text for row in rows if not row.kept] == outliers + base_rule_failures
    assert [row.text for row in rows if row.base_failed] == base_rule_failures


@pytest.mark.parametrize("count", [0, 3])
def test_falls_back_to_base_rules_with_too_few_documents(spark, count):
    docs_df = create_documents_df(
        spark,
        [(1, " ".join(map(str, range(50))))] * count,
        lang=[None] * count,
        source=[None] * count,
    )
    rows = collect_and_check_rows(evaluate_quality(add_text_statistics(docs_df)), count)
    assert [(row.base_failed, row.distance, row.kept) for row in rows] == [
        (False, None, True)
    ] * count
