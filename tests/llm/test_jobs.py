"""Tests for the jobs on the generated corpus.

Jobs with exact results are compared with reference SQL; the rest are checked against the corpus labels.
"""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from starload.llm import duckdb_sql, jobs


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_bytes_report, duckdb_sql.BYTE_DEDUP_QUERY),
        (jobs.repeated_words_report, duckdb_sql.WORD_DEDUP_QUERY),
        (jobs.near_duplicate_groups, duckdb_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["bytes", "words", "groups"],
)
def test_job_matches_reference_sql(spark, tiny, job, sql):
    conn = duckdb.connect()
    conn.read_parquet(f"{tiny}/documents.parquet").create_view("documents")
    expected = conn.sql(sql)
    result_df = job(spark, tiny)
    assert result_df.columns == expected.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, typical):
    predictions_df = jobs.predicted_languages(spark, typical).where("held_out")
    joined_df = predictions_df.join(jobs.read_corpus_table(spark, typical), "doc_id")
    assert joined_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_trigram_model_outperforms_unigram_on_held_out_documents(spark, typical):
    held_out_df = jobs.language_model_scores(spark, typical).where("held_out")
    assert held_out_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_quality_filter_agrees_with_labels(spark, typical):
    joined_df = jobs.quality_verdicts(spark, typical).join(
        jobs.read_corpus_table(spark, typical, "labels"), "doc_id"
    )
    pass_rates = dict(
        joined_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1


def test_mixture_meets_targets_and_downsamples_toxic_documents(spark, typical):
    mixed_df = jobs.domain_mixture(spark, typical)
    share_exprs = [
        f"sum(rate * n_tokens * posterior['{domain}']) / sum(n_tokens)"
        for domain in jobs.DOMAIN_TARGETS
    ]
    assert list(mixed_df.selectExpr(*share_exprs).first()) == pytest.approx(
        list(jobs.DOMAIN_TARGETS.values()), abs=1e-3
    )
    rates = dict(
        mixed_df.join(jobs.read_domain_labels(spark, typical), "doc_id")
        .groupBy("domain")
        .avg("rate")
        .collect()
    )
    assert rates["toxic"] < 0.7 < 1 < rates["clean"]


def test_detects_all_verbatim_benchmark_items(spark, typical):
    items = [
        row.text
        for row in jobs.read_corpus_table(spark, typical, "benchmark").collect()
    ]
    docs = jobs.read_corpus_table(spark, typical).collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.contamination_report(spark, typical)
        .where("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )


def test_pseudonymization_replaces_all_sensitive_values(spark, typical):
    def extract_sensitive_values(docs_df):
        pattern = F.lit(
            r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|(\d+\.){3}\d+|AKIA\w+|[0-9a-f]{18,}"
        )
        return {
            value
            for (value,) in docs_df.select(
                F.explode(F.regexp_extract_all("text", pattern, 0))
            ).collect()
        }

    before, after = (
        extract_sensitive_values(read(spark, typical))
        for read in (jobs.read_corpus_table, jobs.pseudonymized_texts)
    )
    assert before and len(after) == len(before) and not before & after


def test_shard_layout_accounts_for_every_byte(spark, tiny):
    layout = jobs.shard_layout(spark, tiny).collect()
    docs = jobs.read_corpus_table(spark, tiny).collect()
    assert {row.doc_id: row.size for row in layout} == {
        doc.doc_id: len(doc.text.encode()) + 8 for doc in docs
    }
    assert {row.shard for row in layout} == set(range(24))
