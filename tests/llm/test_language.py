"""Tests for language identification on held-out texts."""

import random

import pytest

from starload.llm.language import identify_languages, fit_language_profiles
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka to mi re su", "bb": "sch ung ei ber lich", "cc": "по ра ни ще ю"}


def create_labelled_df(spark, docs_per_language):
    rng = random.Random(6)
    languages = [*SYLLABLES] * docs_per_language
    texts = [generate_text(rng, 30, SYLLABLES[lang]) for lang in languages] + [
        "katokatokato ung ei",
        "123",
        None,
        "unlabelled",
    ]
    return create_documents_df(
        spark, enumerate(texts), lang=[*languages, "bb", "digits", "nothing", None]
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(create_labelled_df(spark, 20))


def predict_languages(spark, profiles, texts):
    docs_df = create_documents_df(
        spark, enumerate(texts), score=[""] * len(texts), lang=["cc"] * len(texts)
    )
    return [
        (row.lang_pred, row.score)
        for row in collect_and_check_rows(
            identify_languages(docs_df, profiles), len(texts)
        )
    ]


def test_training_skips_rows_without_label_or_letters(profiles):
    assert profiles.languages == ("aa", "bb", "cc")


def test_identifies_language_of_held_out_texts(spark, profiles, small_batches):
    rng = random.Random(60)
    languages = [*SYLLABLES] * 30
    texts = [
        generate_text(rng, rng.randint(1, 200), SYLLABLES[lang]).title()
        for lang in languages
    ]
    predictions = predict_languages(spark, profiles, texts)
    assert [lang for lang, _ in predictions] == languages
    assert min(score for _, score in predictions) > 0.5


def test_prefers_known_words_and_backs_off_to_char_ngrams(spark, profiles):
    predictions = predict_languages(
        spark,
        profiles,
        ["katokatokato", "tokatokatoka", "ЩЩЩ", "1. ungungungungberber!"],
    )
    assert [lang for lang, _ in predictions] == ["bb", "aa", "cc", "bb"]


def test_handles_ties_and_texts_without_letters(spark, profiles):
    predictions = predict_languages(
        spark, profiles, [None, "", "12 + 3 🙂", "́", "日本語"]
    )
    assert predictions == [("und", 0)] * 4 + [("aa", pytest.approx(1 / 3))]


def test_scores_edge_case_documents_without_truncation(spark, profiles):
    texts = [text for _, text in make_edge_case_documents()] + [
        "kato " * 50_000 + "ungber " * 200_000
    ]
    predictions = predict_languages(spark, profiles, texts)
    assert (
        all(0 <= score <= 1 for _, score in predictions) and predictions[-1][0] == "bb"
    )


def test_sampling_limits_model_size_and_ignores_duplicates_and_partitioning(
    spark, profiles
):
    docs_df = create_labelled_df(spark, 20)
    duplicated_df = docs_df.selectExpr(
        "lang", "text", "explode(sequence(1, 500))"
    ).repartition(5)
    sampled_profiles, duplicated_profiles = (
        fit_language_profiles(df, sample_docs=30, sample_chars=600)
        for df in (docs_df, duplicated_df)
    )
    assert len(sampled_profiles.features) < len(profiles.features)
    assert (
        sampled_profiles.log_frequencies == duplicated_profiles.log_frequencies
    ).all()


def test_handles_empty_input(spark, profiles):
    assert predict_languages(spark, profiles, []) == []
    assert predict_languages(
        spark, fit_language_profiles(create_documents_df(spark, [], lang=[])), ["kato"]
    ) == [("und", 0)]
