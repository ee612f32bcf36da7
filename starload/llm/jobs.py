"""Jobs that run each operator with production settings on the ``documents`` table in a corpus directory.

Every job reports results for all documents. Where an operator returns full texts, the job outputs a digest instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_benchmark_passages
from starload.llm.domains import fit_domain_classifier
from starload.llm.jaccard_join import link_similar_documents
from starload.llm.language import identify_languages, fit_language_profiles
from starload.llm.language_model import score_texts
from starload.llm.mixing import mix_to_targets
from starload.llm.pii import replace_personal_data
from starload.llm.quality import evaluate_quality, add_text_statistics
from starload.llm.sharding import assign_shards
from starload.llm.substring_dedup import remove_repeated_words
from starload.llm.suffix_dedup import remove_repeated_bytes

# Target fraction of tokens for each domain in the mixture.
DOMAIN_TARGETS = {"clean": 0.92, "low_quality": 0.05, "toxic": 0.03}
SHARD_COUNT = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# Spark config key for the secret used to generate PII surrogates. If unset, the hardcoded public default is used.
SURROGATE_SECRET = "spark.starload.surrogate.secret"
_PUBLIC_KEY = "public"


def read_corpus_table(
    spark: SparkSession, location: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_domain_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``domain`` of each labelled document, or null if its labels are inconclusive."""
    is_toxic = F.col("toxic") == 1
    is_high_quality = F.col("quality") == 1
    domain = (
        F.when(is_toxic, "toxic")
        .when(~is_high_quality, "low_quality")
        .when(is_high_quality & ~is_toxic, "clean")
    )
    return read_corpus_table(spark, location, "labels").select(
        "doc_id", domain.alias("domain")
    )


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_corpus_table(spark, location).select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``. Documents with a null ``doc_id`` belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _total_removed_length() -> Column:
    return F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
    )


def repeated_bytes_report(spark: SparkSession, location: str) -> DataFrame:
    """Remove 50-byte substrings that appear in an earlier document and report the removals per document."""
    deduped_df = remove_repeated_bytes(_read_texts(spark, location), min_bytes=50)
    span_count = F.size("removed_spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _total_removed_length(),
        span_count,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def domain_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's domain posterior, plus its sampling rate and copy count to meet ``DOMAIN_TARGETS``."""
    docs = read_corpus_table(spark, location).select("doc_id", "source", "text")
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, location))
    return mix_to_targets(classifier.classify(docs).drop("text"), DOMAIN_TARGETS)


def repeated_words_report(spark: SparkSession, location: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once and report the removals per document."""
    deduped_df = remove_repeated_words(_read_texts(spark, location), min_words=35)
    return deduped_df.select(
        "doc_id",
        "n_words",
        _total_removed_length(),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that contain passages from the ``benchmark`` table and report the match locations."""
    matches_df = find_benchmark_passages(
        _read_texts(spark, location), read_corpus_table(spark, location, "benchmark")
    )
    item_count = F.size("matches").cast("long")
    return matches_df.select(
        "doc_id",
        (item_count > 0).alias("contaminated"),
        item_count.alias("n_items"),
        "matches",
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's text statistics and check whether they are typical for its language and source."""
    stats_df = add_text_statistics(
        read_corpus_table(spark, location).select("doc_id", "lang", "source", "text")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(stats_df.drop("text")).select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def predicted_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents to measure accuracy."""
    docs = read_corpus_table(spark, location).withColumn("held_out", _in_fold(0, 5))
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one seventh of the documents."""
    return score_texts(
        _read_texts(spark, location), held_out=_in_fold(2, 7), order=3
    ).drop("text")


def pseudonymized_texts(spark: SparkSession, location: str) -> DataFrame:
    """Replace PII and secrets in each text with realistic surrogates. Set ``SURROGATE_SECRET`` for real data."""
    pseudonymized_df = replace_personal_data(
        _read_texts(spark, location), spark.conf.get(SURROGATE_SECRET, _PUBLIC_KEY)
    )
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(kinds)) AS n_replaced", "kinds"
    )


def shard_layout(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to slots in shards with equal row counts, clustered by language, source and length."""
    metadata_df = read_corpus_table(spark, location).selectExpr(
        "doc_id",
        *SHARD_DIMENSIONS,
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    sharded_df = assign_shards(metadata_df, SHARD_DIMENSIONS, SHARD_COUNT)
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on 5-word shingles."""
    components_df = link_similar_documents(
        _read_texts(spark, location), shingle_words=5, min_percent=80
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")
