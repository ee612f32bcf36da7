"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import find_benchmark_passages
from starload.llm.domains import fit_domain_classifier
from starload.llm.jaccard_join import link_similar_documents
from starload.llm.jobs import (
    DOMAIN_TARGETS,
    SHARD_COUNT,
    SHARD_DIMENSIONS,
    read_corpus_table,
    read_domain_labels,
)
from starload.llm.language import identify_languages, fit_language_profiles
from starload.llm.mixing import mix_to_targets, repeat_by_copies
from starload.llm.sharding import assign_shards, write_shards
from starload.session import build_session
from starload.sources.locations import write_snapshot
from starload.sources.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_extra_columns(stage: Stage) -> Stage:
    """Wrap a stage to return only its input columns, temporarily renaming extra ones so they are not overwritten."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in _DOCUMENT_COLUMNS else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_extra_columns
def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has no language more likely than all others combined.

    Language profiles are fitted on the ``lang`` column. If no row is labelled, all documents are kept.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs
    return identify_languages(docs, profiles).where(F.col("score") > MIN_LANGUAGE_SCORE)


@_preserve_extra_columns
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per group. Texts without words are kept."""
    return link_similar_documents(docs, shingle_words=5, min_percent=80).where(
        "is_representative"
    )


@_preserve_extra_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages from the ``benchmark`` table. Null and empty texts never match."""
    return find_benchmark_passages(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).where(F.size("matches") == 0)


@_preserve_extra_columns
def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so the domains in the ``labels`` table reach their target weights.

    The total token count stays about the same. If no document is labelled, each is kept exactly once.
    """
    classifier = fit_domain_classifier(docs, read_domain_labels(spark, sf_dir))
    return repeat_by_copies(mix_to_targets(classifier.classify(docs), DOMAIN_TARGETS))


def lay_out_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, replacing any existing columns with those names."""
    return assign_shards(docs, SHARD_DIMENSIONS, SHARD_COUNT)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("sharding", lay_out_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage is written to ``<output>/<name>.parquet`` and read back, by default under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_snapshot(stage(spark, docs, sf_dir), output, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables", help="the folder with the tables documents, benchmark and labels"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.tables), arguments.shards)


if __name__ == "__main__":
    main()
