"""End-to-end tests for the corpus pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

RESULT_NAMES = (
    "score",
    "lang_pred",
    "is_representative",
    "matches",
    "posterior",
    "rate",
    "copies",
    "extra_0",
)


def write_corpus(spark, folder, documents, benchmark_items, labels):
    num_docs = len(documents)
    extra_columns = {name: [name] * num_docs for name in RESULT_NAMES}
    docs_df = create_documents_df(
        spark,
        documents,
        lang=(["aa", None] * num_docs)[:num_docs],
        source=[None] * num_docs,
        **extra_columns,
    )
    docs_df.withColumn("n_chars", F.length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_documents_df(spark, benchmark_items).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(f"{folder}/benchmark.parquet")
    labels_df = create_documents_df(spark, labels).selectExpr(
        "doc_id", "1 AS quality", "int(text = 'toxic') AS toxic"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")


def test_applies_every_stage_and_preserves_input_columns(spark, tmp_path):
    rng = random.Random(13)
    # The texts are synthetic, with a harmless placeholder word standing in for toxic language.
    clean = [generate_text(rng, 100) for _ in range(60)]
    toxic = [f"{generate_text(rng, 100)} grr" for _ in range(60)]
    benchmark_item = generate_text(rng, 30)
    contaminated_text = f"{generate_text(rng, 9000)} {benchmark_item}"
    edge_cases = {
        200: None,
        201: "",
        202: "123",
        203: clean[0],
        204: apply_random_edits(rng, clean[1], 1),
        205: contaminated_text,
    }
    documents = [
        *enumerate(clean + toxic),
        *edge_cases.items(),
        (0, clean[0]),
        (None, generate_text(rng, 100)),
    ]
    labels = [
        (doc_id, "clean" if doc_id < 60 else "toxic") for doc_id in range(0, 120, 2)
    ]
    write_corpus(spark, tmp_path, documents, [(1, benchmark_item)], labels)

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]
    identified, deduplicated, decontaminated, mixed, sharded = (
        [row.doc_id for row in df.collect()] for df in stage_dfs
    )
    assert {doc_id for doc_id, _ in documents} - set(identified) == {200, 201, 202}
    assert (
        set(identified) - set(deduplicated) == {203, 204} and deduplicated.count(0) == 1
    )
    assert set(deduplicated) - set(decontaminated) == {205}
    assert {None, *range(60)} <= set(mixed) and len(
        set(mixed) & set(range(60, 120))
    ) < 12
    assert len(sharded) == len(mixed) == pytest.approx(121, abs=12)
    input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert all(df.schema == input_df.schema for df in stage_dfs[:-1])
    assert result_df.columns == [*input_df.columns, "curve_index", "shard", "slot"]
    assert all(
        row[name] == name
        for row in result_df.collect()
        for name in (*COLLIDING_COLUMNS, *RESULT_NAMES)
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
