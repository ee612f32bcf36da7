"""Tests for Hilbert curve indexing and shard assignment."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_rows,
    make_edge_case_documents,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


@pytest.mark.parametrize(
    "documents",
    [make_edge_case_documents(), make_edge_case_documents()[:5], []],
    ids=["many", "few", "none"],
)
def test_shards_are_balanced_and_contiguous_despite_nulls_and_skew(
    spark, as_if_large, documents
):
    rng, num_docs = random.Random(12), len(documents)
    sources = rng.choices(["hot", "hot", "hot", "é", "z", None], k=num_docs)
    docs_df = create_documents_df(
        spark, documents, source=sources, lang=[None] * num_docs, shard=sources
    )
    rows = collect_and_check_rows(
        assign_shards(docs_df, ["source", "lang", "value"], 24), num_docs
    )
    sizes = Counter(row.shard for row in rows)
    assert sizes.keys() <= set(range(24)) and {sizes[shard] for shard in range(24)} <= {
        num_docs // 24,
        num_docs // 24 + 1,
    }
    rows.sort(key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in rows] == [
        slot for shard in range(24) for slot in range(sizes[shard])
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    columns = [
        "id AS doc_id",
        "pow(2, id % 64) AS skewed",
        "format_string('%02d', id div 64) AS name",
    ]
    grid_df = spark.range(64 * 64).selectExpr(*columns)
    write_shards(
        assign_shards(grid_df, ["skewed", "name"], 16), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.select(grid_df.columns).collect()) == grid_df.collect()
    bounds_df = shard_bounds(written_df, ["skewed", "name"])
    for name, value in {"skewed": 1024.0, "name": "40"}.items():
        assert (
            bounds_df.where(
                F.lit(value).between(F.col(f"min_{name}"), F.col(f"max_{name}"))
            ).count()
            == 4
        )
