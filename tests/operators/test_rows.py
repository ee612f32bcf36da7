import pytest

from starload.operators.rows import (
    count_by_key_and_source,
    dedupe_by_key,
    distinct_rows,
    latest_by_key,
    literal_rows,
    project_columns,
)
from tests.comparing import collect_sorted_rows

ROWS = [
    ("a", None, 1),
    ("a", "z", None),
    ("a", "z", 5),
    ("a", "é", 0),
    ("b", None, None),
    (None, "y", 2),
    (None, "Y", 3),
]


@pytest.fixture(params=[1, 5], ids=["one partition", "scattered"])
def rows(spark, request):
    return spark.createDataFrame(
        ROWS * 2, "key string, text string, number int"
    ).repartition(request.param)


def test_dedupe_keeps_entire_first_row_with_nulls_last(rows):
    assert collect_sorted_rows(dedupe_by_key(rows, ["key"])) == [
        ("a", "z", 5),
        ("b", None, None),
        (None, "Y", 3),
    ]


def test_dedupe_prioritizes_explicit_sort_order(rows):
    assert collect_sorted_rows(dedupe_by_key(rows, ["key"], ["number"])) == [
        ("a", "é", 0),
        ("b", None, None),
        (None, "y", 2),
    ]


def test_latest_by_key_keeps_entire_row_and_treats_nulls_as_oldest(rows):
    latest = latest_by_key(rows, ["key"], ["number"], count_as="rows")
    assert collect_sorted_rows(latest) == [
        ("a", "z", 5, 8),
        ("b", None, None, 2),
        (None, "Y", 3, 4),
    ]


def test_distinct_rows_treat_null_as_a_value(rows):
    assert collect_sorted_rows(distinct_rows(rows, ["key"], count_as="rows")) == [
        ("a", 8),
        ("b", 2),
        (None, 4),
    ]


def test_project_columns_renames_in_given_order(rows):
    assert project_columns(rows, {"n": rows.number + 1, "k": "key"}).columns == [
        "n",
        "k",
    ]


def test_literal_rows_widen_integers(spark):
    df = literal_rows(spark, [{"name": "a", "size": 1, "flag": True}])
    assert df.dtypes == [("name", "string"), ("size", "bigint"), ("flag", "boolean")]


def test_count_by_key_and_source_returns_zero_for_missing_keys(spark):
    sources = {
        "first": spark.sql("VALUES 1, 1, NULL AS t(key)"),
        "second": spark.sql("VALUES 1, 2 AS t(key)"),
    }
    assert collect_sorted_rows(count_by_key_and_source(sources, "key")) == [
        (1, 2, 1),
        (2, 0, 1),
        (None, 1, 0),
    ]
