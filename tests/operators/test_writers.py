import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starload.operators.insert import insert_if_absent
from starload.operators.running_table import IncrementalAggregateTable
from starload.operators.upsert import delete_rows, merge_by_natural_key, replace_by_key
from starload.schema import ColumnSpec, TableSpec, build_rejects_spec
from starload.sources.folder import FolderTable
from starload.sources.locations import open_table
from tests.comparing import collect_sorted_rows

NOTES = TableSpec(
    "notes",
    (ColumnSpec("id", "bigint"), ColumnSpec("key"), ColumnSpec("text", max_length=3)),
    "id",
)


@pytest.fixture
def notes(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), NOTES).create()
    table.append(
        spark.createDataFrame(
            [(2, "a", "old"), (7, None, "old"), (5, "z", "old")], NOTES.ddl
        )
    )
    return table


@pytest.fixture
def rejects(spark, tmp_path):
    return FolderTable(spark, str(tmp_path), build_rejects_spec(NOTES)).create()


@pytest.fixture
def offered(spark):
    rows = [
        ("a", "new"),
        (None, "new"),
        ("b", "new"),
        ("b", "new"),
        ("c", "long"),
        ("c", "long"),
        ("z", "long"),
    ]
    return spark.createDataFrame(rows, "key string, text string")


def test_insert_classifies_every_row_and_is_idempotent(notes, rejects, offered):
    first_run = insert_if_absent(offered, notes, ["key"], rejects)
    assert collect_sorted_rows(first_run.known) == [
        ("a", "new"),
        ("z", "long"),
        (None, "new"),
    ]
    assert (
        collect_sorted_rows(first_run.rejected) == [("c", "long", "text:too_long")] * 2
    )
    assert collect_sorted_rows(first_run.inserted) == [(8, "b", "new"), (9, "b", "new")]

    second_run = insert_if_absent(offered, notes, ["key"], rejects)
    assert (second_run.rows_inserted, second_run.rows_rejected) == (0, 2)
    assert collect_sorted_rows(notes.read(), "id", "text") == [
        (2, "old"),
        (5, "old"),
        (7, "old"),
        (8, "new"),
        (9, "new"),
    ]
    stored_rejects = [
        (row.reason, json.loads(row.record)) for row in rejects.read().collect()
    ]
    assert stored_rejects == [("text:too_long", {"key": "c", "text": "long"})] * 2


def test_replace_by_key_keeps_existing_rows_when_replacements_are_rejected(
    notes, rejects, offered
):
    assert collect_sorted_rows(replace_by_key(offered, notes, ["key"], rejects)) == [
        (5, "z", "old", "kept"),
        (8, "a", "new", "replacement"),
        (9, "b", "new", "new"),
        (10, "b", "new", "new"),
        (11, None, "new", "replacement"),
    ]
    rows_before_rerun = collect_sorted_rows(notes.read(), "key", "text")
    replace_by_key(offered, notes, ["key"], rejects)
    assert collect_sorted_rows(notes.read(), "key", "text") == rows_before_rerun
    assert rejects.read().count() == 3


def test_insert_enforces_natural_key_uniqueness(
    spark, tmp_path, notes, rejects, offered
):
    table = FolderTable(spark, str(tmp_path), replace(NOTES, natural_key="key"))
    result = insert_if_absent(offered.dropna(), table, ["key", "text"], rejects)
    assert collect_sorted_rows(result.inserted) == [(8, "b", "new")]
    assert collect_sorted_rows(
        result.rejected.where("reason = 'key:unique'"), "key"
    ) == [("a",), ("b",)]
    assert (
        insert_if_absent(
            offered.dropna(), table, ["key", "text"], rejects
        ).rows_inserted
        == 0
    )


def test_large_and_small_batches_get_same_ids(as_if_large, notes, rejects, offered):
    assert collect_sorted_rows(
        insert_if_absent(offered, notes, ["key"], rejects).inserted
    ) == [(8, "b", "new"), (9, "b", "new")]


def test_replace_and_delete_rewrite_only_affected_files(spark, tmp_path, rejects):
    table = FolderTable(spark, str(tmp_path), NOTES).create()
    table.append(
        spark.range(40, numPartitions=4).selectExpr(
            "id", "string(id) AS key", "'old' AS text"
        )
    )
    original_files = table.file_sizes().items()
    replace_by_key(
        spark.sql("SELECT '15' AS key, 'new' AS text"), table, ["key"], rejects
    )
    assert len(original_files & table.file_sizes().items()) == 3
    delete_rows(table, F.col("id") < 5)
    assert (
        len(original_files & table.file_sizes().items())
        == len(table.obsolete_paths())
        == 2
    )
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(5, 41) if row_id != 15
    ]
    assert (table.row_count(), table.greatest_id()) == (35, 40)


def test_replace_by_key_rejects_non_folder_table_before_writing(
    spark, rejects, offered
):
    with pytest.raises(ValueError, match="folder"):
        replace_by_key(
            offered,
            open_table(spark, "catalog:uncorrectable", NOTES).create(),
            ["key"],
            rejects,
        )
    assert rejects.current_folders() == []


def test_merge_keeps_ids_ignores_nulls_and_writes_only_on_change(spark, tmp_path):
    table = FolderTable(
        spark, str(tmp_path), replace(NOTES, natural_key="key")
    ).create()
    table.append(
        spark.createDataFrame(
            [(1, "a", "old"), (2, "b", "old"), (4, "c", "old")], NOTES.ddl
        )
    )
    incoming = spark.createDataFrame(
        [("a", "new"), ("b", None), ("d", None)], "key string, text string"
    )
    assert collect_sorted_rows(merge_by_natural_key(incoming, table)) == [
        (1, "a", "new", "updated"),
        (2, "b", "old", "unchanged"),
        (4, "c", "old", "unchanged"),
        (5, "d", None, "inserted"),
    ]
    folders_before_rerun = table.current_folders()
    assert {row.action for row in merge_by_natural_key(incoming, table).collect()} == {
        "unchanged"
    }
    assert table.current_folders() == folders_before_rerun


@pytest.mark.parametrize("max_pending", [0, 2])
def test_incremental_aggregate_applies_each_batch_once_across_compactions(
    spark, tmp_path, max_pending
):
    spec = TableSpec.of("sums", key="string", total="bigint")
    sums = IncrementalAggregateTable.of_sums(
        FolderTable(spark, str(tmp_path), spec), ["key"], max_pending
    )
    for batch in (1, 2, 2, 3, 4, 5, 1):
        sums.fold_in(
            spark.createDataFrame([("a", batch), (None, None)], spec.ddl),
            f"batch-{batch}",
        )
        assert len(sums.table.current_folders()) <= max_pending + 1
    assert collect_sorted_rows(sums.read()) == [("a", 15), (None, None)]
