"""Tests for the shared contract and backend-specific behavior of folder, catalog and JDBC tables."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starload.schema import DATE_DIM, PROMOTION_DIM, SALES_FACT, ColumnSpec, TableSpec
from starload.sources import jdbc
from starload.sources.folder import FolderTable
from starload.sources.jdbc import JdbcConnection, JdbcTable, read_jdbc, write_jdbc
from starload.sources.locations import open_table, read_table, write_snapshot
from starload.sources.table import PruningFilter
from tests.comparing import sort_rows, collect_sorted_rows

NOTES = TableSpec("notes", (ColumnSpec("id", "bigint"), ColumnSpec("text")), "id")
ROWS = [(1, " Zoë 🛒 "), (2, ""), (3, None), (90, "x" * 40_000)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, NOTES.ddl)


@pytest.fixture
def database(spark):
    return JdbcConnection.from_settings(spark)


@pytest.fixture(params=["folder", "catalog", "database"])
def table(spark, tmp_path, database, request):
    locations = {
        "folder": str(tmp_path),
        "catalog": f"catalog:test_{uuid.uuid4().hex}",
        "database": database.url,
    }
    return open_table(spark, locations[request.param], NOTES).create()


def test_rows_round_trip_and_create_is_idempotent(table, rows):
    table.append(rows.select("text", "id"))
    assert collect_sorted_rows(table.create().read()) == ROWS
    assert table.greatest_id() == 90


def test_greatest_id_is_max_across_all_appends(table, rows):
    for condition, expected_max_id in [
        ("id = 2", 2),
        ("id = 90", 90),
        ("id = 3", 90),
        ("false", 90),
    ]:
        table.append(rows.where(condition))
        assert table.greatest_id() == expected_max_id


def test_truncate_preserves_schema(table, rows):
    table.append(rows)
    table.truncate()
    table.truncate()
    assert (table.read().dtypes, table.read().count(), table.greatest_id()) == (
        rows.dtypes,
        0,
        0,
    )
    table.append(rows)
    assert collect_sorted_rows(table.read()) == ROWS


@pytest.mark.parametrize("stored", [[], ROWS], ids=["empty", "filled"])
def test_failed_append_raises_and_commits_no_rows(spark, table, stored):
    table.append(spark.createDataFrame(stored, NOTES.ddl))
    failing_column = F.when(
        F.col("id") == 199, F.raise_error("disk on fire")
    ).otherwise("fine")
    with pytest.raises(Exception, match="disk on fire"):
        table.append(
            spark.range(100, 200, numPartitions=4).withColumn("text", failing_column)
        )
    assert collect_sorted_rows(table.read()) == stored


def test_folder_without_success_marker_is_ignored(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path), NOTES).create()
    table.append(rows)
    uncommitted_path = f"{table.path}/00000002-full-monday"
    rows.limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(uncommitted_path)
    assert collect_sorted_rows(table.read()) == ROWS

    table.append(rows, "monday")
    table.append(rows, "monday")
    assert collect_sorted_rows(table.read()) == sort_rows(ROWS * 2)
    assert table.obsolete_paths() == [uncommitted_path]


def test_folder_table_can_be_overwritten_by_query_on_itself(spark, tmp_path, rows):
    table = FolderTable(spark, str(tmp_path), NOTES).create()
    table.append(rows)
    original_df = table.read()
    table.replace(original_df.where("id < 3"))
    assert (
        collect_sorted_rows(original_df),
        collect_sorted_rows(read_table(spark, str(tmp_path), NOTES)),
    ) == (ROWS, ROWS[:2])
    assert all(Path(folder).exists() for folder in table.obsolete_paths())


def test_snapshot_is_initial_table_version_and_never_expires(spark, tmp_path, rows):
    write_snapshot(rows.where("id > 1"), str(tmp_path), NOTES.name)
    table = FolderTable(spark, str(tmp_path), NOTES).create()
    assert (table.row_count(), table.greatest_id()) == (3, 90)
    table.append(rows.where("id = 1"))
    assert collect_sorted_rows(read_table(spark, str(tmp_path), NOTES)) == ROWS
    table.truncate()
    assert (table.is_empty(), table.obsolete_paths()) == (
        True,
        [f"{table.path}/00000001-more"],
    )


def test_row_count_and_greatest_id_scan_only_when_metadata_is_missing(
    spark, tmp_path, rows, events
):
    table = FolderTable(spark, str(tmp_path), NOTES).create()
    table.append(rows)
    table.append(rows.limit(1))
    initial_job_count = events.job_count()
    assert (table.row_count(), table.greatest_id(), events.job_count()) == (
        5,
        90,
        initial_job_count,
    )
    rows.selectExpr("id + 100 AS id", "text").write.parquet(
        f"{table.path}/00000003-more"
    )
    assert (table.row_count(), table.greatest_id()) == (9, 190)


def test_pruned_read_skips_non_matching_files(spark, tmp_path):
    table = FolderTable(
        spark, str(tmp_path / "odd 100% name"), replace(NOTES, cluster_by="id")
    ).create()
    table.append(
        spark.range(2000, numPartitions=20).withColumn("text", F.lit("history"))
    )
    table.append(
        spark.range(5000, 5010, numPartitions=1).withColumn("text", F.lit("recent"))
    )
    pruned = table.read_touched(PruningFilter("id", [150, 5003]))
    assert (len(pruned.inputFiles()), collect_sorted_rows(pruned)) == (
        2,
        [(150, "history"), (5003, "recent")],
    )


def test_append_rejects_path_traversal_in_label(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="label"):
        FolderTable(spark, str(tmp_path), NOTES).create().append(rows, "../elsewhere")


def test_reading_missing_table_or_overwriting_snapshot_raises(spark, tmp_path, rows):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), NOTES)
    write_snapshot(rows, str(tmp_path), NOTES.name)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_snapshot(rows.limit(0), str(tmp_path), NOTES.name)
    assert collect_sorted_rows(read_table(spark, str(tmp_path), NOTES)) == ROWS


def test_identity_column_continues_after_explicit_ids(spark, database, rows):
    table = JdbcTable(spark, database, NOTES)
    table.append(rows)
    table.append(rows.select("text").limit(2))
    assert collect_sorted_rows(table.read().where("id > 90"), "id") == [(91,), (92,)]


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_jdbc_read_returns_each_row_once_for_any_partition_count(
    spark, database, slices
):
    values = [(None,), (-5,), (7,), (7,), (10**12,)]
    write_jdbc(spark.createDataFrame(values, "number bigint"), database, "numbers")
    scanned = read_jdbc(
        spark,
        JdbcConnection(database.url, {"numPartitions": str(slices)}),
        "numbers",
        "number",
    )
    assert (collect_sorted_rows(scanned), scanned.rdd.getNumPartitions()) == (
        sort_rows(values),
        slices,
    )


def test_jdbc_task_retry_does_not_duplicate_rows(spark, database, rows, monkeypatch):
    original_insert = jdbc._insert_in_parallel
    written_tables = set()

    def insert_with_task_retry(rows, connection, table):
        original_insert(
            rows if table in written_tables else rows.union(rows.limit(1)),
            connection,
            table,
        )
        written_tables.add(table)

    monkeypatch.setattr(jdbc, "_insert_in_parallel", insert_with_task_retry)
    write_jdbc(rows, database, "notes")
    write_jdbc(rows, database, "notes")
    assert collect_sorted_rows(read_jdbc(spark, database, "notes")) == sort_rows(
        ROWS * 2
    )
    assert [table for table in written_tables if database.has_table(spark, table)] == [
        "notes"
    ]


def test_database_enforces_key_constraints_and_defaults_for_external_writers(
    spark, database
):
    date_table, _ = (
        JdbcTable(spark, database, spec).create() for spec in (DATE_DIM, SALES_FACT)
    )
    insert_date_sql = """INSERT INTO date_dim ("full_date") VALUES ('2026-03-02')"""
    database.execute(spark, insert_date_sql)
    assert collect_sorted_rows(date_table.read(), "time_id", "is_holiday") == [
        (1, False)
    ]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(spark, insert_date_sql)
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.execute(spark, 'INSERT INTO sales_fact ("time_id") VALUES (2)')


def test_postgres_ddl_has_varchar_limits_and_unique_natural_key(spark):
    # The URL is a placeholder; no connection is opened.
    statement = JdbcTable(
        spark, JdbcConnection("jdbc:postgresql://db.example/shop"), PROMOTION_DIM
    ).create_statement()
    assert '"promotion_name" VARCHAR(100) NOT NULL UNIQUE' in statement
    assert '"is_active_promotion" BOOLEAN DEFAULT TRUE' in statement


def test_database_errors_propagate(spark, database):
    with pytest.raises(Py4JJavaError, match="does not exist"):
        JdbcTable(spark, database, NOTES).truncate()


def test_connection_reads_session_config_and_hides_password_in_repr(spark):
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/shop",
        "user": "loader",
        "password": "not-a-real-password",
    }
    for name, value in settings.items():
        spark.conf.set(jdbc.SETTINGS_PREFIX + name, value)
    try:
        connection = JdbcConnection.from_settings(spark)
    finally:
        for name in settings:
            spark.conf.unset(jdbc.SETTINGS_PREFIX + name)
    assert settings.items() <= connection.options.items()
    assert settings["password"] not in repr(connection)
