from contextlib import suppress
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starload.plans.warehouse import Warehouse
from starload.schema import PRODUCT_DIM, SALES_FACT, STAGED_SALES
from starload.session import setting
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from starload.streaming import duckdb_sql as sql
from starload.streaming import ingest, prices, shoppers, totals
from starload.streaming.runner import (
    deduplicate_stream,
    run_available_now,
    split_into_batches,
)
from tests.comparing import assert_matches_sql, job_cases, collect_sorted_rows, run_sql
from tests.events import EventLog
from tests.tables import make_sale, write_tables

CASES = job_cases(
    (ingest.stream_csv_to_staging, sql.STAGED_FILE_RECORDS),
    (ingest.stream_warehouse_load, sql.FACTS_LOADED_BY_DAY),
    (ingest.stream_drop_resent_sales, sql.DISTINCT_SALES),
    (totals.stream_category_revenue, sql.CATEGORY_REVENUE),
    (totals.stream_weekly_store_sales, sql.WEEKLY_STORE_SALES),
    (shoppers.stream_current_customers, sql.CURRENT_CUSTOMERS),
    (shoppers.stream_shopping_spells, sql.SHOPPING_SESSIONS),
    (prices.stream_price_changes, sql.PRICE_CHANGES),
)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_result_matches_sql(spark, typical, job, query):
    assert_matches_sql(job(spark, typical), typical, query)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_handles_empty_input(spark, empty, job, query):
    assert_matches_sql(job(spark, empty), empty, query)


@pytest.fixture
def stream_with_crashes(spark, awkward, tmp_path, monkeypatch):
    """Stream the edge-case sales in three micro-batches, failing the second once per table between write and commit."""
    original_write = FolderTable._write
    crashed_paths = set()

    def write_and_crash(table, df, kind, label):
        original_write(table, df, kind, label)
        if label == "batch-1" and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise OSError("power cut")

    def run_stream(make_writer, order_by: str = "hash(row_number() OVER ())") -> str:
        monkeypatch.setattr(FolderTable, "_write", write_and_crash)
        landing_dir = tmp_path / "landing"
        output_dir = str(tmp_path / "results")
        landing_dir.mkdir()
        sales = run_sql(awkward, f"SELECT * FROM staged_sales ORDER BY {order_by}")
        stream_df = spark.readStream.schema(STAGED_SALES.ddl).parquet(str(landing_dir))
        for start, end in pairwise([0, 150, 250, sales.num_rows]):
            pq.write_table(sales[start:end], landing_dir / f"{start}.parquet")
            previous_crash_count = None
            while previous_crash_count != len(crashed_paths):
                previous_crash_count = len(crashed_paths)
                with suppress(StreamingQueryException):
                    run_available_now(
                        make_writer(stream_df, folder=output_dir),
                        f"{output_dir}/checkpoint",
                    )
        assert crashed_paths
        return output_dir

    return run_stream


def test_category_revenue_handles_crashes_and_out_of_order_data(
    spark, awkward, stream_with_crashes
):
    products_df = read_table(spark, awkward, PRODUCT_DIM)
    output_dir = stream_with_crashes(
        partial(totals.category_revenue_writer, products=products_df)
    )
    assert_matches_sql(
        totals.category_revenue_table(spark, output_dir).read(),
        awkward,
        sql.CATEGORY_REVENUE,
    )


def test_weekly_sales_and_quarantine_handle_crashes_and_out_of_order_data(
    spark, awkward, stream_with_crashes
):
    output_dir = stream_with_crashes(totals.weekly_store_sales_writer)
    assert_matches_sql(
        totals.weekly_store_sales_table(spark, output_dir).read(),
        awkward,
        sql.WEEKLY_STORE_SALES,
    )
    quarantine_sql = """SELECT DISTINCT * FROM staged_sales WHERE purchase_date IS NULL OR purchase_date > load_date
        OR load_date - date_trunc('week', purchase_date)::DATE >= 14"""
    assert_matches_sql(
        read_table(spark, output_dir, totals.QUARANTINED_SALES).drop("timing"),
        awkward,
        quarantine_sql,
    )


def test_current_customers_handle_crashes_and_out_of_order_data(
    spark, awkward, stream_with_crashes
):
    output_dir = stream_with_crashes(shoppers.current_customers_writer)
    assert_matches_sql(
        shoppers.current_customers_table(spark, output_dir).read(),
        awkward,
        sql.CURRENT_CUSTOMERS,
    )


def test_shopping_sessions_handle_crashes_and_out_of_order_data(
    spark, awkward, stream_with_crashes
):
    output_dir = stream_with_crashes(shoppers.shopping_spells_writer)
    assert_matches_sql(
        shoppers.shopping_sessions_table(spark, output_dir).read(),
        awkward,
        sql.SHOPPING_SESSIONS,
    )


def test_price_changes_handle_crashes_and_duplicates_across_batches(
    spark, awkward, as_if_large, stream_with_crashes
):
    output_dir = stream_with_crashes(prices.price_changes_writer, order_by="line_id")
    assert_matches_sql(
        read_table(spark, output_dir, prices.PRICE_CHANGES), awkward, sql.PRICE_CHANGES
    )


def test_warehouse_stream_recovers_from_crash_between_dimension_and_fact_writes(
    spark, awkward, tmp_path, monkeypatch
):
    original_append = FolderTable.append

    def fail_on_incremental_fact_append(table, df, label=None):
        if table.spec.name == SALES_FACT.name and table.current_folders():
            raise OSError("power cut")
        original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(FolderTable, "append", fail_on_incremental_fact_append)
        ingest.stream_warehouse_load(spark, awkward, str(tmp_path))
    assert_matches_sql(
        ingest.stream_warehouse_load(spark, awkward, str(tmp_path)),
        awkward,
        sql.FACTS_LOADED_BY_DAY,
    )


@pytest.mark.parametrize(("job", "query"), [CASES[0], CASES[2]])
def test_append_stream_rerun_is_idempotent(spark, awkward, tmp_path, job, query):
    job(spark, awkward, str(tmp_path))
    assert_matches_sql(job(spark, awkward, str(tmp_path)), awkward, query)


def test_landing_files_are_staged_exactly_once_with_source_file_names(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_name in ("monday 1+1.csv", "tuesday.csv"):
        (landing_dir / file_name).write_text("header\nAna\nAna\n")
        staged_df = ingest.stage_arrived_files(
            spark, str(landing_dir), str(tmp_path / "staged")
        )
    assert (
        collect_sorted_rows(staged_df, "file_name")
        == [("monday 1+1.csv",)] * 2 + [("tuesday.csv",)] * 2
    )


def test_warehouse_writer_rejects_undated_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="dated"):
        ingest.warehouse_writer(
            spark.readStream.format("rate").load(), Warehouse(spark, str(tmp_path))
        )


def test_backlog_is_processed_in_bounded_batches(spark, awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(3):
        (tmp_path / "landing" / f"{i}.csv").write_text("header\n" + "Ana\n" * 2000)
    with setting(spark, "spark.starload.stream.batchBytes", "10000"):
        assert (
            ingest.stage_arrived_files(
                spark, str(tmp_path / "landing"), str(tmp_path)
            ).count()
            == 6000
        )
        staged_df = read_table(spark, awkward, STAGED_SALES)
        batches = [
            collect_sorted_rows(df, "line_id")
            for df in split_into_batches(staged_df, staged_df.line_id)
        ]
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 3
    assert len(batches) > 2 and sum(batches, []) == collect_sorted_rows(
        staged_df, "line_id"
    )


def test_hot_key_is_deduplicated_before_shuffle_and_uses_one_state_row(spark, tmp_path):
    skewed_df = spark.range(40_000, numPartitions=4).selectExpr(
        "if(id % 400 = 0, id, -1) AS key"
    )
    skewed_df.write.parquet(str(tmp_path / "landing"))
    events = EventLog(spark)
    stream_df = spark.readStream.schema(skewed_df.schema).parquet(
        str(tmp_path / "landing")
    )
    writer = ingest.parquet_writer(
        deduplicate_stream(stream_df, stream_df.key), str(tmp_path / "distinct")
    )
    query = (
        writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert [
        state["numRowsUpdated"] for state in query.lastProgress["stateOperators"]
    ] == [101]
    assert events.most_rows_moved() < 200


def test_warehouse_stream_loads_landed_data_without_extra_copy(spark, tmp_path, events):
    row_count = 1000
    input_dir = write_tables(
        tmp_path / "feed",
        staged_sales=[make_sale(line_id) for line_id in range(row_count)],
    )
    assert (
        ingest.stream_warehouse_load(
            spark, input_dir, str(tmp_path / "a warehouse")
        ).count()
        == row_count
    )
    # Each row is written three times: on landing, during validation and to the warehouse.
    assert events.rows_written() < 3.5 * row_count
