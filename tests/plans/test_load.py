"""Tests for load idempotency, restart recovery and batch ordering."""

import json
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starload.maintenance.compaction import compact_tables
from starload.plans import duckdb_sql as sql
from starload.plans.facts import with_natural_keys
from starload.plans.load import load_batch, load_dimension, load_staged
from starload.plans.previews import conform_pending_facts
from starload.plans.restart_drill import resume_stopped_load
from starload.plans.steps import run_step
from starload.plans.warehouse import Warehouse
from starload.reports.sales import net_sales_by_quarter_category
from starload.schema import (
    CUSTOMER_DIM,
    PRODUCT_DIM,
    SALES_FACT,
    STAGED_SALES,
    STAR_TABLES,
    STORE_DIM,
)
from starload.session import setting
from starload.sources.folder import FolderTable
from starload.sources.jdbc import JdbcConnection
from starload.sources.locations import read_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.tables import csv_line, make_sale, write_tables

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (2, 3, 4))


def write_sales_feed(folder, *sales) -> str:
    folder.mkdir()
    (folder / "sales.csv").write_text(
        "\n".join(["header", *map(csv_line, sales)]), encoding="utf-8"
    )
    return str(folder)


def collect_warehouse_rows(warehouse: Warehouse) -> list:
    return [
        collect_sorted_rows(table.read())
        for spec in STAR_TABLES
        for table in (warehouse.table(spec), warehouse.rejects(spec))
    ]


@pytest.mark.parametrize("storage", ["folder", "catalog", "database"])
def test_two_daily_loads_on_each_storage_backend(spark, tmp_path, storage):
    location = {
        "folder": str(tmp_path / "warehouse"),
        "catalog": "catalog:two_daily_loads",
        "database": JdbcConnection.from_settings(spark).url,
    }[storage]
    first_batch = [
        make_sale(),
        make_sale(),
        make_sale(email="long@shop.example", zip_code="9" * 21, promotion_name=None),
    ]
    load_batch(spark, write_sales_feed(tmp_path / "first", *first_batch), location)
    repriced = make_sale(email="ben@shop.example", price="$99", quantity_sold="2 units")
    stats_by_table = {
        stats.table_name: stats
        for stats in load_batch(
            spark,
            write_sales_feed(tmp_path / "second", *first_batch, repriced),
            location,
        )
    }

    assert (
        stats_by_table["staging"].rows_after
        == Warehouse(spark, location).staging().read().count()
        == 4
    )
    customer_stats = stats_by_table["customer_dim"]
    fact_stats = stats_by_table["sales_fact"]
    assert (
        customer_stats.rows_known,
        customer_stats.rows_rejected,
        customer_stats.rows_inserted,
    ) == (1, 1, 1)
    assert (
        fact_stats.rows_before,
        fact_stats.rows_known,
        fact_stats.rows_inserted,
        fact_stats.rows_after,
    ) == (3, 3, 1, 4)
    replay_stats = load_batch(spark, str(tmp_path / "first"), location)
    assert [stats.rows_inserted for stats in replay_stats[1:]] == [0] * 7
    rejects = Warehouse(spark, location).rejects(CUSTOMER_DIM).read()
    assert (
        collect_sorted_rows(rejects, "reason") == [("zip_code:too_long",)] * 2
        and len(set(collect_sorted_rows(rejects, "batch_id"))) == 2
    )
    report = net_sales_by_quarter_category(spark, location)
    assert collect_sorted_rows(report, "units", "total_sales", "facts_without_net") == [
        (5, Decimal("50.25"), 1)
    ]


def test_load_appends_to_warehouse_of_parquet_snapshots(spark, tiny, tmp_path):
    for spec in STAR_TABLES:
        shutil.copy(f"{tiny}/{spec.name}.parquet", tmp_path)
    existing_rows = collect_sorted_rows(read_table(spark, tiny, SALES_FACT))
    source = write_sales_feed(tmp_path / "files", make_sale())
    for expected_inserts in (1, 0):
        fact_stats = load_batch(spark, source, str(tmp_path))[-1]
        assert (fact_stats.rows_inserted, fact_stats.rows_after) == (
            expected_inserts,
            len(existing_rows) + 1,
        )
    *retained_rows, new_row = collect_sorted_rows(
        read_table(spark, str(tmp_path), SALES_FACT)
    )
    assert retained_rows == existing_rows and new_row[0] == existing_rows[-1][0] + 1


def test_step_requires_staging_table_and_is_idempotent(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="staging"):
        run_step(spark, "store_dim", str(tmp_path))
    run_step(
        spark, "stage", str(tmp_path), write_sales_feed(tmp_path / "files", make_sale())
    )
    assert [run_step(spark, "store_dim", str(tmp_path)) for _ in range(2)] == [1, 0]


def test_late_arriving_batch_reuses_existing_dimension_rows(spark, tmp_path):
    sales = [
        make_sale(1, load_date=WEDNESDAY),
        make_sale(2, load_date=MONDAY, purchase_date=date(2026, 3, 1)),
    ]
    staged = read_table(
        spark, write_tables(tmp_path / "feed", staged_sales=sales), STAGED_SALES
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), dated=True).create()
    for backlog in (staged.where("line_id = 1"), staged, staged):
        load_staged(backlog, warehouse)
    facts = collect_sorted_rows(
        warehouse.table(SALES_FACT).read(),
        "load_date",
        "customer_id",
        "store_id",
        "total_sales",
    )
    assert facts == [(day, 1, 1, Decimal("10.05")) for day in (MONDAY, WEDNESDAY)]


def test_missing_source_fails_without_creating_warehouse(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_batch(spark, str(tmp_path / "mistyped"), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_loads_continue_after_compaction_and_old_staging_batches_can_expire(
    spark, tmp_path
):
    location = str(tmp_path / "warehouse")
    for store_name in ("Depot", "Kiosk", "Corner"):
        load_batch(
            spark,
            write_sales_feed(
                tmp_path / store_name, make_sale(), make_sale(store_name=store_name)
            ),
            location,
        )
        obsolete_paths = compact_tables(spark, location)
    assert collect_sorted_rows(read_table(spark, location, SALES_FACT), "sales_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert f"{location}/staging/00000001-more" in obsolete_paths


def test_backfill_matches_incremental_daily_loads(spark, tmp_path):
    expensive_product = {"product_name": "Yacht", "price": "$99999999"}
    sales = [
        make_sale(1, load_date=MONDAY, zip_code="9" * 21),
        make_sale(
            2, load_date=MONDAY, email=None, quantity_sold="2", **expensive_product
        ),
        make_sale(3, load_date=TUESDAY, city="Later", price="$1"),
        make_sale(4, load_date=TUESDAY, city="Later", price="$1"),
        make_sale(5, load_date=TUESDAY, email=None, **expensive_product),
        make_sale(6, load_date=WEDNESDAY, city="Earlier"),
        make_sale(7, load_date=WEDNESDAY, email=None),
        make_sale(
            8, load_date=WEDNESDAY, email=None, quantity_sold="3", **expensive_product
        ),
    ]
    staged = read_table(
        spark, write_tables(tmp_path / "feed", staged_sales=sales), STAGED_SALES
    )
    backfill_warehouse = Warehouse(
        spark, str(tmp_path / "at_once"), dated=True
    ).create()
    load_staged(staged, backfill_warehouse)
    daily_warehouse = Warehouse(spark, str(tmp_path / "by_day")).create()
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        load_staged(staged.where(F.col("load_date") == day), daily_warehouse)

    for spec in STAR_TABLES:
        assert collect_sorted_rows(
            backfill_warehouse.table(spec).read(), *spec.names
        ) == collect_sorted_rows(daily_warehouse.table(spec).read())
    facts = with_natural_keys(
        backfill_warehouse.table(SALES_FACT).read(), backfill_warehouse.dimensions()
    )
    assert collect_sorted_rows(facts, "load_date", "email", "product_name") == [
        (MONDAY, None, "Kettle"),
        (TUESDAY, "ana@shop.example", "Kettle"),
        (TUESDAY, "ana@shop.example", "Kettle"),
        (TUESDAY, None, "Yacht"),
    ]
    assert collect_sorted_rows(
        backfill_warehouse.rejects(SALES_FACT).read(), "load_date"
    ) == [(MONDAY,)]

    rows_before_rerun = collect_warehouse_rows(backfill_warehouse)
    load_staged(staged, backfill_warehouse)
    assert collect_warehouse_rows(backfill_warehouse) == rows_before_rerun


def test_resumed_load_matches_uninterrupted_load(spark, awkward, tmp_path, caplog):
    observations = resume_stopped_load(spark, awkward, str(tmp_path))
    assert_matches_sql(observations, awkward, sql.RESTART_OBSERVATIONS)
    failures = [
        message.partition(":")[0] for message in caplog.messages if "failed" in message
    ]
    assert failures == ["Attempt 1 failed", "Attempt 2 failed"]

    baseline_warehouse = Warehouse.copy_of(spark, awkward)
    load_staged(
        read_table(spark, awkward, STAGED_SALES).repartition(5), baseline_warehouse
    )
    assert collect_warehouse_rows(
        Warehouse(spark, str(tmp_path))
    ) == collect_warehouse_rows(baseline_warehouse)


def test_dimension_write_error_aborts_before_fact_load(spark, tmp_path, monkeypatch):
    original_append = FolderTable.append

    def fail_store_dim_append(table, rows, label=None):
        if table.spec == STORE_DIM:
            raise OSError("no space left")
        original_append(table, rows, label)

    monkeypatch.setattr(FolderTable, "append", fail_store_dim_append)
    with pytest.raises(OSError, match="no space left"):
        load_batch(
            spark, write_sales_feed(tmp_path / "files", make_sale()), str(tmp_path)
        )
    assert Warehouse(spark, str(tmp_path)).sizes()["sales_fact"] == 0


def test_overflowing_rows_are_rejected_with_their_original_values(spark, tmp_path):
    pending = [
        {"store_id": 1, "net_sales": Decimal("123456789.12345678")},
        {"store_id": 2},
    ]
    conform_pending_facts(
        spark, write_tables(tmp_path / "feed", pending_facts=pending), str(tmp_path)
    )
    [reject] = Warehouse(spark, str(tmp_path)).rejects(SALES_FACT).read().collect()
    assert (reject.reason, json.loads(reject.record, parse_float=Decimal)) == (
        "net_sales:overflow",
        pending[0],
    )


def test_dated_load_counts_keys_inserted_by_earlier_batches_as_known(spark, tmp_path):
    quantities = ["999999999", "1", "999999999", "2"]
    sales = [
        make_sale(day, load_date=date(2026, 3, day), quantity_sold=quantity)
        for day, quantity in enumerate(quantities, 3)
    ]
    staged = read_table(
        spark, write_tables(tmp_path / "feed", staged_sales=sales), STAGED_SALES
    )
    result = load_staged(
        staged, Warehouse(spark, str(tmp_path / "warehouse"), dated=True).create()
    )[SALES_FACT]
    assert (result.rows_inserted, result.rows_rejected, result.known.count()) == (
        1,
        1,
        2,
    )


def test_large_dimension_is_not_broadcast_to_find_new_keys_in_small_batch(
    spark, tmp_path, events
):
    existing_products = [
        {"product_id": product_id, "product_name": f"Kettle {product_id}"}
        for product_id in range(5000)
    ]
    sales = [
        make_sale(1, product_name="Kettle 7"),
        make_sale(2, product_name="Mug"),
        make_sale(3, product_name=None),
    ]
    location = write_tables(tmp_path, staged_sales=sales, product_dim=existing_products)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "64k"):
        result = load_dimension(
            read_table(spark, location, STAGED_SALES),
            Warehouse(spark, location),
            PRODUCT_DIM,
        )
    assert (
        collect_sorted_rows(result.inserted, "product_id", "product_name"),
        result.rows_rejected,
    ) == ([(5000, "Mug")], 1)
    assert events.rows_broadcast() < 10
