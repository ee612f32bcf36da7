import math
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from starload.functions.erasure import ERASURE_SECRET_CONF
from starload.maintenance import (
    compaction,
    corrections,
    derived_tables,
    history,
    repairs,
    retention,
)
from starload.maintenance import duckdb_sql as sql
from starload.plans.load import load_staged
from starload.plans.warehouse import Warehouse
from starload.quality.constraints import warehouse_integrity_audit
from starload.schema import (
    CUSTOMER_DIM,
    FACT_KEY,
    PRODUCT_DIM,
    SALE_KEY,
    SALES_FACT,
    STAGED_SALES,
    STAR_TABLES,
    STORE_DIM,
)
from starload.session import setting
from starload.sources.folder import FolderTable
from starload.sources.locations import read_table
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    job_cases,
    get_executed_plan,
    collect_sorted_rows,
    sql_rows,
)
from tests.events import EventLog
from tests.tables import make_sale, write_tables

CASES = job_cases(
    (corrections.upsert_product_dim, sql.UPSERTED_PRODUCTS),
    (corrections.fill_missing_attributes, sql.FILLED_ATTRIBUTES),
    (corrections.upsert_facts_by_key, sql.UPSERTED_FACTS),
    (corrections.merge_duplicate_customers, sql.MERGED_CUSTOMERS),
    (history.customer_address_history, sql.ADDRESS_HISTORY),
    (history.sales_by_region_at_sale, sql.SALES_BY_REGION_AT_SALE),
    (history.product_price_history, sql.PRICE_HISTORY),
    (history.reprice_facts_as_of, sql.REPRICED_FACTS),
    (history.restate_line_discounts, sql.LINE_DISCOUNTS),
    (derived_tables.export_wide_sales, sql.WIDE_SALES),
    (derived_tables.partition_sales_fact, sql.FACTS_BY_MONTH),
    (derived_tables.refresh_monthly_summary, sql.MONTHLY_STORE_SUMMARY),
    (retention.anonymize_lapsed_customers, sql.ANONYMIZED_CUSTOMERS),
    (repairs.relink_late_dimensions, sql.RELINKED_FACTS),
    (repairs.withdraw_deliveries, sql.FACTS_CHANGED_BY_WITHDRAWAL),
)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_result_matches_sql(spark, location, job, query):
    assert_matches_sql(job(spark, location), location, query)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_handles_empty_tables(spark, empty, job, query):
    assert_matches_sql(job(spark, empty), empty, query)


def test_fill_missing_attributes_only_fills_nulls_and_is_idempotent(spark, tmp_path):
    stores = [{"store_id": 4, "store_name": "Web Shop", "store_type": "Online"}]
    managers = ["Kim", "Lee", "m" * 51, None]
    sales = [
        make_sale(line_id, store_type="Outlet", manager_name=name)
        for line_id, name in enumerate(managers)
    ]
    feed_path = write_tables(tmp_path / "feed", store_dim=stores, staged_sales=sales)
    output_path = str(tmp_path / "copy")
    assert collect_sorted_rows(
        corrections.fill_missing_attributes(spark, feed_path, output_path),
        "filled_value",
    ) == [("Lee",)]
    assert collect_sorted_rows(read_table(spark, output_path, STORE_DIM)) == [
        (4, "Web Shop", None, "Online", None, "Lee")
    ]
    assert corrections.fill_missing_attributes(spark, feed_path, output_path).isEmpty()


def test_customer_merge_preserves_facts_and_leaves_no_orphans(spark, awkward, tmp_path):
    corrections.merge_duplicate_customers(spark, awkward, str(tmp_path))
    facts_query = "SELECT * EXCLUDE (customer_id), customer_id IS NULL FROM sales_fact ORDER BY sales_id"
    assert sql_rows(str(tmp_path), facts_query) == sql_rows(awkward, facts_query)
    orphan_count_query = "SELECT count(customer_id) FROM sales_fact ANTI JOIN customer_dim USING (customer_id)"
    assert sql_rows(str(tmp_path), orphan_count_query) == [(0,)]


def test_month_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    may = date(2026, 5, 1)
    june = date(2026, 6, 1)
    schema = "sales_id bigint, sale_month date"

    def list_other_partition_files() -> set[Path]:
        return {
            path for path in tmp_path.rglob("*.parquet") if str(june) not in str(path)
        }

    derived_tables.overwrite_month_partitions(
        spark.createDataFrame([(1, may), (2, june), (3, None)], schema), str(tmp_path)
    )
    files_before = list_other_partition_files()
    derived_tables.overwrite_month_partitions(
        spark.createDataFrame([(4, june)], schema), str(tmp_path)
    )
    assert list_other_partition_files() == files_before
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (1, may),
        (3, None),
        (4, june),
    ]


def test_summary_refresh_is_idempotent_per_batch_id(spark, awkward, tmp_path):
    for _ in range(2):
        summary_df = derived_tables.refresh_monthly_summary(
            spark, awkward, str(tmp_path), "monday"
        )
    assert_matches_sql(summary_df, awkward, sql.MONTHLY_STORE_SUMMARY)
    updated_df = derived_tables.refresh_monthly_summary(
        spark, awkward, str(tmp_path), "tuesday"
    )
    assert collect_sorted_rows(updated_df, "new_facts") == [
        (2 * count,) for (count,) in collect_sorted_rows(summary_df, "new_facts")
    ]


def test_ten_percent_sample_is_deterministic_and_preserves_referential_integrity(
    spark, typical, tmp_path
):
    sampled_customers = collect_sorted_rows(
        derived_tables.sample_warehouse_by_customer(spark, typical, str(tmp_path))
    )
    all_customers = sql_rows(
        typical,
        """SELECT customer_id, email, count(sales_id), coalesce(sum(total_sales), 0)
           FROM customer_dim LEFT JOIN sales_fact USING (customer_id) GROUP BY ALL""",
    )
    assert abs(len(sampled_customers) - len(all_customers) / 10) <= 1.5 * math.sqrt(
        len(all_customers)
    )
    assert sampled_customers == sort_rows(set(sampled_customers) & set(all_customers))
    assert sampled_customers == collect_sorted_rows(
        derived_tables.sample_warehouse_by_customer(spark, typical)
    )

    audit_rows = warehouse_integrity_audit(spark, str(tmp_path)).collect()
    assert all(row.passed for row in audit_rows)
    assert all(
        row.unused_rows == 0 for row in audit_rows if row.table_name != "customer_dim"
    )


def test_compaction_preserves_rows_and_load_dates_without_deleting_files(
    spark, awkward, tmp_path
):
    warehouse = Warehouse.copy_of(spark, awkward, str(tmp_path), dated=True)
    load_staged(read_table(spark, awkward, STAGED_SALES), warehouse)
    tables = [warehouse.table(spec) for spec in STAR_TABLES]
    rows_before = [collect_sorted_rows(table.read()) for table in tables]
    fragmented_folders = [
        folder
        for table in tables
        if len(table.file_sizes()) > 1
        for folder in table.current_folders()
    ]

    obsolete_folders = compaction.compact_tables(spark, str(tmp_path))
    assert [collect_sorted_rows(table.read()) for table in tables] == rows_before
    assert [len(table.current_folders()) for table in tables] == [1] * len(STAR_TABLES)
    assert fragmented_folders and sorted(obsolete_folders) == sorted(fragmented_folders)
    assert all(Path(folder).exists() for folder in obsolete_folders)
    assert compaction.compact_tables(spark, str(tmp_path)) == obsolete_folders


def test_compaction_after_appends_preserves_checksums_and_removes_only_its_own_files(
    spark, awkward, tmp_path
):
    result_df = compaction.compact_warehouse(spark, awkward, str(tmp_path), appends=4)
    assert_matches_sql(
        result_df.drop("files_before", "files_after"), awkward, sql.TABLE_CHECKSUMS
    )
    assert all(
        row.files_before >= min(4, row.row_count) and row.files_after == 1
        for row in result_df.collect()
    )
    files = set(tmp_path.rglob("*.parquet"))
    compaction.compact_warehouse(spark, awkward, str(tmp_path), appends=4)
    assert set(tmp_path.rglob("*.parquet")) == files and len(files) == len(STAR_TABLES)


def test_compaction_splits_large_files_and_skips_files_near_target_size(
    spark, typical, tmp_path
):
    table = FolderTable(spark, str(tmp_path), SALES_FACT).create()
    facts_df = read_table(spark, typical, SALES_FACT)
    table.append(facts_df)
    compaction.compact_table(table, 60_000)
    compacted_sizes = table.file_sizes()
    assert len(compacted_sizes) > 1 and all(
        15_000 <= size <= 120_000 for size in compacted_sizes.values()
    )
    for _ in range(2):
        table.append(facts_df.limit(1))
    compaction.compact_table(table, 60_000)
    assert (
        len(table.file_sizes().keys() ^ compacted_sizes.keys()) == 1
        and table.read().count() == facts_df.count() + 2
    )


def test_fill_missing_attributes_uses_latest_non_null_flag(spark, tmp_path):
    promotions = [
        {
            "promotion_id": 1,
            "promotion_name": "Spring",
            "discount_percentage": Decimal(5),
        }
    ]
    feed_path = write_tables(
        tmp_path,
        promotion_dim=promotions,
        staged_sales=[make_sale(1), make_sale(2, is_active_promotion=None)],
    )
    assert collect_sorted_rows(
        corrections.fill_missing_attributes(spark, feed_path), "filled_value"
    ) == [("true",)]


def test_summary_refresh_merges_each_batch_once_without_batch_id(spark, tmp_path):
    feed_paths = [
        write_tables(tmp_path / str(units), pending_facts=[{"quantity_sold": units}])
        for units in (2, 5)
    ]
    for feed_path in (*feed_paths, feed_paths[0]):
        summary_df = derived_tables.refresh_monthly_summary(
            spark, feed_path, str(tmp_path / "summary")
        )
    assert collect_sorted_rows(summary_df, "new_facts", "units") == [(2, 7)]


def test_erasure_skips_customers_with_staged_purchases_and_persists_after_replay(
    spark, tmp_path
):
    old_sales = [
        make_sale(
            line_id, email=f"{line_id}@shop.example", purchase_date=date(2023, 5, 5)
        )
        for line_id in (1, 2)
    ]
    folder = write_tables(
        tmp_path, staged_sales=[*old_sales, make_sale(3, email="2@shop.example")]
    )
    warehouse = Warehouse(spark, folder)
    old_sales_df = read_table(spark, folder, STAGED_SALES).where("line_id < 3")
    load_staged(old_sales_df, warehouse)
    with setting(spark, ERASURE_SECRET_CONF, "made up for the test"):
        anonymized_df = retention.anonymize_lapsed_customers(spark, folder)
        assert collect_sorted_rows(anonymized_df, "customer_id", "is_erased") == [
            (1, True),
            (2, False),
        ]
        warehouse.table(CUSTOMER_DIM).replace(anonymized_df)
        assert [
            result.rows_inserted
            for result in load_staged(old_sales_df, warehouse).values()
        ] == [0] * 7


def test_relinking_late_arriving_dimensions_is_idempotent_and_skips_overflows(
    spark, tmp_path
):
    sales = [
        make_sale(1, quantity_sold="3"),
        make_sale(2, product_name="Yacht", price="$99999999", quantity_sold="2"),
    ]
    feed_path = write_tables(tmp_path / "feed", staged_sales=sales)
    output_path = str(tmp_path / "copy")
    for outcome in ("relinked", "unchanged"):
        relinked_df = repairs.relink_late_dimensions(spark, feed_path, output_path)
        assert collect_sorted_rows(
            relinked_df, "line_id", "product_name", "total_sales", "outcome"
        ) == [
            (1, "Kettle", Decimal("30.15"), outcome),
            (2, None, None, "overflow"),
        ]
    assert collect_sorted_rows(
        read_table(spark, output_path, SALES_FACT), "sales_id", "quantity_sold"
    ) == [(1, 2), (2, 3)]


def test_withdrawal_reloads_dimension_rows_from_next_batch_containing_them(
    spark, tmp_path
):
    first_date, bad_date, last_date = (date(2026, 3, day) for day in (3, 4, 5))
    sales = [
        make_sale(1, product_name="Mug"),
        make_sale(2, load_date=bad_date, price="N/A"),
        make_sale(3, load_date=last_date),
    ]
    staged_df = read_table(
        spark, write_tables(tmp_path / "feed", staged_sales=sales), STAGED_SALES
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), dated=True).create()
    load_staged(staged_df, warehouse)
    with pytest.raises(ValueError, match=str(last_date)):
        repairs.withdraw(warehouse, staged_df.where("line_id < 3"), [bad_date])
    assert [repairs.withdraw(warehouse, staged_df, [bad_date]) for _ in range(2)] == [
        [bad_date, last_date],
        [],
    ]
    price = Decimal("10.05")
    assert collect_sorted_rows(
        warehouse.table(PRODUCT_DIM).read(), "load_date", "price"
    ) == [(first_date, price), (last_date, price)]
    assert collect_sorted_rows(
        warehouse.table(SALES_FACT).read(), "load_date", "total_sales"
    ) == [(first_date, price), (last_date, price)]


def test_relinking_joins_outcomes_before_looking_up_natural_keys(spark, tmp_path):
    null_keys = dict.fromkeys(SALE_KEY)
    sales = [
        make_sale(1),
        make_sale(2, **null_keys),
        make_sale(3, **null_keys | {"product_name": "Kettle"}),
    ]
    feed_path = write_tables(
        tmp_path,
        staged_sales=sales,
        product_dim=[{"product_id": 7, "product_name": "Kettle"}],
    )
    relinked_df = repairs.relink_late_dimensions(spark, feed_path)
    join_keys_last_to_first = re.findall(
        r"Join \[(\w+)#", get_executed_plan(relinked_df)
    )
    assert set(join_keys_last_to_first[:6]) == set(FACT_KEY)
    assert collect_sorted_rows(
        relinked_df, "line_id", "product_name", "store_name", "outcome"
    ) == [
        (1, "Kettle", "Web Shop", "relinked"),
        (2, None, None, "unchanged"),
        (3, "Kettle", None, "unchanged"),
    ]


def test_withdrawal_looks_up_natural_keys_only_for_changed_facts(spark, tmp_path):
    bad_date = date(2026, 3, 3)
    last_date = date(2026, 3, 4)
    rekeyed_sales = [
        make_sale(line_id, load_date=last_date, email=f"{line_id}@shop.example")
        for line_id in range(2, 500)
    ]
    feed_path = write_tables(
        tmp_path,
        staged_sales=[make_sale(1, product_name="Mug", price="N/A"), *rekeyed_sales],
    )
    changed_df = repairs.withdraw_deliveries(spark, feed_path)
    events = EventLog(spark)
    changed_rows = collect_sorted_rows(
        changed_df, "load_date", "email", "product_name", "facts_before", "facts_after"
    )
    assert changed_rows == [(bad_date, "ana@shop.example", "Mug", 1, 0)]
    assert events.most_rows_moved() < 10
