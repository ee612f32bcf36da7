from datetime import date, timedelta

import pytest

from starload.quality import (
    before_loading,
    constraints,
    deliveries,
    monitoring,
    natural_keys,
)
from starload.quality import duckdb_sql as sql
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    job_cases,
    collect_sorted_rows,
    sql_rows,
)
from tests.tables import assign_fact_ids, make_sale, write_tables

CASES = job_cases(
    (constraints.dimension_constraint_violations, sql.DIMENSION_VIOLATIONS),
    (constraints.fact_constraint_violations, sql.FACT_VIOLATIONS),
    (constraints.foreign_key_violations, sql.FOREIGN_KEY_VIOLATIONS),
    (constraints.warehouse_integrity_audit, sql.INTEGRITY_AUDIT),
    (deliveries.staging_column_profile, sql.COLUMN_PROFILE),
    (deliveries.delivery_quality_gate, sql.DELIVERY_QUALITY_CHECKS),
    (deliveries.late_arrival_report, sql.LATE_ARRIVALS),
    (deliveries.repeated_sales_report, sql.DUPLICATE_SALES),
    (deliveries.reconcile_source_totals, sql.RECONCILED_TOTALS),
    (natural_keys.dimension_key_conflicts, sql.KEY_CONFLICTS),
    (natural_keys.payment_provider_pairs, sql.PAYMENT_PROVIDER_PAIRS),
    (natural_keys.lookup_misses, sql.LOOKUP_MISSES),
    (natural_keys.customer_dim_drift, sql.CUSTOMER_DRIFT),
    (natural_keys.standardize_staged_keys, sql.STANDARDIZED_KEYS),
    (before_loading.staged_price_outliers, sql.PRICE_OUTLIERS),
    (before_loading.reconcile_staged_with_facts, sql.STAGING_FACT_RECONCILIATION),
    (monitoring.delivery_volume_anomalies, sql.VOLUME_CHECKS),
    (monitoring.delivery_mix_drift, sql.MIX_DRIFT),
    (monitoring.load_reject_report, sql.REJECTS_BY_RULE),
)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_result_matches_sql(spark, location, job, query):
    assert_matches_sql(job(spark, location), location, query)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_handles_empty_tables(spark, empty, job, query):
    assert_matches_sql(job(spark, empty), empty, query)


def test_integrity_audit_detects_each_violation_type(spark, tmp_path):
    stores = [
        {"store_id": i, "store_name": name}
        for i, name in [(1, "A"), (1, "B"), (2, "B"), (None, None)]
    ]
    facts = assign_fact_ids([{"store_id": store_id} for store_id in (1, 1, 9, None)])
    audit_df = constraints.warehouse_integrity_audit(
        spark, write_tables(tmp_path, store_dim=stores, sales_fact=facts)
    )
    assert collect_sorted_rows(audit_df.where("NOT passed")) == [
        ("store_dim", 4, 2, 2, 2, 2, 1, 1, False)
    ]


def test_quality_gate_accepts_at_threshold_and_quarantines_entire_failed_delivery(
    spark, tmp_path
):
    later_date = make_sale()["load_date"].replace(day=20)
    sales = [make_sale(1), make_sale(2), make_sale(3), make_sale(4, price="N/A")]
    sales += [
        make_sale(5, load_date=later_date),
        make_sale(6, load_date=later_date, email=None),
    ]
    output_dir = str(tmp_path / "gate")
    deliveries.delivery_quality_gate(
        spark, write_tables(tmp_path / "feed", staged_sales=sales), output_dir
    )
    assert sql_rows(
        output_dir, "SELECT list(line_id ORDER BY line_id) FROM accepted"
    ) == [([1, 2, 3, 4],)]
    assert sql_rows(
        output_dir, "SELECT list(line_id ORDER BY line_id) FROM quarantine"
    ) == [([5, 6],)]


def test_quarantine_preserves_all_columns_and_duplicates_of_invalid_rows(
    spark, awkward, tmp_path
):
    constraints.dimension_constraint_violations(spark, awkward, str(tmp_path))
    expected_sql = f"SELECT * FROM staged_sales WHERE line_id IN (SELECT line_id FROM ({sql.DIMENSION_VIOLATIONS}))"
    quarantined_rows = sql_rows(
        str(tmp_path), "SELECT * EXCLUDE (violations) FROM quarantine"
    )
    assert sort_rows(quarantined_rows) == sort_rows(sql_rows(awkward, expected_sql))


def test_standardizes_key_variants_to_oldest_stored_or_most_frequent_spelling(
    spark, tmp_path
):
    stores = [
        {"store_id": 5, "store_name": "DEPOT"},
        {"store_id": 2, "store_name": "Depot"},
    ]
    names = [" depot", "DEPOT", "kiosk", "kiosk", "Kiosk ", None]
    sales = [make_sale(line_id, store_name=name) for line_id, name in enumerate(names)]
    df = natural_keys.standardize_staged_keys(
        spark, write_tables(tmp_path, store_dim=stores, staged_sales=sales)
    )
    assert collect_sorted_rows(df, "line_id", "store_name", "respelt_columns") == [
        (0, "Depot", "store_name"),
        (1, "DEPOT", None),
        (2, "kiosk", None),
        (3, "kiosk", None),
        (4, "kiosk", "store_name"),
        (5, None, None),
    ]


def test_volume_check_flags_low_high_and_missing_deliveries_but_not_weekly_seasonality(
    spark, tmp_path
):
    monday = date(2026, 3, 2)
    row_counts = {day: 2 if day % 7 == 6 else 10 for day in range(42)} | {
        24: 3,
        30: 20,
        36: 0,
    }
    sales = [
        make_sale(day, load_date=monday + timedelta(day))
        for day, n in row_counts.items()
        for _ in range(n)
    ]
    checks_df = monitoring.delivery_volume_anomalies(
        spark, write_tables(tmp_path, staged_sales=sales)
    )
    flagged = {
        (row.load_date - monday).days: row.verdict
        for row in checks_df.collect()
        if row.verdict != "normal"
    }
    assert flagged == dict.fromkeys(range(21), "unrated") | {
        24: "low",
        30: "high",
        36: "missing",
    }


def test_mix_drift_detects_rising_null_rate(spark, tmp_path):
    months = {
        3: ["Toys", "Toys", "Garden", None],
        4: ["Toys", None, None, None],
        6: ["Toys"],
    }
    sales = [
        make_sale(load_date=date(2026, month, 9), category=name)
        for month, names in months.items()
        for name in names
    ]
    drift_df = monitoring.delivery_mix_drift(
        spark, write_tables(tmp_path, staged_sales=sales)
    )
    assert collect_sorted_rows(drift_df.where("drift > 0")) == [
        ("category", date(2026, 4, 1), 0.5, None, 0.5)
    ]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (deliveries.repeated_sales_report, "resent_lines"),
        (deliveries.late_arrival_report, "line_count"),
    ],
)
def test_line_deduplication_bounds_rows_per_task(
    spark, tmp_path, monkeypatch, events, report, column
):
    monkeypatch.setattr("starload.session._MOST_TASK_GROUPS", 200, raising=False)
    input_dir = write_tables(
        tmp_path, staged_sales=[make_sale(line_id) for line_id in range(3000)]
    )
    original_conf = spark.conf.getAll
    assert collect_sorted_rows(report(spark, input_dir), column) == [
        (2999 if column == "resent_lines" else 3000,)
    ]
    assert events.most_rows_per_task() <= 200
    assert spark.conf.getAll == original_conf
