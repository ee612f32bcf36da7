import pytest

from starload.reports import customers, products, sales, stores
from starload.reports import duckdb_sql as sql
from starload.star import read_enriched_facts
from tests.comparing import assert_matches_sql, job_cases, get_executed_plan

CASES = job_cases(
    (sales.net_sales_by_quarter_category, sql.NET_SALES_BY_QUARTER_CATEGORY),
    (sales.sales_by_geography_rollup, sql.GEOGRAPHY_ROLLUP),
    (sales.store_payment_promotion_cube, sql.STORE_PAYMENT_PROMOTION_CUBE),
    (sales.payment_mix_by_month, sql.PAYMENT_MIX),
    (sales.category_moving_sales, sql.CATEGORY_MOVING_SALES),
    (sales.holiday_sales_lift, sql.HOLIDAY_LIFT),
    (products.top_products_per_category, sql.TOP_PRODUCTS),
    (products.product_abc_classes, sql.ABC_CLASSES),
    (products.promotion_performance, sql.PROMOTION_PERFORMANCE),
    (stores.store_year_over_year, sql.STORE_YEAR_OVER_YEAR),
    (stores.store_ramp_up, sql.STORE_RAMP_UP),
    (stores.basket_value_percentiles, sql.BASKET_VALUE_PERCENTILES),
    (customers.customer_rfm_scores, sql.RFM_SCORES),
    (customers.cohort_retention, sql.COHORT_RETENTION),
    (customers.monthly_sales_bridge, sql.MONTHLY_SALES_BRIDGE),
    (customers.repurchase_intervals, sql.REPURCHASE_INTERVALS),
    (customers.customer_move_flows, sql.MOVE_FLOWS),
)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_result_matches_sql(spark, location, job, query):
    assert_matches_sql(job(spark, location), location, query)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_empty_warehouse_returns_empty_report(spark, empty, job, query):
    assert_matches_sql(job(spark, empty), empty, query)


def test_top_products_are_limited_before_shuffle(spark, tiny, as_if_large):
    assert "row_number(), 5, Partial" in get_executed_plan(
        products.top_products_per_category(spark, tiny)
    )


def test_report_prunes_unused_columns(spark, tiny):
    plan = get_executed_plan(sales.payment_mix_by_month(spark, tiny))
    assert (
        "struct<time_id:bigint,payment_method_id:bigint,total_sales:decimal(10,2)>"
        in plan
    )
    assert "customer" not in plan


def test_rejects_unknown_dimension_column(spark, tiny):
    with pytest.raises(ValueError, match="colour"):
        read_enriched_facts(spark, tiny, "colour")
