"""Test every report on five synthetic sales against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from starload.reports import customers, products, sales, stores
from tests.comparing import collect_sorted_rows
from tests.tables import assign_fact_ids, write_tables

JULY_25, AUGUST_25, JULY_26, AUGUST_26 = (
    date(year, month, 1) for year in (2025, 2026) for month in (7, 8)
)
HOLIDAY = date(2025, 7, 4)
A_WEEK_LATER = date(2025, 7, 11)
A_YEAR_LATER = date(2026, 7, 11)

FACT_COLUMNS = "customer_id product_id time_id store_id payment_method_id promotion_id quantity_sold"
# Each entry holds the FACT_COLUMNS values, then (total_sales, discount_amount, net_sales).
FACTS = [
    ((1, 1, 0, 1, 1, 1, 4), (40, 1, 39)),
    ((1, 2, 0, 1, 1, None, 2), (10,)),
    ((2, 1, 1, 2, 2, None, 2), (20,)),
    ((1, 3, 1, 1, 2, 1, 1), (10, 1, 9)),
    ((1, 1, 2, 1, 1, None, 12), (120,)),
]

# Each case is (report, filter condition, columns to compare, expected rows).
CASES = [
    (
        sales.net_sales_by_quarter_category,
        "true",
        "cal_year category fact_count units total_sales net_sales facts_without_net",
        [
            (2025, "Garden", 1, 1, 10, 9, 0),
            (2025, "Kitchen", 3, 8, 70, 39, 2),
            (2026, "Kitchen", 1, 12, 120, None, 1),
        ],
    ),
    (
        sales.sales_by_geography_rollup,
        "depth IN (0, 3)",
        "depth city fact_count customers total_sales",
        [(0, None, 5, 2, 200), (3, "Alton", 4, 1, 180), (3, "Brill", 1, 1, 20)],
    ),
    (
        sales.store_payment_promotion_cube,
        "rolled_up IN (5, 7)",
        "payment_type fact_count units total_sales",
        [("card", 2, 3, 30), ("cash", 3, 18, 170), (None, 5, 21, 200)],
    ),
    (
        sales.payment_mix_by_month,
        "true",
        "sale_month payment_type share",
        [(JULY_25, "card", 0.375), (JULY_25, "cash", 0.625), (JULY_26, "cash", 1)],
    ),
    (
        sales.category_moving_sales,
        "category = 'Kitchen' AND sale_date BETWEEN '2025-07-10' AND '2025-07-11'",
        "day_sales sales_7d sales_28d sales_ytd",
        [(0, 50, 50, 50), (20, 20, 70, 70)],
    ),
    (
        sales.holiday_sales_lift,
        "true",
        "holiday_date baseline_days baseline_sales lift",
        [(HOLIDAY, 1, 30, 50 / 30)],
    ),
    (
        products.top_products_per_category,
        "sale_year = 2025",
        "category place product_id total_sales",
        [("Garden", 1, 3, 10), ("Kitchen", 1, 1, 60), ("Kitchen", 2, 2, 10)],
    ),
    (
        products.product_abc_classes,
        "true",
        "product_id running_sales abc_class",
        [(1, 180, "A"), (2, 190, "B"), (3, 200, "C")],
    ),
    (
        products.promotion_performance,
        "true",
        "fact_count customers discount_amount quantity_lift",
        [(2, 1, 2, 4 / 7)],
    ),
    (
        stores.store_year_over_year,
        "store_id = 1",
        "total_sales prior_sales ratio",
        [(60, None, None), (120, 60, 2)],
    ),
    (
        stores.store_ramp_up,
        "true",
        "store_type age_months fact_count total_sales",
        [("Mall", 2, 3, 60), ("Mall", 14, 1, 120), ("Outlet", -1, 1, 20)],
    ),
    (
        stores.basket_value_percentiles,
        "true",
        "store_type baskets mean_lines p50 p90",
        [("Mall", 3, 4 / 3, 50, 120), ("Outlet", 1, 1, 20, 20)],
    ),
    (
        customers.customer_rfm_scores,
        "true",
        "customer_id recency_score frequency_score spend_score",
        [(1, 3, 3, 3), (2, 1, 1, 1)],
    ),
    (
        customers.cohort_retention,
        "true",
        "cohort_month months_since retention total_sales",
        [(JULY_25, 0, 1, 80), (JULY_25, 12, 0.5, 120)],
    ),
    (
        customers.monthly_sales_bridge,
        "true",
        "sale_month movement customers sales_change",
        [
            (JULY_25, "new", 2, 80),
            (AUGUST_25, "lapsed", 2, -80),
            (JULY_26, "returning", 1, 120),
            (AUGUST_26, "lapsed", 1, -120),
        ],
    ),
    (
        customers.repurchase_intervals,
        "true",
        "customer_id purchase_days median_gap max_gap",
        [(1, 3, 186, 365), (2, 1, None, None)],
    ),
    (
        customers.customer_move_flows,
        "true",
        "city customers total_sales net_customers",
        [("Alton", 2, 180, 1), ("Brill", 1, 20, -1)],
    ),
]


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def five_sales(tmp_path_factory) -> str:
    dates = [
        (i, day, day.year, "3", day == HOLIDAY)
        for i, day in enumerate([HOLIDAY, A_WEEK_LATER, A_YEAR_LATER])
    ]
    facts = [(*values, *map(Decimal, amounts)) for values, amounts in FACTS]
    city_changes = [(1, "Brill", "Alton"), (2, "Alton", "Brill"), (3, "Brill", "Alton")]
    return write_tables(
        tmp_path_factory.mktemp("five_sales"),
        sales_fact=assign_fact_ids(
            rows(f"{FACT_COLUMNS} total_sales discount_amount net_sales", *facts)
        ),
        customer_dim=rows("customer_id previous_city city", *city_changes),
        product_dim=rows(
            "product_id category", (1, "Kitchen"), (2, "Kitchen"), (3, "Garden")
        ),
        date_dim=rows("time_id full_date cal_year cal_quarter is_holiday", *dates),
        store_dim=rows(
            "store_id store_type opening_date",
            (1, "Mall", date(2025, 5, 31)),
            (2, "Outlet", AUGUST_25),
        ),
        payment_method_dim=rows(
            "payment_method_id payment_type", (1, "cash"), (2, "card")
        ),
        promotion_dim=rows("promotion_id promotion_name", (1, "Summer")),
    )


@pytest.mark.parametrize(
    ("report", "condition", "columns", "expected"),
    CASES,
    ids=[c[0].__name__ for c in CASES],
)
def test_report_matches_manually_calculated_results(
    spark, five_sales, report, condition, columns, expected
):
    assert (
        collect_sorted_rows(
            report(spark, five_sales).where(condition), *columns.split()
        )
        == expected
    )
