"""Test preview, data quality and history jobs on five synthetic staged rows against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from starload.maintenance import history
from starload.plans import previews
from starload.quality import before_loading, constraints, monitoring
from starload.schema import FACT_KEY
from tests.comparing import collect_sorted_rows
from tests.tables import make_sale, write_tables

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
HOLIDAY = date(2026, 7, 3)
PRICE, TYPO = Decimal("10.05"), Decimal(1005)
STORED_IDS = dict(zip(FACT_KEY, range(1, 7)))

STAGED = [
    make_sale(1, state="South", provider="Till"),
    make_sale(2, state="South", quantity_sold="3 units"),
    make_sale(3, purchase_date=TUESDAY, price="$1005", is_active_promotion=2),
    make_sale(
        4,
        email="ben@shop.example",
        first_name=None,
        purchase_date=HOLIDAY,
        manager_name="Kim",
    ),
    make_sale(5, email=None, price="N/A", quantity_sold="none"),
]

# Each case is (job, columns to compare, expected rows).
CASES = [
    (
        previews.clean_dimension_values,
        "line_id customer_name price is_active_promotion",
        [
            (1, "Ana Voss", PRICE, True),
            (2, "Ana Voss", PRICE, True),
            (3, "Ana Voss", TYPO, False),
            (4, "Voss", PRICE, True),
            (5, "Ana Voss", None, True),
        ],
    ),
    (
        previews.customer_candidates,
        "email state",
        [("ana@shop.example", "South"), ("ben@shop.example", None), (None, None)],
    ),
    (previews.product_candidates, "product_name price", [("Kettle", PRICE)]),
    (
        previews.date_candidates,
        "day_of_week is_holiday",
        [("Friday", True), ("Monday", False), ("Tuesday", False)],
    ),
    (previews.store_candidates, "store_name manager_name", [("Web Shop", "Kim")]),
    (
        previews.payment_candidates,
        "payment_type provider",
        [("cash", "Till"), ("cash", None)],
    ),
    (
        previews.promotion_candidates,
        "discount_percentage is_active_promotion",
        [(10, False)],
    ),
    (
        previews.staged_dimension_ids,
        "line_id customer_id time_id",
        [(1, 1, 3), (2, 1, 3), (3, 1, None), (4, None, None), (5, None, 3)],
    ),
    (
        previews.fact_candidates,
        "total_sales net_sales",
        [(20, 15)] * 3 + [(60, 55), (None, None)],
    ),
    (previews.unseen_facts, "store_id", [(99,)]),
    (
        constraints.fact_constraint_violations,
        "reason",
        [("total_sales:overflow,store_id:orphan",)],
    ),
    (before_loading.staged_price_outliers, "price usual_price", [(TYPO, PRICE)]),
    (
        before_loading.reconcile_staged_with_facts,
        "matching_rows differing_rows unloaded_rows",
        [(1, 1, 3)],
    ),
    (
        monitoring.load_reject_report,
        "table_name rule rejected_rows",
        [("customer_dim", "not_null", 1)],
    ),
    (
        history.product_price_history,
        "valid_from valid_to price",
        [(MONDAY, TUESDAY, PRICE), (TUESDAY, HOLIDAY, TYPO), (HOLIDAY, None, PRICE)],
    ),
    (
        history.sales_by_region_at_sale,
        "state total_sales moved_facts",
        [("South", 20, 1)],
    ),
]


@pytest.fixture(scope="module")
def five_staged_rows(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("five_staged_rows"),
        staged_sales=STAGED,
        pending_facts=[STORED_IDS, {"store_id": 99, "total_sales": Decimal(10**8)}],
        sales_fact=[
            {
                "sales_id": 1,
                **STORED_IDS,
                "quantity_sold": 1,
                "total_sales": Decimal(20),
            }
        ],
        customer_dim=[
            {"customer_id": 1, "email": "ana@shop.example", "state": "North"}
        ],
        product_dim=[{"product_id": 2, "product_name": "Kettle", "price": Decimal(20)}],
        date_dim=[{"time_id": 3, "full_date": MONDAY}],
        store_dim=[{"store_id": 4, "store_name": "Web Shop"}],
        payment_method_dim=[{"payment_method_id": 5, "payment_type": "cash"}],
        promotion_dim=[
            {
                "promotion_id": 6,
                "promotion_name": "Spring",
                "discount_percentage": Decimal(25),
            }
        ],
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_job_matches_hand_computed_result(
    spark, five_staged_rows, job, columns, expected
):
    assert (
        collect_sorted_rows(job(spark, five_staged_rows), *columns.split()) == expected
    )
