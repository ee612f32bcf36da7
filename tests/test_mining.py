import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from starload.mining import baskets, centrality, duplicates, same_person
from starload.mining import duckdb_sql as sql
from tests.comparing import assert_matches_sql, job_cases, collect_sorted_rows, sql_rows
from tests.tables import assign_fact_ids, make_sale, write_tables

CASES = job_cases(
    (baskets.basket_product_pairs, sql.PRODUCT_PAIRS),
    (baskets.frequent_product_sets, sql.FREQUENT_SETS),
    (duplicates.near_duplicate_products, sql.NEAR_DUPLICATE_PRODUCTS),
    (duplicates.customer_households, sql.HOUSEHOLDS),
)


@pytest.mark.parametrize(("job", "query"), CASES)
def test_result_matches_sql(spark, location, job, query):
    assert_matches_sql(job(spark, location), location, query)


@pytest.fixture
def uneven_baskets(tmp_path) -> str:
    """Write baskets with skewed sizes.

    Covers an itemset that is frequent only when large baskets are counted, a chain of
    co-purchases, an isolated pair, duplicates and nulls.
    """
    basket_items = [[2, 9, 10, 11]] * 3 + [
        range(1, 30),
        range(2, 60),
        [9, 10],
        [9, 9, None],
    ]
    basket_items += [[70, 71], [71, 72], [80, 81], [90]]
    facts = [
        {"customer_id": basket, "time_id": 1, "store_id": 1, "product_id": product}
        for basket, products in enumerate(basket_items)
        for product in products
    ]
    return write_tables(
        tmp_path,
        sales_fact=assign_fact_ids([*facts, {"product_id": 1}, {"product_id": 90}]),
    )


def test_frequent_itemsets_count_large_baskets_exactly(spark, uneven_baskets):
    itemsets_df = baskets.frequent_product_sets(spark, uneven_baskets, small_basket=1)
    assert_matches_sql(itemsets_df, uneven_baskets, sql.FREQUENT_SETS)
    assert ("2,9,10,11", 4, 5) in collect_sorted_rows(itemsets_df)


def page_rank_by_iteration(location: str) -> list[tuple]:
    basket_items = defaultdict(list)
    for basket, product in sql_rows(location, sql.BASKET_ITEMS):
        basket_items[basket].append(product)
    products = sorted(
        {
            product
            for items in basket_items.values()
            if len(items) > 1
            for product in items
        }
    )
    weights = np.zeros((len(products), len(products)))
    for items in basket_items.values():
        for src, dst in combinations(np.searchsorted(products, items), 2):
            weights[[src, dst], [dst, src]] += 1
    scores = np.full(len(products), 1 / len(products))
    for _ in range(300):
        scores = 0.15 / len(products) + 0.85 * weights @ (scores / weights.sum(axis=0))
    return [
        (p, n, pytest.approx(s, rel=1e-8, abs=0))
        for p, n, s in zip(products, (weights > 0).sum(axis=0), scores)
    ]


def test_page_rank_matches_power_iteration(spark, typical):
    assert collect_sorted_rows(
        centrality.product_copurchase_rank(spark, typical)
    ) == page_rank_by_iteration(typical)


def test_page_rank_is_exact_with_large_baskets_and_disconnected_components(
    spark, uneven_baskets
):
    ranks_df = centrality.product_copurchase_rank(spark, uneven_baskets, small_basket=4)
    assert collect_sorted_rows(ranks_df) == page_rank_by_iteration(uneven_baskets)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_near_duplicates_match_brute_force_comparison(spark, tmp_path):
    rng = random.Random(1)
    names = sorted(
        {"".join(rng.choices("aAbéÉ🛒́ ", k=rng.randrange(6))) for _ in range(300)}
    )
    location = write_tables(
        tmp_path,
        product_dim=[{"product_id": i, "product_name": n} for i, n in enumerate(names)],
    )
    distances = (
        (
            left_id,
            right_id,
            edit_distance(left.strip(" ").lower(), right.strip(" ").lower()),
        )
        for (left_id, left), (right_id, right) in combinations(enumerate(names), 2)
    )
    assert collect_sorted_rows(duplicates.near_duplicate_products(spark, location)) == [
        row for row in distances if row[2] <= 1
    ]


def test_fuzzy_matching_tolerates_typos_but_excludes_relatives_and_name_only_matches(
    spark, tmp_path
):
    # All names, phone numbers and addresses are synthetic.
    accounts = [
        ("a1@x.example", "Zoë Marlin", "+1-555-0101", "12 Elm Street", "100"),
        ("a2@x.example", "MARLIN, Zoe", "1 (555) 0101", "9 Far Lane", "900"),
        ("a3@x.example", "Zoe Marlyn", None, "12 elm st.", "100"),
        ("a4@x.example", "Zoe Marlin", "none", "9 Farr Lane", "900"),
        ("relative@x.example", "Ivo Marlin", "+1-555-0101", "12 Elm Street", "100"),
        ("namesake@x.example", "Zoe Marlin", "000-000", "4 Quay Road", "100"),
        ("nameless1@x.example", "", "555-0177", "1 Mill Row", "300"),
        ("nameless2@x.example", "", "555-0177", "1 Mill Row", "300"),
        ("b1@x.example", "サトウ ケン", "555-0142", None, "200"),
    ]
    columns = ("email", "customer_name", "phone_number", "address", "zip_code")
    existing_customers = [
        {"customer_id": i, **dict(zip(columns, account))}
        for i, account in enumerate(accounts)
    ]
    new_customer = {
        "first_name": "サトウ",
        "last_name": "ケン",
        "phone_number": "555-0143",
        "zip_code": "200",
    }
    staged_rows = [
        make_sale(line_id, email=email, **new_customer)
        for line_id, email in enumerate(["b2@x.example", None, " "])
    ]
    location = write_tables(
        tmp_path, customer_dim=existing_customers, staged_sales=staged_rows
    )
    matches_df = same_person.fuzzy_customer_matching(spark, location)
    assert collect_sorted_rows(
        matches_df, "person_email", "accounts", "email", "customer_id"
    ) == [
        *(
            ("a1@x.example", 4, f"a{customer_id + 1}@x.example", customer_id)
            for customer_id in range(4)
        ),
        ("b1@x.example", 2, "b1@x.example", 8),
        ("b1@x.example", 2, "b2@x.example", None),
    ]


def test_fuzzy_matching_uses_previous_addresses_and_does_not_merge_on_shared_email(
    spark, tmp_path
):
    # All names, phone numbers and addresses are synthetic.
    ben = {"first_name": "Ben", "last_name": "Okoro", "phone_number": "555-0102"}
    staged_rows = [
        make_sale(1, email="ana@x.example", address="1 Old Road", zip_code="100"),
        make_sale(
            2,
            email="ana@x.example",
            address="77 New Quay",
            zip_code="200",
            phone_number="555-0101",
        ),
        make_sale(3, email="voss@x.example", address="1 Old Rd", zip_code="100"),
        make_sale(4, email="all@x.example", **ben),
        make_sale(5, email="ben@x.example", **ben),
    ]
    existing_customers = [
        {
            "customer_id": 7,
            "email": "all@x.example",
            "customer_name": "Ana Voss",
            "phone_number": "555-0101",
        }
    ]
    location = write_tables(
        tmp_path, customer_dim=existing_customers, staged_sales=staged_rows
    )
    matches_df = same_person.fuzzy_customer_matching(spark, location)
    assert collect_sorted_rows(
        matches_df, "person_email", "email", "customer_id", "is_shared"
    ) == [
        ("ana@x.example", "all@x.example", 7, True),
        ("ana@x.example", "ana@x.example", None, False),
        ("ana@x.example", "voss@x.example", None, False),
        ("ben@x.example", "all@x.example", None, True),
        ("ben@x.example", "ben@x.example", None, False),
    ]


def test_empty_tables_return_empty_results(spark, empty):
    for job in (
        baskets.frequent_product_sets,
        centrality.product_copurchase_rank,
        duplicates.customer_households,
    ):
        assert job(spark, empty).isEmpty()


def test_page_rank_does_not_broadcast_scores_every_iteration(spark, tmp_path, events):
    num_products = 600
    chain_edges = [
        (product, product + 1) for product in range(num_products) if product % 6 != 5
    ]
    facts = [
        {"customer_id": customer, "time_id": 1, "store_id": 1, "product_id": product}
        for customer, basket in enumerate(chain_edges)
        for product in basket
    ]
    ranks = centrality.product_copurchase_rank(
        spark, write_tables(tmp_path, sales_fact=assign_fact_ids(facts))
    ).collect()
    assert (len(ranks), sum(rank.score for rank in ranks)) == (
        num_products,
        pytest.approx(1),
    )
    assert events.rows_broadcast() < 2 * num_products
