import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from starload.models import duckdb_sql as sql
from starload.models.categories import predict_missing_category
from starload.models.demand import category_demand_forecast
from starload.models.promotions import (
    discount_response_by_category,
    promotion_causal_uplift,
)
from starload.models.recommendations import product_recommendations
from starload.models.repeat_purchases import repeat_purchase_model
from starload.models.segments import customer_segments
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    sql_rows,
)
from tests.tables import make_date_dim, assign_fact_ids, write_tables


def copy_with_facts_before(cutoff_date: date, location: str, folder) -> str:
    facts_query = f"SELECT f.* FROM sales_fact f JOIN date_dim USING (time_id) WHERE full_date < '{cutoff_date}'"
    queries = {
        "sales_fact": facts_query,
        "date_dim": "FROM date_dim",
        "product_dim": "FROM product_dim",
    }
    return write_tables(
        folder,
        **{
            name: run_sql(location, query).to_pylist()
            for name, query in queries.items()
        },
    )


def test_discount_response_matches_sql(spark, location):
    assert_matches_sql(
        discount_response_by_category(spark, location), location, sql.DISCOUNT_RESPONSE
    )


def test_segments_converge_with_low_within_cluster_variance(spark, typical):
    rows = collect_sorted_rows(customer_segments(spark, typical))
    assert [row[:-1] for row in rows] == sort_rows(
        sql_rows(typical, sql.CUSTOMER_FEATURES)
    )
    features = np.array(
        [
            [days, np.log1p(visits), np.log1p(max(float(spend), 0))]
            for _, days, visits, spend, _ in rows
        ]
    )
    features, segments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), np.array([row[-1] for row in rows])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((features - features[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.95
    assert np.choose(segments, distances).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(
    "spends", [[7, 7, 7], [-5, 0, 9], [1000, 1001, 1002, 1003] + [1] * 200]
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, tmp_path, spends):
    facts = [
        {"customer_id": i, "time_id": 0, "total_sales": Decimal(spend)}
        for i, spend in enumerate(spends)
    ]
    location = write_tables(
        tmp_path,
        sales_fact=assign_fact_ids(facts),
        date_dim=make_date_dim(date(2026, 1, 1), 1),
    )
    spend_levels = sorted({max(spend, 0) for spend in spends})
    assert [
        row[-1] for row in collect_sorted_rows(customer_segments(spark, location))
    ] == [spend_levels.index(max(s, 0)) for s in spends]


def recommendations_and_purchases(spark, location):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, product, is_before_cutoff in sql_rows(
        location, sql.PURCHASES_AROUND_CUTOFF
    ):
        (train_purchases if is_before_cutoff else holdout_purchases)[customer].add(
            product
        )
    for customer, *recommendation in collect_sorted_rows(
        product_recommendations(spark, location)
    ):
        recommendations[customer].append(recommendation)

    products = set().union(*train_purchases.values())
    assert recommendations.keys() <= train_purchases.keys()
    for customer, purchased in train_purchases.items():
        ranks, recommended_ids, scores = (
            [row[column] for row in recommendations[customer]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(products - purchased)) + 1))
        assert len(set(recommended_ids) & (products - purchased)) == len(
            recommended_ids
        )
        assert scores == sorted(scores, reverse=True)
    return recommendations, train_purchases, holdout_purchases


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large):
    recommendations, train_purchases, holdout_purchases = recommendations_and_purchases(
        spark, large
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = sum(
        any(
            product in holdout_purchases[customer]
            for _, product, _ in recommendations[customer]
        )
        for customer in train_purchases
    )
    baseline_hits = sum(
        not holdout_purchases[customer].isdisjoint(
            islice(
                (product for product in popular_products if product not in purchased),
                10,
            )
        )
        for customer, purchased in train_purchases.items()
    )
    assert hits >= 1.5 * baseline_hits


def test_fewer_than_ten_recommendations_only_when_candidates_are_exhausted(spark, tiny):
    recommendations, _, _ = recommendations_and_purchases(spark, tiny)
    assert min(map(len, recommendations.values())) < 10


def test_repeat_purchase_model_meets_auc_and_calibration_targets_without_leakage(
    spark, typical, tmp_path
):
    rows = collect_sorted_rows(repeat_purchase_model(spark, typical))
    assert [row[:-1] for row in rows] == sort_rows(
        sql_rows(typical, sql.REPEAT_PURCHASE_OUTCOMES)
    )
    labels = np.array([row[-2] for row in rows])
    probabilities = np.array([row[-1] for row in rows])
    assert np.mean(probabilities[labels][:, None] > probabilities[~labels]) >= 0.8
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.07)

    rows_without_holdout = collect_sorted_rows(
        repeat_purchase_model(
            spark, copy_with_facts_before(date(2026, 9, 1), typical, tmp_path)
        )
    )
    assert [row[-1] for row in rows_without_holdout] == list(probabilities)


def test_forecast_beats_previous_month_mean_without_leakage(spark, large, tmp_path):
    rows = collect_sorted_rows(category_demand_forecast(spark, large))
    units = Counter(
        {
            (category, day): sold
            for category, day, sold in sql_rows(large, sql.DAILY_CATEGORY_UNITS)
        }
    )
    october_means = {
        name: sum(units[name, date(2026, 10, day)] for day in range(1, 32)) / 31
        for name, *_ in rows
    }
    assert len(rows) == 30 * len({category for category, _ in units})
    assert all(
        actual == units[category, day] and forecast >= 0
        for category, day, actual, forecast in rows
    )
    total_abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert total_abs_error < 0.9 * sum(
        abs(actual - october_means[category]) for category, _, actual, _ in rows
    )

    rows_without_holdout = collect_sorted_rows(
        category_demand_forecast(
            spark, copy_with_facts_before(date(2026, 11, 1), large, tmp_path)
        )
    )
    assert [row[-1] for row in rows_without_holdout] == [row[-1] for row in rows]


@pytest.mark.parametrize("quantity", [None, -3, 4])
def test_single_fact_yields_finite_predictions(spark, tmp_path, quantity):
    facts = assign_fact_ids(
        [{"customer_id": 1, "time_id": 0, "quantity_sold": quantity}]
    )
    location = write_tables(
        tmp_path, sales_fact=facts, date_dim=make_date_dim(date(2026, 8, 30), 1)
    )
    forecasts = [
        row.forecast_units
        for row in category_demand_forecast(spark, location).collect()
    ]
    assert len(forecasts) == 30 and all(0 <= forecast <= 4 for forecast in forecasts)
    assert collect_sorted_rows(repeat_purchase_model(spark, location)) == [
        (1, 1, 2, False, 0.5)
    ]


def test_category_predictions_meet_accuracy_target_on_holdout(spark, large):
    holdout_rows = (
        predict_missing_category(spark, large).where("role = 'test'").collect()
    )
    assert (
        np.mean([row.category == row.predicted_category for row in holdout_rows]) >= 0.8
    )


def test_category_predictions_use_only_training_labels(spark, tmp_path):
    products = {
        "Red Kite": "Toys",
        "Red Pan": "Kitchen",
        "Kite": None,
        "🛒": None,
        "Rake": "Garden",
    }
    rows = [
        {"product_id": i, "product_name": name, "category": products[name]}
        for i, name in enumerate(products, 1)
    ]
    assert collect_sorted_rows(
        predict_missing_category(
            spark, write_tables(tmp_path / "some", product_dim=rows)
        )
    ) == [
        (1, "Toys", "train", "Toys"),
        (2, "Kitchen", "train", "Kitchen"),
        (3, None, "missing", "Toys"),
        (4, None, "missing", "Kitchen"),
        (5, "Garden", "test", "Kitchen"),
    ]
    untrained_df = predict_missing_category(
        spark, write_tables(tmp_path / "none", product_dim=rows[2:])
    )
    assert collect_sorted_rows(untrained_df, "predicted_category") == [(None,)] * 3


def test_uplift_recovers_true_effect_and_controls_for_confounding(spark, tmp_path):
    rng, facts = random.Random(2), []
    for _ in range(9000):
        store, product, day = rng.randrange(4), rng.randrange(10), rng.randrange(60)
        baseline_quantity = (
            2 * (2 if store == 0 else 1) * (1 + product % 2) * (1.5 if day > 30 else 1)
        )
        # Promotion 1 has no effect but runs where baseline quantities are high. Promotion 2 has a true 50% lift.
        promotion = rng.choice([None, 1 if store == 0 and day > 30 else 2])
        quantity = int(
            baseline_quantity * (1.5 if promotion == 2 else 1) + rng.random()
        )
        foreign_keys = {
            "store_id": store,
            "product_id": product,
            "time_id": day,
            "promotion_id": promotion,
        }
        facts.append(
            {
                **foreign_keys,
                "customer_id": rng.choice([None, 1, 2, 3]),
                "quantity_sold": quantity,
            }
        )
    location = write_tables(
        tmp_path,
        sales_fact=assign_fact_ids([*facts, {"promotion_id": 1}]),
        date_dim=make_date_dim(date(2026, 7, 1), 60),
        product_dim=[
            {"product_id": product, "price": Decimal(3)} for product in range(10)
        ],
        promotion_dim=[{"promotion_id": 1}, {"promotion_id": 2}],
    )
    placebo, treatment = (
        promotion_causal_uplift(spark, location).orderBy("promotion_id").collect()
    )
    assert (placebo.lift, treatment.lift) == (
        pytest.approx(1, abs=0.05),
        pytest.approx(1.5, abs=0.05),
    )
    assert treatment.extra_sales == pytest.approx(3 * treatment.extra_units)
    assert placebo.fact_count == 1 + sum(fact["promotion_id"] == 1 for fact in facts)
    tight_tolerance_row = (
        promotion_causal_uplift(spark, location, tolerance=1e-6)
        .where("promotion_id = 2")
        .first()
    )
    assert treatment.extra_units == pytest.approx(
        tight_tolerance_row.extra_units, rel=1e-3
    )


@pytest.mark.parametrize(
    "job",
    [
        customer_segments,
        product_recommendations,
        repeat_purchase_model,
        category_demand_forecast,
        promotion_causal_uplift,
    ],
)
def test_handles_edge_case_and_empty_tables(spark, awkward, empty, job):
    rows = job(spark, awkward).collect()
    assert (
        rows or job is product_recommendations
    )  # Every customer in this fixture has already bought every product.
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )
    assert job(spark, empty).isEmpty()


def test_uplift_does_not_broadcast_customer_effects_every_iteration(
    spark, tmp_path, events
):
    num_customers = 2100
    facts = [
        {"customer_id": customer, "quantity_sold": 1 + customer % 3}
        for customer in range(num_customers)
    ]
    facts.append({"customer_id": 1, "promotion_id": 1, "quantity_sold": 5})
    location = write_tables(
        tmp_path, sales_fact=assign_fact_ids(facts), promotion_dim=[{"promotion_id": 1}]
    )
    (uplift,) = promotion_causal_uplift(spark, location).collect()
    assert uplift.extra_units == pytest.approx(3)
    assert events.rows_broadcast() < 2 * num_customers
