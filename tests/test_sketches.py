from bisect import bisect_left, bisect_right

import pytest

from starload.sketches import duckdb_sql as sql
from starload.sketches import estimates, key_filter
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows, sql_rows
from tests.tables import assign_fact_ids, write_tables


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def zip_with_exact(approx_df, location, query):
    return zip(
        collect_sorted_rows(approx_df),
        sort_rows(sql_rows(location, query)),
        strict=True,
    )


def test_approx_distinct_customers_are_within_five_percent(spark, tables):
    approx_df = estimates.approx_distinct_customers(spark, tables)
    for approx, exact in zip_with_exact(approx_df, tables, sql.DISTINCT_CUSTOMERS):
        assert approx[:-1] == exact[:-1]
        assert approx[-1] == pytest.approx(exact[-1], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    approx_df = estimates.approx_sale_quantiles(spark, tables)
    for approx, exact in zip_with_exact(approx_df, tables, sql.SORTED_SALE_AMOUNTS):
        year, category, amounts = exact
        assert approx[:3] == (year, category, len(amounts))
        tolerance = 0.002 * len(amounts) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), approx[3:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_hot_key_counts_are_exact(spark, tables):
    assert_matches_sql(estimates.approx_hot_keys(spark, tables), tables, sql.HOT_KEYS)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    row_pairs = list(
        zip_with_exact(
            key_filter.screen_known_facts(spark, tables), tables, sql.KNOWN_FACT_KEYS
        )
    )
    assert all(
        approx[:-1] == exact[:-1] and approx[-1] >= exact[-1]
        for approx, exact in row_pairs
    )
    false_positive_flags = [approx[-1] for approx, exact in row_pairs if not exact[-1]]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


def test_empty_bloom_filter_matches_no_keys(spark):
    empty_filter = key_filter.build_bloom_filter(spark.range(0), ["id"])
    assert collect_sorted_rows(
        key_filter.probe_bloom_filter(spark.range(2), ["id"], empty_filter)
    ) == [(0, False), (1, False)]


def test_stored_bloom_filter_updates_incrementally_and_rebuilds_only_at_capacity(
    spark, tmp_path
):
    pending_facts = [{"store_id": store_id} for store_id in (0, 110, 399)]
    for run, (num_facts, num_known) in enumerate(
        [(100, 1), (100, 1), (120, 2), (400, 3)]
    ):
        facts = assign_fact_ids(
            [{"store_id": store_id} for store_id in range(num_facts)]
        )
        input_dir = write_tables(
            tmp_path / str(run), sales_fact=facts, pending_facts=pending_facts
        )
        df = key_filter.screen_known_facts(spark, input_dir, str(tmp_path))
        assert [
            flag for _, flag in collect_sorted_rows(df, "store_id", "maybe_known")
        ] == [i < num_known for i in range(3)]
    write_dirs = sorted(
        folder.name for folder in (tmp_path / "fact_key_filter").iterdir()
    )
    assert write_dirs == ["00000001-full", "00000002-more", "00000003-full"]
