"""Tests that compare each load job with its reference SQL."""

import pytest

from starload.plans import duckdb_sql as sql
from starload.plans import previews, steps
from tests.comparing import get_executed_plan


def test_sales_are_aggregated_to_product_versions_before_sorting(spark, tiny):
    plan_below_last_sort = get_executed_plan(
        previews.product_candidates(spark, tiny)
    ).rpartition("Sort")[2]
    assert "HashAggregate" in plan_below_last_sort
