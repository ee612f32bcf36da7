from decimal import Decimal

import pytest

from starload.operators.integrity import check_constraints, conform_to_table
from starload.schema import (
    PAYMENT_METHOD_DIM,
    PRODUCT_DIM,
    PROMOTION_DIM,
    SALES_FACT,
    STORE_DIM,
)
from tests.comparing import collect_sorted_rows


def test_conform_matches_columns_case_insensitively_and_fills_defaults(spark):
    schema = "Extra string, DISCOUNT_percentage decimal(9,3), Promotion_Name string"
    input_df = spark.createDataFrame([("x", Decimal("12.345"), "Spring")], schema)
    conformed = conform_to_table(input_df, PROMOTION_DIM)
    assert conformed.columns == [*PROMOTION_DIM.value_names, "overflow_columns"]
    assert collect_sorted_rows(conformed) == [
        ("Spring", Decimal("12.35"), None, True, None)
    ]


def test_explicit_null_is_not_replaced_by_default(spark):
    input_df = spark.createDataFrame(
        [("Spring", None)], "promotion_name string, is_active_promotion boolean"
    )
    assert conform_to_table(input_df, PROMOTION_DIM).first().is_active_promotion is None


def test_overflow_is_checked_after_rounding(spark):
    amounts = [(Decimal("99999999.994"), Decimal("-99999999.995"), Decimal("1e9"))]
    input_df = spark.createDataFrame(
        amounts, ["total_sales", "discount_amount", "net_sales"]
    )
    conformed = conform_to_table(input_df, SALES_FACT).select(
        *input_df.columns, "overflow_columns"
    )
    assert collect_sorted_rows(conformed) == [
        (Decimal("99999999.99"), None, None, "discount_amount,net_sales")
    ]


def test_conform_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="case"):
        conform_to_table(
            spark.createDataFrame([("a", "b")], ["provider", "PROVIDER"]),
            PAYMENT_METHOD_DIM,
        )


def test_length_check_counts_code_points_and_all_violations_are_reported(spark):
    stores = [("🛒" * 50, None), ("s" * 51, None), (None, "t" * 51)]
    input_df = spark.createDataFrame(stores, "store_name string, store_type string")
    assert collect_sorted_rows(check_constraints(input_df, STORE_DIM), "reason") == [
        ("store_name:not_null,store_type:too_long",),
        ("store_name:too_long",),
    ]


def test_keys_must_be_unique_within_batch_and_against_existing_rows(spark):
    schema = "payment_method_id bigint, payment_type string"
    methods = [
        (1, "new"),
        (2, "cash"),
        (3, "twice"),
        (4, "twice"),
        (5, "fine"),
        (None, "x"),
    ]
    input_df = spark.createDataFrame(methods, schema)
    violations = check_constraints(
        input_df,
        PAYMENT_METHOD_DIM,
        existing=spark.createDataFrame([(1, "cash")], schema),
    )
    assert collect_sorted_rows(violations, "payment_method_id", "reason") == [
        (1, "payment_method_id:unique"),
        (2, "payment_type:unique"),
        (3, "payment_type:unique"),
        (4, "payment_type:unique"),
        (None, "payment_method_id:not_null"),
    ]


def test_foreign_key_check_allows_nulls_and_flags_orphans(spark):
    input_df = spark.createDataFrame([(1,), (2,), (None,)], "product_id bigint")
    parents = {PRODUCT_DIM: spark.createDataFrame([(1,)], "product_id bigint")}
    assert collect_sorted_rows(
        check_constraints(input_df, SALES_FACT, parents=parents)
    ) == [(2, "product_id:orphan")]
