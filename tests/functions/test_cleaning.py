from decimal import Decimal

import pytest

from starload.functions.amounts import (
    parse_money,
    parse_percentage,
    parse_price,
    parse_quantity,
)
from starload.functions.text import (
    flag_to_boolean,
    full_name,
    key_hash,
    loose_key,
    phone_key,
)

# The malformed inputs are synthetic.
PARSE_CASES = {
    parse_price: {
        "$510.98": "510.98",
        "$131072.01": "131072.01",
        " $3.2 ": "3.20",
        "$1.005": "1.01",
        "-$1.005": "-1.01",
        "$-4.5": "-4.50",
        "+.5": "0.50",
        "5.": "5.00",
        "1.5E2": "150.00",
        "1e-999999999": "0.00",
        "$99999999.994": "99999999.99",
        "$99999999.995": None,
        "1e999999999": None,
        "$1,299.00": None,
        "$３": None,
        "NaN": None,
        "1 2": None,
        "$": None,
        "9" * 6000: None,
        None: None,
    },
    parse_money: {
        "$1,299.00": "1299.00",
        "$1.005": "1.01",
        "($1,200.50)": None,
        "USD 3": None,
        "$100000000.00": None,
    },
    parse_percentage: {
        "30.24": "30.24",
        " 7 ": "7.00",
        "33.335": "33.34",
        "30%": None,
        "1000": None,
        "half": None,
    },
    parse_quantity: {
        "5 units": "5",
        "-2.5 units": "25",
        "0000000000007": "7",
        "2147483647": "2147483647",
        "2147483648": None,
        "３ units": None,
        "none": None,
        None: None,
    },
}


def evaluate(spark, function, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("parser", PARSE_CASES, ids=lambda parser: parser.__name__)
def test_parses_numeric_strings(spark, parser):
    expected = {
        text: None if number is None else Decimal(number)
        for text, number in PARSE_CASES[parser].items()
    }
    assert evaluate(spark, parser, expected) == expected


def test_flag_to_boolean_is_true_only_for_one(spark):
    expected = {1: True, 0: False, 2: False, None: False}
    assert evaluate(spark, flag_to_boolean, expected, "int") == expected


def test_full_name_skips_nulls_but_not_empty_strings(spark):
    names_df = spark.createDataFrame(
        [("A", "B"), (None, "B"), ("", "B"), (None, None)], "first string, last string"
    )
    assert [
        row[0] for row in names_df.select(full_name("first", "last")).collect()
    ] == ["A B", "B", " B", ""]


def test_loose_key_only_lowercases_and_trims_spaces(spark):
    expected = {"  ÉcOle ": "école", "a  b": "a  b", "\ta": "\ta"}
    assert evaluate(spark, loose_key, expected) == expected


def test_phone_key_ignores_format_and_placeholders(spark):
    expected = {
        "+1 (555) 010-0": "15550100",
        "000-000-0000": None,
        "none": None,
        None: None,
    }
    assert evaluate(spark, phone_key, expected) == expected


def test_key_hash_depends_on_null_position(spark):
    keys_df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    assert keys_df.select(key_hash("a", "b")).distinct().count() == 2
