from decimal import Decimal

import pytest

from starload.functions.measures import add_sales_measures
from starload.operators.integrity import conform_to_table
from starload.schema import MEASURES, SALES_FACT


@pytest.mark.parametrize(
    ("price", "quantity", "percentage", "basis", "expected"),
    [
        ("420.75", 4, "12.35", "unit", ("1683.00", "51.96", "1631.04")),
        ("420.75", 4, "12.35", "line", ("1683.00", "207.85", "1475.15")),
        pytest.param(
            "10.05",
            1,
            "10",
            "unit",
            ("10.05", "1.01", "9.05"),
            id="net uses the unrounded discount",
        ),
        pytest.param(
            "10.05", 2, None, "unit", ("20.10", None, None), id="no promotion"
        ),
        pytest.param(
            "10.05", None, "10", "unit", (None, "1.01", None), id="no quantity"
        ),
    ],
)
def test_sales_measures_after_cast_to_fact_schema(
    spark, price, quantity, percentage, basis, expected
):
    sales_df = spark.createDataFrame(
        [(Decimal(price), quantity, percentage and Decimal(percentage))],
        "price decimal(10,2), quantity_sold int, discount_percentage decimal(5,2)",
    )
    actual = (
        conform_to_table(add_sales_measures(sales_df, basis), SALES_FACT)
        .select(*MEASURES)
        .first()
    )
    assert tuple(actual) == tuple(amount and Decimal(amount) for amount in expected)


def test_rejects_unknown_discount_basis(spark):
    with pytest.raises(ValueError, match="discount_basis"):
        add_sales_measures(spark.range(1), "basket")
