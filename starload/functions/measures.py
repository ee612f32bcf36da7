"""Monetary sales measures and aggregation helpers for reports."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import as_column
from starload.schema import MONEY_SUM

DiscountBasis = Literal["unit", "line"]


def add_sales_measures(
    df: DataFrame, discount_basis: DiscountBasis = "unit"
) -> DataFrame:
    """Add total, discount and net amounts from numeric ``price``, ``quantity_sold`` and ``discount_percentage``.

    The warehouse applies the discount to a single unit; ``"line"`` applies it to the line total. Results are
    exact decimals, so each is rounded only once, on write. Nulls propagate: a sale without a promotion has
    a total, but null discount and net amounts.
    """
    if discount_basis not in get_args(DiscountBasis):
        raise ValueError(
            f"discount_basis must be 'unit' or 'line', not {discount_basis!r}"
        )
    total = F.col("price") * F.col("quantity_sold")
    base_amount = total if discount_basis == "line" else F.col("price")
    discount = base_amount * F.col("discount_percentage") / 100
    return df.withColumns(
        {
            "total_sales": total,
            "discount_amount": discount,
            "net_sales": total - discount,
        }
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money_sum(amount: Column | str, data_type: str = MONEY_SUM) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(data_type)


def money_sum_or_zero(amount: Column | str, data_type: str = MONEY_SUM) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(data_type)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null if the divisor is null or zero."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )
