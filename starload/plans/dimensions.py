"""Build the six dimensions from denormalized staging rows. This module does no table I/O.

A natural key may be staged with conflicting attributes. Deduplication keeps the first whole row ordered by those
attributes, ascending with nulls last, so the result is deterministic for a given batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.amounts import parse_percentage, parse_price
from starload.functions.calendar import (
    add_calendar_attributes,
    mark_holidays,
    us_federal_holidays,
)
from starload.functions.text import flag_to_boolean, full_name
from starload.operators.rows import dedupe_by_key, distinct_rows, project_columns
from starload.schema import (
    CONTACT_DETAILS,
    CUSTOMER_DIM,
    DATE_DIM,
    PAYMENT_METHOD_DIM,
    PRODUCT_DIM,
    PROMOTION_DIM,
    STAGING,
    STORE_DIM,
    TableSpec,
)

# Staging columns used by each dimension, with the natural key first.
SOURCE_COLUMNS = {
    CUSTOMER_DIM: ("email", "first_name", "last_name", *CONTACT_DETAILS),
    PRODUCT_DIM: ("product_name", "category", "price", "previous_price"),
    DATE_DIM: ("purchase_date",),
    STORE_DIM: (
        "store_name",
        "store_location",
        "store_type",
        "opening_date",
        "manager_name",
    ),
    PAYMENT_METHOD_DIM: ("payment_type", "provider"),
    PROMOTION_DIM: (
        "promotion_name",
        "discount_percentage",
        "promotion_type",
        "is_active_promotion",
    ),
}

# Dimension columns that are derived rather than copied from a staging column of the same name.
_DERIVED_COLUMNS = {
    "customer_name": lambda: full_name("first_name", "last_name"),
    "price": lambda: parse_price("price"),
    "previous_price": lambda: parse_price("previous_price"),
    "full_date": lambda: F.col("purchase_date"),
    "discount_percentage": lambda: parse_percentage("discount_percentage"),
    "is_active_promotion": lambda: flag_to_boolean("is_active_promotion"),
}


def dimension_expressions(dimension: TableSpec) -> dict[str, Column]:
    """Map each dimension column sourced from staging to the expression that computes it."""
    column_names = (
        name
        for name in dimension.value_names
        if name in _DERIVED_COLUMNS or name in STAGING.names
    )
    return {
        name: _DERIVED_COLUMNS[name]() if name in _DERIVED_COLUMNS else F.col(name)
        for name in column_names
    }


def build_dimension(
    staging: DataFrame,
    dimension: TableSpec,
    per: Sequence[str] = (),
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Return one candidate row per staged natural key, including null, without a surrogate key.

    Args:
        per: Extra staging columns in the deduplication key, such as ``load_date`` for one candidate per batch.
        holidays: Holiday calendar for the date dimension. Defaults to US federal holidays for 2021 to 2026.
    """
    # Most sales repeat a few versions of a dimension row, so deduplicate first to parse and compare each only once.
    # Without the filter on the count, the optimizer would remove this aggregation and sort all sales instead.
    source_columns = list(dict.fromkeys([*SOURCE_COLUMNS[dimension], *per]))
    versions = distinct_rows(staging, source_columns, count_as="_sales").where(
        "_sales > 0"
    )
    projected = project_columns(
        versions, {**dimension_expressions(dimension), **{name: name for name in per}}
    )
    candidates = dedupe_by_key(projected, [dimension.natural_key, *per])
    if dimension != DATE_DIM:
        return candidates
    if holidays is None:
        holidays = us_federal_holidays(staging.sparkSession)
    return mark_holidays(
        add_calendar_attributes(candidates, "full_date"), "full_date", holidays
    )


def distinct_versions(staging: DataFrame, dimension: TableSpec) -> DataFrame:
    """Return all distinct dimension rows in staging, without deduplicating by natural key."""
    if dimension == DATE_DIM:
        return build_dimension(staging, dimension)
    return project_columns(staging, dimension_expressions(dimension)).distinct()


def build_customer_dim(staging: DataFrame) -> DataFrame:
    """Return one customer per email, with full name and contact details."""
    return build_dimension(staging, CUSTOMER_DIM)


def build_product_dim(staging: DataFrame) -> DataFrame:
    """Return one product per name, with its category and parsed current and previous prices."""
    return build_dimension(staging, PRODUCT_DIM)


def build_date_dim(staging: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Return one row per purchase date, with calendar attributes and a holiday flag."""
    return build_dimension(staging, DATE_DIM, holidays=holidays)


def build_store_dim(staging: DataFrame) -> DataFrame:
    """Return one store per name, with its location, type, opening date and manager."""
    return build_dimension(staging, STORE_DIM)


def build_payment_dim(staging: DataFrame, per_provider: bool = True) -> DataFrame:
    """Return distinct (payment type, provider) pairs, or one row per type if ``per_provider`` is false.

    The warehouse stores one row per type. Facts join on type alone, so a second provider would fan out the join.
    """
    return build_dimension(
        staging, PAYMENT_METHOD_DIM, per=["provider"] if per_provider else []
    )


def build_promotion_dim(staging: DataFrame) -> DataFrame:
    """Return one promotion per name, with its parsed discount percentage, type and active flag."""
    return build_dimension(staging, PROMOTION_DIM)
