"""Build facts from staged sales and resolve their surrogate keys to natural keys. This module does no table I/O."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.amounts import parse_quantity
from starload.functions.measures import DiscountBasis, add_sales_measures
from starload.operators.joins import lookup_all
from starload.schema import (
    DIMENSIONS,
    FACT_KEY,
    LOAD_DATE,
    MEASURES,
    SALE_KEY,
    TableSpec,
)

# The staging column that holds each dimension's natural key.
STAGED_KEY = dict(zip(DIMENSIONS, SALE_KEY))

# Maps each load date to the number of the run that first registered its batch.
RunsByLoadDate = Mapping[date, int]

# The dimension attributes that measures are computed from.
_PRICING_COLUMNS = ("price", "discount_percentage")


def _load_order(runs: RunsByLoadDate) -> Column:
    """Return a sort key that orders batches by run, then by load date.

    Only out-of-order batches need the run to distinguish them, so the key is usually just the load date.
    """
    ordered_dates = sorted(runs, key=lambda day: (runs[day], day))
    late_starts = [
        i
        for i in range(1, len(ordered_dates))
        if ordered_dates[i] < ordered_dates[i - 1]
    ]
    load_date = F.col(LOAD_DATE.name)
    segments = pairwise([*late_starts, len(ordered_dates)])
    segment_ranks = [
        F.when(load_date.isin(ordered_dates[start:end]), start)
        for start, end in segments
    ]
    return (
        F.struct(F.coalesce(*segment_ranks, F.lit(0)).alias("stretch"), load_date)
        if segment_ranks
        else load_date
    )


def lookup_dimension_keys(
    sales: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame],
    runs: RunsByLoadDate | None = None,
    clear_found: bool = False,
) -> DataFrame:
    """Add surrogate keys and replace ``price`` and ``discount_percentage`` with the dimension values.

    Join keys must match exactly. A sale with a null or unmatched key is kept, with nulls for that dimension.
    The lookup is point-in-time, so dimension rows from a later batch also yield nulls. A batch is later if it
    belongs to a later run in ``runs``, or to the same run with a greater ``load_date``.

    With ``clear_found``, matched natural keys are set to null to keep them out of subsequent shuffles.
    """
    lookups = {}
    lookup_columns = []
    masks = {}
    load_order = _load_order(runs or {})
    for dimension, dim_df in dimensions.items():
        key = STAGED_KEY[dimension]
        dim_columns = [
            dimension.id_column,
            *(name for name in _PRICING_COLUMNS if name in dimension.names),
        ]
        columns = [F.col(dimension.natural_key).alias(key), *dim_columns]
        if LOAD_DATE.name in dim_df.columns:
            columns.append(load_order.alias(f"_{key}_since"))
            precedes_dim_row = load_order < F.col(f"_{key}_since")
            masks.update(
                {
                    name: F.when(precedes_dim_row, None).otherwise(F.col(name))
                    for name in dim_columns
                }
            )
        lookups[key] = dim_df.select(*columns)
        lookup_columns += dim_columns
    base = sales.drop(*lookup_columns)
    unmatched_keys = {
        STAGED_KEY[spec]: F.when(F.isnull(spec.id_column), F.col(STAGED_KEY[spec]))
        for spec in dimensions
    }
    return (
        lookup_all(base, lookups, unmatched_keys if clear_found else None)
        .withColumns(masks)
        .select(*base.columns, *lookup_columns)
    )


def build_sales_fact(
    staging: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame],
    discount_basis: DiscountBasis = "unit",
    runs: RunsByLoadDate | None = None,
) -> DataFrame:
    """Return one fact per staged row, with six dimension keys, the quantity and three unrounded measures.

    Measures use the price and discount percentage from the dimensions; source totals are ignored.
    If any dimension has a ``load_date`` column, the facts keep their own ``load_date``.
    """
    has_load_date = any(
        LOAD_DATE.name in dim_df.columns for dim_df in dimensions.values()
    )
    passthrough_columns = [LOAD_DATE.name] if has_load_date else []
    sales = staging.select(
        *SALE_KEY,
        parse_quantity("quantity_sold").alias("quantity_sold"),
        *passthrough_columns,
    )
    facts = add_sales_measures(
        lookup_dimension_keys(sales, dimensions, runs), discount_basis
    )
    return facts.select(*FACT_KEY, "quantity_sold", *MEASURES, *passthrough_columns)


def with_natural_keys(
    facts: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Look up the six natural keys by surrogate key and add them under their staging column names.

    See ``lookup`` for ``key_source``.
    """
    lookups = {
        spec.id_column: dim_df.select(
            spec.id_column, F.col(spec.natural_key).alias(STAGED_KEY[spec])
        )
        for spec, dim_df in dimensions.items()
    }
    return lookup_all(facts, lookups, key_source=key_source)
