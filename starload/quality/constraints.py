"""Jobs that detect violations of the warehouse's declared constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import zero_if_null
from starload.operators.integrity import check_constraints, column_rules
from starload.operators.rows import distinct_rows, literal_rows, union_all
from starload.plans.dimensions import dimension_expressions
from starload.plans.facts import STAGED_KEY
from starload.plans.warehouse import read_dimensions
from starload.schema import (
    DIMENSIONS,
    FACT_KEY,
    PENDING_FACTS,
    SALES_FACT,
    STAGED_SALES,
)
from starload.sources.locations import read_table, write_snapshot
from starload.sources.scratch import new_scratch_path


def _staged_violations() -> list[Column]:
    """Build one expression per constraint on a staged value: a struct describing the violation, or null if valid."""
    violations = []
    for dimension in DIMENSIONS:
        expressions = dimension_expressions(dimension)
        for column in dimension.value_columns:
            if column.name not in expressions:
                continue
            name = (
                STAGED_KEY[dimension]
                if column.name == dimension.natural_key
                else column.name
            )
            value = expressions[column.name]
            for rule, is_violated in column_rules(column, value).items():
                description = F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.length(value.cast("string")).alias("actual_length"),
                )
                violations.append(F.when(is_violated, description))
    return violations


def dimension_constraint_violations(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Report staged values that violate a dimension's not-null or length constraints, deduplicated per line.

    The full invalid rows are written to the ``quarantine`` snapshot in ``output``.
    """
    violations = _staged_violations()
    invalid_df = read_table(spark, location, STAGED_SALES).where(
        F.coalesce(*violations).isNotNull()
    )
    annotated_df = invalid_df.withColumn(
        "violations", F.array_compact(F.array(*violations))
    )
    quarantine_df = write_snapshot(
        annotated_df, output or new_scratch_path(spark, "violations"), "quarantine"
    )
    return quarantine_df.select("line_id", F.inline("violations")).distinct()


def fact_constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return the pending facts that the fact table would reject, each with all the constraints it violates."""
    pending_facts = read_table(spark, location, PENDING_FACTS)
    return check_constraints(
        pending_facts, SALES_FACT, parents=read_dimensions(spark, location)
    )


def foreign_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return the orphaned foreign keys in the pending facts, with a row count for each."""
    foreign_keys = read_table(spark, location, PENDING_FACTS).unpivot(
        [], list(FACT_KEY), "column_name", "missing_id"
    )
    key_counts = distinct_rows(
        foreign_keys.where(F.isnotnull("missing_id")),
        foreign_keys.columns,
        count_as="row_count",
    )
    dimension_keys = union_all(
        df.select(
            F.lit(spec.id_column).alias("column_name"),
            F.col(spec.id_column).alias("missing_id"),
        )
        for spec, df in read_dimensions(spark, location).items()
    )
    return key_counts.join(dimension_keys, foreign_keys.columns, "left_anti")


def warehouse_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit each dimension's primary key, unique key and referential integrity in a single fact table scan."""
    dimensions = read_dimensions(spark, location)
    dimension_keys = union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_column).alias("id"),
            F.col(spec.natural_key).cast("string").alias("natural_key"),
        )
        for spec, df in dimensions.items()
    )
    foreign_keys = read_table(spark, location, SALES_FACT).unpivot(
        [],
        [F.col(spec.id_column).alias(spec.name) for spec in dimensions],
        "table_name",
        "id",
    )
    counts_by_id = (
        union_all(
            [
                dimension_keys.select("table_name", "id", F.lit(1).alias("is_row")),
                foreign_keys,
            ]
        )
        .groupBy("table_name", "id")
        .agg(
            F.count("is_row").alias("rows"),
            F.count_if(F.isnull("is_row")).alias("facts"),
        )
    )
    placeholder_df = literal_rows(
        spark, ({"table_name": spec.name} for spec in dimensions)
    )
    combined_df = union_all(
        [
            counts_by_id,
            distinct_rows(dimension_keys, ["table_name", "natural_key"]),
            placeholder_df,
        ]
    )

    def sum_if(name: str, condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col(name))))

    has_id = F.isnotnull("id")
    row_count = zero_if_null(F.sum("rows"))
    audit_df = combined_df.groupBy("table_name").agg(
        row_count.alias("row_count"),
        (row_count - F.count_if(has_id & (F.col("rows") > 0))).alias("duplicate_ids"),
        (row_count - F.count("natural_key")).alias("duplicate_keys"),
        sum_if("rows", ~has_id | (F.col("facts") == 0)).alias("unused_rows"),
        sum_if("facts", has_id & (F.col("rows") > 0)).alias("facts_linked"),
        sum_if("facts", ~has_id).alias("facts_null"),
        sum_if("facts", has_id & (F.col("rows") == 0)).alias("facts_orphaned"),
    )
    return audit_df.withColumn(
        "passed", F.greatest("duplicate_ids", "duplicate_keys", "facts_orphaned") == 0
    )
