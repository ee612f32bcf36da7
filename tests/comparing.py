"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(location: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet snapshot in ``location`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sql_rows(location: str, query: str) -> list[tuple]:
    return as_tuples(run_sql(location, query))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls last, for order-insensitive comparison."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(result: DataFrame, location: str, query: str) -> None:
    """Assert that column names, types and rows match the query's, with a small tolerance for floats."""
    assert_plan_scales(result)
    actual = result.toArrow()
    expected = run_sql(location, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        sort_rows(as_tuples(actual)), sort_rows(as_tuples(expected))
    ):
        assert got == wanted or all(map(_same, got, wanted)), f"{got} != {wanted}"


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(result: DataFrame) -> None:
    """Assert that the physical plan has no cross joins, scalar Python UDFs or unpartitioned windows."""
    plan = get_executed_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def job_cases(*pairs: tuple) -> list:
    """Build pytest parameters from (job, query) pairs, using the job name as the test id."""
    return [pytest.param(job, query, id=job.__name__) for job, query in pairs]
