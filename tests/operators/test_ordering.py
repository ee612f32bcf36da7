import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.ordering import (
    assign_surrogate_keys,
    exact_percentile,
    number_rows,
    with_previous_value,
    running_total,
)
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return rows with a hot group (half of the rows), a null group, and some null or negative values."""
    row_id = F.col("id")
    group = F.when(row_id % 2 == 0, "hot").when(
        row_id % 7 != 0, (row_id % 11).cast("string")
    )
    value = F.nullif(row_id % 9 - 3, F.lit(1))
    return spark.range(900, numPartitions=6).select(
        row_id, group.alias("group"), value.alias("value")
    )


def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(spark, rows):
    expected = rows.select(
        F.row_number().over(Window.orderBy(F.asc_nulls_last("value"), "id")) + 40, "*"
    )
    existing = spark.createDataFrame([(3,), (40,)], "new_id bigint")
    for df in (rows, rows.repartition(3, "group")):
        assert collect_sorted_rows(
            assign_surrogate_keys(df, "new_id", ["value", "id"], existing)
        ) == collect_sorted_rows(expected)


def test_surrogate_keys_start_at_one_for_empty_table(spark):
    numbered = assign_surrogate_keys(
        spark.range(2), "new_id", ["id"], spark.range(0).toDF("new_id")
    )
    assert collect_sorted_rows(numbered) == [(1, 0), (2, 1)]


def test_row_numbers_can_exceed_int32_range(spark):
    numbered = number_rows(spark.range(100), "number", ["id"], after=2**31 - 50)
    assert collect_sorted_rows(numbered) == [
        (2**31 - 49 + row_id, row_id) for row_id in range(100)
    ]


def test_duplicate_rows_get_consecutive_numbers_across_partitions(spark):
    numbered = number_rows(
        spark.range(800, numPartitions=8).select(F.lit("same").alias("text")),
        "number",
        ["text"],
    )
    assert collect_sorted_rows(numbered, "number") == [
        (number,) for number in range(1, 801)
    ]
    assert len(numbered.inputFiles()) >= 4


def test_row_count_prevents_aqe_from_coalescing_partitions_of_duplicates(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    duplicates = spark.range(800, numPartitions=8).select(F.lit("same").alias("text"))
    assert len(number_rows(duplicates, "number", ["text"]).inputFiles()) == 1
    assert (
        len(number_rows(duplicates, "number", ["text"], row_count=800).inputFiles())
        >= 4
    )


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_total_matches_window_aggregates(rows, group_by):
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(F.desc("id"))
    expected = rows.select(
        "*",
        F.count("*").over(running_window),
        F.coalesce(F.sum("value").over(running_window), F.lit(0)),
        F.sum("value").over(group_window),
    )
    assert collect_sorted_rows(
        running_total(rows, "value", [F.desc("id")], group_by)
    ) == collect_sorted_rows(expected)


def test_previous_value_matches_window_lag(rows):
    expected = rows.select(
        "*", F.lag("value").over(Window.partitionBy("group").orderBy("id"))
    )
    assert collect_sorted_rows(
        with_previous_value(rows, "value", ["id"], ["group"], "before")
    ) == collect_sorted_rows(expected)


def test_percentile_positions_are_rounded_up(spark):
    histogram = spark.createDataFrame(
        [(10, 5), (20, 4), (30, 1)], "value int, times int"
    )
    ranked = running_total(histogram, "times", ["value"])
    assert tuple(
        ranked.agg(*(exact_percentile("value", p) for p in (50, 51, 90, 99))).first()
    ) == (10, 20, 20, 30)
