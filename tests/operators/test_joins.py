import re

import pytest
from pyspark.sql import functions as F

from starload.operators.joins import join_as_of, lookup, lookup_all, filter_new_rows
from starload.operators.skew import hint_hash_join, fits_broadcast, estimate_salt_counts
from starload.session import setting
from starload.sources.table import PruningFilter
from tests.comparing import sort_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows have key 7 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 500)
    return spark.range(12_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(400).select(
        F.nullif("id", F.lit(399)).cast("int").alias("key"), F.col("id").alias("value")
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, table, how, null_safe):
    right_df = table.withColumnRenamed("key", "theirs")
    join_condition = (
        F.equal_null("key", "theirs") if null_safe else F.col("key") == F.col("theirs")
    )
    expected = skewed.join(right_df, join_condition, how).drop("theirs")
    assert collect_sorted_rows(
        lookup(skewed, table, ["key"], how, null_safe=null_safe)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_prefilters_large_table_before_shuffle(spark, how):
    large_df = spark.range(3_000_000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.col("id").alias("value")
    )
    batch = spark.sql("VALUES (5L), (5L), (-1L), (NULL) AS batch(key)")
    joined = lookup(batch, large_df, ["key"], how, null_safe=True)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_executed_plan(joined))
    assert collect_sorted_rows(joined) == (
        [(-1, None), (5, 5), (5, 5), (None, 0)] if how == "left" else [(-1,)]
    )
    assert collect_sorted_rows(lookup_all(batch, {"key": large_df})) == [
        (-1, None),
        (5, 5),
        (5, 5),
        (None, None),
    ]
    assert collect_sorted_rows(
        filter_new_rows(batch, large_df, ["key"], null_safe=False)
    ) == [(-1,), (None,)]


def test_hot_key_rows_are_distributed_across_partitions(as_if_large, skewed, table):
    joined = lookup(skewed, table, ["key"]).withColumn("task", F.spark_partition_id())
    hot_key_counts = [
        row["count"]
        for row in joined.groupBy("key", "task").count().collect()
        if row.key == 7
    ]
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


def test_hot_key_from_single_partition_is_distributed_evenly(spark, as_if_large, table):
    df = spark.range(24_000, numPartitions=1).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 7)
    )
    partition_sizes = lookup(df, table, ["key"]).groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 24_000 / 4


def test_uniform_keys_are_not_salted(spark):
    assert estimate_salt_counts(spark.range(5000), [("id",)]) == {}
    assert estimate_salt_counts(spark.range(0), [("id",)]) == {}


def test_single_skew_estimate_covers_multiple_lookups(as_if_large, skewed, table):
    df = skewed.withColumn("even", F.monotonically_increasing_id() % 400)
    assert list(estimate_salt_counts(df, [("even",), ("key",)])) == [("key",)]
    tables = {"key": table, "even": table.toDF("even", "other")}
    expected = df.join(tables["key"], "key", "left").join(
        tables["even"], "even", "left"
    )
    assert collect_sorted_rows(
        lookup_all(df, tables), *expected.columns
    ) == collect_sorted_rows(expected)


def test_small_table_with_string_columns_is_joined_after_shuffle(spark):
    df = spark.range(2_000_000).selectExpr(
        "id AS named", "id AS large", "id AS numbered"
    )
    tables = {
        "named": spark.range(9).selectExpr("id AS named", "string(id) AS text"),
        "large": spark.range(10**9).toDF("large"),
        "numbered": spark.range(9).selectExpr("id AS numbered", "id AS number"),
    }
    reverse_join_order = re.findall(
        r"Join \[(\w+)#", get_executed_plan(lookup_all(df, tables))
    )
    assert reverse_join_order == ["named", "large", "numbered"]


def test_pruning_filter_handles_any_batch_cardinality(spark, table):
    batch = spark.createDataFrame([(3,), (3,), (500,)], "key int")
    assert collect_sorted_rows(
        table.where(PruningFilter.by(batch, "key").condition)
    ) == [(3, 3), (None, 399)]
    assert collect_sorted_rows(
        table.where(PruningFilter.by(batch.limit(0), "key").condition)
    ) == [(None, 399)]
    assert (
        table.where(~PruningFilter.by(batch.limit(0), "key").condition).count() == 399
    )
    coarse_filter = PruningFilter.by(spark.range(300, 20_000).toDF("key"), "key")
    assert collect_sorted_rows(table.where(coarse_filter.condition), "value") == [
        (value,) for value in range(288, 400)
    ]
    assert [
        coarse_filter.overlaps(low, low + 100, False) for low in (0, 200, 20_000)
    ] == [False, True, False]


def test_moderately_frequent_keys_are_salted_when_larger_than_average_partition(spark):
    df = spark.range(6_000_000).selectExpr("id % 1500 AS key")
    with setting(spark, "spark.sql.shuffle.partitions", "2000"):
        salt_count = estimate_salt_counts(df, [("key",)], salts_per_partition=4)[
            ("key",)
        ]
    assert spark.range(1500).toDF("key").agg(F.min(salt_count)).first()[0] >= 4


def test_fits_broadcast_uses_session_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize(
    ("size", "join"),
    [(9, "BroadcastHash"), (5 * 10**6, "ShuffledHash"), (10**9, "SortMerge")],
)
def test_hash_join_is_used_only_for_small_partitions(spark, size, join):
    assert f"{join}Join" in get_executed_plan(
        spark.range(10**10).join(hint_hash_join(spark.range(size)), "id")
    )


def test_as_of_join_matches_brute_force_search(spark, as_if_large):
    rows = [
        (number, 7 if number % 3 else number % 5 or None, number % 11 or None)
        for number in range(900)
    ]
    observations = [
        (7, None, "a"),
        (7, 4, "b"),
        (7, 9, None),
        (1, 5, "c"),
        (None, 1, "d"),
    ]

    def find_latest_observation(key, day):
        matches = [
            row[1:]
            for row in observations
            if key is not None and row[0] == key and (row[1] or 0) <= (day or 0)
        ]
        return matches[-1] if matches else (None, None)

    joined = join_as_of(
        spark.createDataFrame(rows, "number int, key int, day int"),
        spark.createDataFrame(observations, "key int, day int, value string"),
        "key",
        "day",
    )
    assert collect_sorted_rows(joined) == sort_rows(
        (*row, *find_latest_observation(*row[1:])) for row in rows
    )


def test_filter_new_rows_keeps_duplicates_and_respects_null_safe(spark):
    incoming = spark.createDataFrame(
        [(1, None), (1, 2), (3, 4), (3, 4)], "a int, b int"
    )
    existing = spark.createDataFrame([(1, None), (1, 2), (1, 2)], "a int, b int")
    assert collect_sorted_rows(filter_new_rows(incoming, existing, ["a", "b"])) == [
        (3, 4),
        (3, 4),
    ]
    assert collect_sorted_rows(
        filter_new_rows(incoming, existing, ["a", "b"], null_safe=False)
    ) == [(1, None), (3, 4), (3, 4)]


def test_clearing_join_key_after_lookup_reduces_shuffle_bytes(
    spark, as_if_large, events
):
    df = spark.range(5000).selectExpr(
        "sha2(string(id), 512) AS text", "id AS a", "id AS b", "id AS c"
    )
    tables = {"text": df.where("a > 0").selectExpr("text", "a AS found")}
    tables |= {
        name: spark.range(5000).selectExpr(f"id AS {name}", f"id AS {name}_found")
        for name in "abc"
    }
    baseline_rows = lookup_all(df, tables).collect()
    baseline_bytes = events.bytes_shuffled()
    cleared_rows = lookup_all(
        df, tables, {"text": F.when(F.isnull("found"), F.col("text"))}
    ).collect()
    assert sort_rows(cleared_rows) == sort_rows(
        (None if row.found else row.text, *row[1:]) for row in baseline_rows
    )
    assert events.bytes_shuffled() - baseline_bytes < 0.7 * baseline_bytes
