from starload.session import partitions_for


def test_partition_count_scales_with_row_count_up_to_session_limit(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partition_counts = [
        partitions_for(spark, row_count) for row_count in (0, 1000, 100_000, 10**12)
    ]
    assert partition_counts == [1, 1, min(4, parallelism), max(8, parallelism)]
