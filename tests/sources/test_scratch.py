from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starload.session import map_concurrently
from starload.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_measure,
    scratch_scope,
    shared_folder,
)


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df, metrics = materialize_and_measure(spark.range(5), total=F.sum("id"))
    assert get_input_folder(df).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert metrics == {"total": 10}


def test_only_materialized_results_can_be_deleted(spark):
    materialized = materialize(spark.range(1))
    folder = get_input_folder(materialized)
    with pytest.raises(KeyError):
        delete_materialized(spark.read.parquet(str(folder)))
    assert folder.exists()
    delete_materialized(materialized)
    assert not folder.exists()


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_folder = get_input_folder(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_folders = map_concurrently(
            spark, lambda size: get_input_folder(materialize(spark.range(size))), [1, 2]
        )
        assert all(folder.exists() for folder in scoped_folders)
    assert outer_folder.exists()
    assert not any(folder.exists() for folder in scoped_folders)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            lambda divisor: counts.append(spark.range(6 // divisor).count()),
            [0, 1, 2],
        )
    assert sorted(counts) == [3, 6]
