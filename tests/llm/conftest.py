"""Fixtures that make small test corpora exercise the code paths for large inputs."""

from collections.abc import Iterator

import pytest

from starload.llm.frames import BATCH_BYTES_CONF
from starload.session import setting


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Lower the batch size to split the input into many blocks and buckets."""
    with setting(spark, BATCH_BYTES_CONF, "6000"):
        yield
