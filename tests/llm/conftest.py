"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest

from tests.building import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
