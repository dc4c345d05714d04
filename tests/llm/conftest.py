"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use few partitions, since Python task startup dominates the runtime on these small tables."""
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 2}
    )
