"""Skew and partition size thresholds, each configurable through the Spark session.

They affect how rows are distributed across tasks and directories, not a table's contents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Inputs of at least this size are sampled for hot keys before a join.
SKEW_CHECK_BYTES = Setting("spark.cdcflow.skew.checkFromBytes", 128 * 1024**2)
# Join keys with more rows than this are salted across multiple tasks.
SKEW_ROWS_PER_TASK = Setting("spark.cdcflow.skew.rowsPerTask", 1_000_000)
# Approximate maximum size of a replica partition; replicas are hash-partitioned by key.
PARTITION_BYTES = Setting("spark.cdcflow.merge.partitionBytes", 512 * 1024**2)
