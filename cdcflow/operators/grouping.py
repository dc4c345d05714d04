"""Grouping for aggregates that keep a whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_key(df: DataFrame, key_cols: Sequence[str]) -> GroupedData:
    """Group by ``key_cols``, adding a leading ``_key_hash`` column to the result.

    Spark uses sort-based aggregation for structs, and sorts fastest when the eight-byte sort prefix
    distinguishes rows. A table ID or a key with a common prefix does not; a hash of the key does.
    """
    return df.groupBy(F.xxhash64(*key_cols).alias("_key_hash"), *key_cols)
