"""Key uniqueness checks. Every merge assumes that the key uniquely identifies a row."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.text import normalize_key_text
from cdcflow.schema import SNAPSHOT_VERSION_COL, Key
from cdcflow.sources.scratch import materialize


def find_key_violations(snapshots: DataFrame, key: Key) -> DataFrame:
    """Return the duplicate, null or empty keys in each snapshot.

    ``distinct_values`` is 1 if all ``row_count`` rows for a key are identical, and greater than 1
    if they conflict.
    """
    null_or_empty_checks = [
        F.col(name).isNull() | (F.col(name).cast("string") == "")
        for name in key.columns
    ]
    return (
        snapshots.groupBy(*snapshots.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(SNAPSHOT_VERSION_COL, *key.columns)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_values"))
        .filter(reduce(operator.or_, null_or_empty_checks, F.col("row_count") > 1))
    )


def find_normalized_key_collisions(df: DataFrame, column: str) -> DataFrame:
    """Return keys that differ from another key only in case, whitespace or accent encoding.

    Syncs treat these keys as distinct, but a less strict target would merge them. Each result has
    the normalized key (``folded``), its number of variants (``spellings``) and the original
    key's ``row_count``.
    """
    key_counts = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    key_counts = materialize(
        key_counts.withColumn("folded", normalize_key_text(F.col(column))), "spellings"
    )
    collisions = (
        key_counts.groupBy("folded")
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return key_counts.join(collisions, "folded").select(
        column, "folded", "spellings", "row_count"
    )
