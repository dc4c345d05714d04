"""Retention operators that shrink a feed without changing the replica rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import is_delete
from cdcflow.operators.compaction import get_latest_change_per_key
from cdcflow.operators.feed import changes_between, filter_effective_changes
from cdcflow.operators.joins import salted_join
from cdcflow.schema import CHANGE_TYPE_COL, DELETE, INSERT, COMMIT_VERSION_COL, Key


def collapse_history(feed: DataFrame, key: Key, cutoff: int) -> DataFrame:
    """Replace the commits up to ``cutoff`` with one insert per key that was live at that version.

    Each insert keeps the version and timestamp of the key's last write. Later commits are unchanged.
    """
    expired_changes = filter_effective_changes(
        changes_between(feed, None, cutoff)
    ).withColumn(CHANGE_TYPE_COL, F.when(is_delete(), DELETE).otherwise(INSERT))
    baseline = get_latest_change_per_key(expired_changes, key).filter(~is_delete())
    return changes_between(feed, cutoff + 1).union(baseline)


def purge_deleted_keys(feed: DataFrame, key: Key, cutoff: int) -> DataFrame:
    """Remove all rows for keys that were deleted at or before ``cutoff`` and never reinserted."""
    last_delete = F.col("_last_delete")
    last_write = F.col("_last_write")
    deleted_keys = (
        filter_effective_changes(feed)
        .groupBy(*key.columns)
        .agg(
            F.max(F.when(is_delete(), F.col(COMMIT_VERSION_COL))).alias("_last_delete"),
            F.max(F.when(~is_delete(), F.col(COMMIT_VERSION_COL))).alias("_last_write"),
        )
        .filter(
            (last_delete <= cutoff) & (last_write.isNull() | (last_write < last_delete))
        )
    )
    return salted_join(
        feed, deleted_keys.select(*key.columns), key.columns, "left_anti"
    )
