"""Compact and deduplicate changes by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import is_delete, latest_change_agg
from cdcflow.functions.ranking import top_row_agg
from cdcflow.operators.feed import filter_effective_changes, normalize_changes
from cdcflow.operators.grouping import group_by_key
from cdcflow.operators.joins import salted_join
from cdcflow.schema import (
    DELETE,
    FEED_TYPE_COL,
    PREIMAGE,
    ROW_VERSION_COL,
    COMMIT_TIMESTAMP_COL,
    COMMIT_VERSION_COL,
    Key,
    data_columns,
)


def get_latest_change_per_key(changes_df: DataFrame, key: Key) -> DataFrame:
    """Return exactly one row per key: its latest change, which may be a delete.

    Changes with a null type are ignored. The result does not depend on row order or duplicates, so
    compacting subsets and then their union is equivalent to compacting everything at once.
    """
    non_key_cols = [name for name in changes_df.columns if name not in key.columns]
    valid_df = changes_df.filter(is_delete().isNotNull())
    return (
        group_by_key(valid_df, key.columns)
        .agg(latest_change_agg(key, non_key_cols).alias("_winner"))
        .select(*key.columns, "_winner.*")
        .select(*changes_df.columns)
    )


def get_earliest_changes_per_key(changes_df: DataFrame, key: Key) -> DataFrame:
    """Return all changes from each key's earliest commit version.

    Ties can be a large share of the feed, so this uses a join, which can be split across tasks,
    rather than a ranking window, which would send all of a key's rows to one task.
    """
    min_versions_df = changes_df.groupBy(*key.columns).agg(
        F.min(COMMIT_VERSION_COL).alias(COMMIT_VERSION_COL)
    )
    return salted_join(
        changes_df, min_versions_df, [*key.columns, COMMIT_VERSION_COL], "left_semi"
    )


def compact_changes(feed: DataFrame, key: Key) -> DataFrame:
    """Normalise a raw feed and compact it to one change per key, ready to merge."""
    return get_latest_change_per_key(normalize_changes(feed), key)


def get_latest_raw_changes(feed: DataFrame, key: Key) -> DataFrame:
    """Return each key's latest change with its raw type, without reading commit timestamps."""
    return get_latest_change_per_key(
        filter_effective_changes(feed).drop(COMMIT_TIMESTAMP_COL), key
    )


def to_replica_rows(changes_df: DataFrame) -> DataFrame:
    """Project the upserts in a change set to the replica schema."""
    return changes_df.filter(~is_delete()).select(
        *data_columns(changes_df), F.col(COMMIT_VERSION_COL).alias(ROW_VERSION_COL)
    )


def get_live_rows(feed: DataFrame, key: Key) -> DataFrame:
    """Reconstruct a keyed table's current rows from its raw feed, in the replica schema."""
    return to_replica_rows(get_latest_raw_changes(feed, key))


def get_live_rows_with_key_updates(feed: DataFrame, key: Key) -> DataFrame:
    """Like :func:`get_live_rows`, for a source whose updates may change the key.

    Every preimage is treated as a delete. In an ordinary update the postimage takes precedence;
    if the key changed, the delete removes the stale row under the old key.
    """
    return get_live_rows(feed.replace(PREIMAGE, DELETE, subset=[FEED_TYPE_COL]), key)


def dedupe_replica(replica_df: DataFrame, key: Key) -> DataFrame:
    """Keep the latest replica row per key, and count the dropped duplicates in ``removed_rows``."""
    non_key_cols = [name for name in replica_df.columns if name not in key.columns]
    latest_row = top_row_agg(non_key_cols, [ROW_VERSION_COL, *key.tiebreak])
    return (
        group_by_key(replica_df, key.columns)
        .agg(latest_row.alias("_kept"), (F.count("*") - 1).alias("removed_rows"))
        .select(*key.columns, "_kept.*", "removed_rows")
        .select(*replica_df.columns, "removed_rows")
    )
