"""Filter a change feed and normalise it for merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.schema import (
    CHANGE_TYPE_COL,
    FEED_TIMESTAMP_COL,
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    POSTIMAGE,
    PREIMAGE,
    ROW_VERSION_COL,
    COMMIT_TIMESTAMP_COL,
    UPDATE,
    COMMIT_VERSION_COL,
    Key,
)


def changes_between(
    feed: DataFrame, start: int | None = 0, end: int | None = None
) -> DataFrame:
    """Filter a raw feed to versions ``start`` to ``end``, both inclusive. None means unbounded."""
    if start is not None:
        feed = feed.filter(F.col(FEED_VERSION_COL) >= start)
    if end is not None:
        feed = feed.filter(F.col(FEED_VERSION_COL) <= end)
    return feed


def rename_change_columns(feed: DataFrame) -> DataFrame:
    """Strip the leading underscore from the feed's three metadata columns."""
    return feed.withColumnsRenamed(
        {
            FEED_TYPE_COL: CHANGE_TYPE_COL,
            FEED_VERSION_COL: COMMIT_VERSION_COL,
            FEED_TIMESTAMP_COL: COMMIT_TIMESTAMP_COL,
        }
    )


def drop_preimages(changes_df: DataFrame) -> DataFrame:
    """Drop update preimages and rows with a null change type."""
    return changes_df.filter(F.col(CHANGE_TYPE_COL) != PREIMAGE)


def normalize_change_type(changes_df: DataFrame) -> DataFrame:
    """Map the postimage change type to ``update``, leaving all other types unchanged."""
    change_type = F.col(CHANGE_TYPE_COL)
    return changes_df.withColumn(
        CHANGE_TYPE_COL, F.when(change_type == POSTIMAGE, UPDATE).otherwise(change_type)
    )


def filter_effective_changes(feed: DataFrame) -> DataFrame:
    """Return the feed rows that determine a key's next state, keeping their raw change types."""
    return drop_preimages(rename_change_columns(feed))


def normalize_changes(feed: DataFrame) -> DataFrame:
    """Convert a raw feed to a changelog of inserts, updates and deletes."""
    return normalize_change_type(filter_effective_changes(feed))


def preview(feed: DataFrame, key: Key, num_rows: int = 5) -> DataFrame:
    """Return the feed's first rows by version, key, type and values, numbered in ``row_no``."""
    sort_cols = [
        FEED_VERSION_COL,
        *key.columns,
        FEED_TYPE_COL,
        *key.tiebreak,
        FEED_TIMESTAMP_COL,
    ]
    head_df = feed.orderBy(*sort_cols).limit(num_rows)
    return head_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def get_max_value(df: DataFrame, column: str, default: int | None = None) -> int | None:
    """Return a column's maximum, or ``default`` if there are no rows or only nulls."""
    value = df.agg(F.max(column)).collect()[0][0]
    return default if value is None else value


def get_high_water_mark(replica_df: DataFrame) -> int:
    """Return the highest commit version in a replica, or 0. Syncs resume there, inclusively.

    Re-reading that commit picks up any rows missed by an earlier sync that saw only part of it.
    """
    return get_max_value(replica_df, ROW_VERSION_COL, default=0)


def get_distinct_versions(df: DataFrame, column: str = FEED_VERSION_COL) -> list[int]:
    """Return the distinct versions in ascending order, collecting only one integer per commit."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
