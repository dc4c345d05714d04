"""Operators that select and diff full table snapshots, identified by ``snapshot_version``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.changes import change_images
from cdcflow.functions.compare import is_distinct_from
from cdcflow.functions.ranking import top_row_agg
from cdcflow.operators.grouping import group_by_key
from cdcflow.schema import (
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    SNAPSHOT_VERSION_COL,
    Key,
    data_columns,
)
from cdcflow.sources.frames import create_local_df


def get_snapshot(snapshots: DataFrame, version: Column | int | None) -> DataFrame:
    """Return the snapshot with the given version, or an empty DataFrame if there is none."""
    return snapshots.filter(F.col(SNAPSHOT_VERSION_COL) == version).drop(
        SNAPSHOT_VERSION_COL
    )


def get_latest_snapshot(
    snapshots: DataFrame, up_to: Column | int | None = None
) -> DataFrame:
    """Return the latest snapshot, optionally limited to versions at or below ``up_to``."""
    version = F.col(SNAPSHOT_VERSION_COL)
    eligible = snapshots if up_to is None else snapshots.filter(version <= up_to)
    return get_snapshot(snapshots, eligible.select(F.max(version)).scalar())


def dedupe_by_key(df: DataFrame, key: Key) -> DataFrame:
    """Deduplicate on a key the source does not enforce, keeping the row with the highest tiebreak."""
    non_key_columns = [name for name in df.columns if name not in key.columns]
    return (
        group_by_key(df, key.columns)
        .agg(top_row_agg(non_key_columns, key.tiebreak).alias("_row"))
        .select(*key.columns, "_row.*")
        .select(*df.columns)
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: Key) -> DataFrame:
    """Return the changes, labeled by ``_change_type``, that turn ``old`` into ``new``."""
    snapshots = old.withColumn(SNAPSHOT_VERSION_COL, F.lit(0)).unionByName(
        new.withColumn(SNAPSHOT_VERSION_COL, F.lit(1))
    )
    return capture_changes(snapshots, key, versions=[1], previous=0).drop(
        FEED_VERSION_COL
    )


def capture_changes(
    snapshots: DataFrame, key: Key, versions: Sequence[int], previous: int | None = None
) -> DataFrame:
    """Generate one commit of feed rows for each of the ascending snapshot ``versions``.

    Each snapshot is diffed against its predecessor, and the first against ``previous`` or an
    empty table. A row is the after image in its own commit and the before image in the next, so
    any number of snapshots needs only one scan and one pre-aggregated shuffle.
    """
    image_mappings = [(version, version, True) for version in versions]
    image_mappings += [
        (old, new, False)
        for old, new in pairwise([previous, *versions])
        if old is not None
    ]
    mapping_schema = (
        f"{SNAPSHOT_VERSION_COL} long, {FEED_VERSION_COL} long, _is_after boolean"
    )
    payload_columns = key.payload(snapshots)
    is_after = F.col("_is_after")
    images = snapshots.filter(
        F.col(SNAPSHOT_VERSION_COL).isin([mapping[0] for mapping in image_mappings])
    ).join(
        create_local_df(snapshots.sparkSession, image_mappings, mapping_schema),
        SNAPSHOT_VERSION_COL,
    )
    states = group_by_key(images, [*key.columns, FEED_VERSION_COL]).agg(
        top_row_agg(payload_columns, key.tiebreak, ~is_after).alias("_before"),
        top_row_agg(payload_columns, key.tiebreak, is_after).alias("_after"),
    )
    return _to_feed_rows(states, key).select(
        *data_columns(snapshots), FEED_TYPE_COL, FEED_VERSION_COL
    )


def upserts_as_changes(table: DataFrame, upserts: DataFrame, key: Key) -> DataFrame:
    """Convert keyed ``upserts``, each with a ``_commit_version``, into feed rows.

    ``table`` is the initial state, with one row per key. A new key produces an insert, changed
    values for an existing key produce an update, and unchanged values produce no rows.
    """
    version_window = Window.partitionBy(*key.columns).orderBy(
        F.asc_nulls_first(FEED_VERSION_COL)
    )
    states = (
        dedupe_by_key(upserts, key.per(FEED_VERSION_COL))
        .unionByName(table, allowMissingColumns=True)
        .withColumn("_after", F.struct(*key.payload(table)))
        .withColumn("_before", F.lag("_after").over(version_window))
        .filter(F.col(FEED_VERSION_COL).isNotNull())
    )
    return _to_feed_rows(states, key).select(
        *data_columns(table), FEED_TYPE_COL, FEED_VERSION_COL
    )


def _to_feed_rows(states: DataFrame, key: Key) -> DataFrame:
    before, after = F.col("_before"), F.col("_after")
    images = change_images(
        before, after, is_distinct_from(before, after, states.schema["_after"].dataType)
    )
    return states.select(*key.columns, FEED_VERSION_COL, F.inline(images)).select(
        *key.columns, "image.*", FEED_TYPE_COL, FEED_VERSION_COL
    )
