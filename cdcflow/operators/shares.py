"""Operators for shared tables with one schema, identified by ``table_id`` and versioned separately."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import is_delete, latest_change_agg
from cdcflow.functions.compare import to_comparable
from cdcflow.operators.compaction import get_live_rows
from cdcflow.operators.feed import filter_effective_changes
from cdcflow.operators.grouping import group_by_key
from cdcflow.operators.joins import broadcast_if_small
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    DELETE,
    FEED_TIMESTAMP_COL,
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    INSERT,
    RECIPIENT_COL,
    ROW_VERSION_COL,
    TABLE_ID_COL,
    UPDATE,
    COMMIT_VERSION_COL,
    Key,
)


def get_granted_tables(grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per recipient, share and table that the share grants read access to."""
    return grants.join(with_full_names(catalog), "share_name")


def with_full_names(catalog: DataFrame) -> DataFrame:
    """Add ``full_name``, the fully qualified ``share.schema.table`` name that recipients use."""
    return catalog.withColumn(
        "full_name", F.concat_ws(".", "share_name", "schema_name", "table_name")
    )


def list_recipient_tables(
    grants: DataFrame, catalog: DataFrame, feed: DataFrame, key: Key
) -> DataFrame:
    """List each recipient's readable tables, with the ``current_rows`` a full refresh would fetch."""
    row_counts = (
        get_live_rows(
            feed.select(*key.columns, *key.tiebreak, FEED_TYPE_COL, FEED_VERSION_COL),
            key,
        )
        .groupBy(TABLE_ID_COL)
        .agg(F.count("*").alias("current_rows"))
    )
    return (
        get_granted_tables(grants, catalog)
        .join(row_counts, TABLE_ID_COL, "left")
        .fillna(0, ["current_rows"])
        .select(RECIPIENT_COL, "full_name", TABLE_ID_COL, "with_feed", "current_rows")
    )


def get_high_water_marks(replicas: DataFrame) -> DataFrame:
    """Return the high-water ``mark`` of each table with replica rows; 0 if all versions are null."""
    return replicas.groupBy(TABLE_ID_COL).agg(
        F.coalesce(F.max(ROW_VERSION_COL), F.lit(0)).alias("mark")
    )


def get_sync_positions(feed: DataFrame, replicas: DataFrame) -> DataFrame:
    """Return each table's replica ``mark`` and its feed's ``first_version`` and ``head_version``.

    Each value is null if the corresponding replica or feed has no versions.
    """
    return (
        feed.select(TABLE_ID_COL, FEED_VERSION_COL)
        .unionByName(
            replicas.select(TABLE_ID_COL, ROW_VERSION_COL), allowMissingColumns=True
        )
        .groupBy(TABLE_ID_COL)
        .agg(
            F.max(ROW_VERSION_COL).alias("mark"),
            F.min(FEED_VERSION_COL).alias("first_version"),
            F.max(FEED_VERSION_COL).alias("head_version"),
        )
    )


def filter_changes_from_marks(feed: DataFrame, marks: Mapping[int, int]) -> DataFrame:
    """Return the given tables' feed rows at or after their marks, using predicate pushdown."""
    predicates = [
        (F.col(TABLE_ID_COL) == table_id) & (F.col(FEED_VERSION_COL) >= mark)
        for table_id, mark in marks.items()
    ]
    return feed.filter(reduce(operator.or_, predicates, F.lit(False)))


def compute_sync_lag(
    catalog: DataFrame, feed: DataFrame, replicas: DataFrame, key: Key
) -> DataFrame:
    """Return each shared table's high-water mark, feed head version and sync backlog.

    ``sync_state`` is ``behind``, ``current``, ``ahead`` (the provider reset its versions) or
    ``no_feed``. The feed is scanned once, and rows up to the mark add nothing to the shuffle.
    """
    marks = broadcast_if_small(get_high_water_marks(replicas))
    mark = F.coalesce("mark", F.lit(0))
    head_version = F.col("head_version")
    is_pending = F.col(FEED_VERSION_COL) > mark
    backlog = (
        feed.join(marks, TABLE_ID_COL, "left")
        .groupBy(TABLE_ID_COL)
        .agg(
            F.max(FEED_VERSION_COL).alias("head_version"),
            F.count_if(is_pending).alias("pending_rows"),
            F.count_distinct(F.when(is_pending, F.struct(*key.columns))).alias(
                "pending_keys"
            ),
            F.min(F.when(is_pending, F.col(FEED_TIMESTAMP_COL))).alias(
                "oldest_pending"
            ),
        )
    )
    sync_state = (
        F.when(head_version.isNull(), "no_feed")
        .when(mark < head_version, "behind")
        .when(mark == head_version, "current")
        .otherwise("ahead")
    )
    return (
        with_full_names(catalog)
        .join(marks, TABLE_ID_COL, "left")
        .join(backlog, TABLE_ID_COL, "left")
        .select(
            "share_name",
            TABLE_ID_COL,
            "full_name",
            mark.alias("mark"),
            head_version,
            F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
            F.coalesce("pending_keys", F.lit(0)).alias("pending_keys"),
            "oldest_pending",
            sync_state.alias("sync_state"),
        )
    )


def compute_repair_changes(feed: DataFrame, replicas: DataFrame, key: Key) -> DataFrame:
    """Return the change set that reconciles each replica with its feed as of its high-water mark.

    Tables with no feed rows up to the mark are skipped. Both sides are compared in one aggregation:
    a key's replica rows all equal the expected row if and only if their min and max do.
    """
    payload_columns = key.payload(replicas)
    mark = F.coalesce("mark", F.lit(0))
    verifiable_tables = broadcast_if_small(
        get_sync_positions(feed, replicas)
        .filter(F.col("first_version") <= mark)
        .select(TABLE_ID_COL, mark.alias("_mark"))
    )
    feed_states = (
        filter_effective_changes(feed)
        .join(verifiable_tables, TABLE_ID_COL)
        .filter(F.col(COMMIT_VERSION_COL) <= F.col("_mark"))
        .withColumn("_state", F.when(~is_delete(), F.struct(*payload_columns)))
    )
    payload_type = feed_states.schema["_state"].dataType
    replica_states = replicas.join(verifiable_tables, TABLE_ID_COL, "left_semi").select(
        *key.columns,
        to_comparable(F.struct(*payload_columns), payload_type).alias("_held"),
    )

    expected = to_comparable(F.col("_last._state"), payload_type)
    min_actual = F.col("_least")
    max_actual = F.col("_greatest")
    change_type = (
        F.when(expected.isNull(), F.when(min_actual.isNotNull(), DELETE))
        .when(min_actual.isNull(), INSERT)
        .when((min_actual != expected) | (max_actual != expected), UPDATE)
    )
    return (
        group_by_key(
            feed_states.unionByName(replica_states, allowMissingColumns=True),
            key.columns,
        )
        .agg(
            latest_change_agg(
                key, ["_state", COMMIT_VERSION_COL], F.col("_held").isNull()
            ).alias("_last"),
            F.min("_held").alias("_least"),
            F.max("_held").alias("_greatest"),
        )
        .select(
            *key.columns,
            change_type.alias(CHANGE_TYPE_COL),
            "_last._state.*",
            F.when(expected.isNotNull(), F.col("_last")[COMMIT_VERSION_COL]).alias(
                COMMIT_VERSION_COL
            ),
        )
        .filter(F.col(CHANGE_TYPE_COL).isNotNull())
    )


def fan_out_to_recipients(
    grants: DataFrame, catalog: DataFrame, df: DataFrame
) -> DataFrame:
    """Return each row of ``df`` once per recipient with access to its table through any share."""
    recipient_tables = (
        get_granted_tables(grants, catalog)
        .select(RECIPIENT_COL, TABLE_ID_COL)
        .distinct()
    )
    return df.join(broadcast_if_small(recipient_tables), TABLE_ID_COL).select(
        RECIPIENT_COL, *df.columns
    )
