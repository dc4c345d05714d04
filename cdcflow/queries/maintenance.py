"""Queries that run maintenance operations on the stored change feed."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.compare import rows_checksum
from cdcflow.operators.feed import get_distinct_versions, get_max_value
from cdcflow.operators.snapshots import get_snapshot
from cdcflow.plans import maintenance
from cdcflow.queries.sql import (
    ORIGIN_PRECEDENCE,
    SIGNED_FEED,
    latest_origin_changes_sql,
)
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import (
    FEED_TIMESTAMP_COL,
    FEED_VERSION_COL,
    ORIGIN_KEY,
    SNAPSHOT_VERSION_COL,
)
from cdcflow.session import run_concurrently
from cdcflow.sources.feeds import StoredFeed

RETENTION_CUTOFF = 90

RETAINED_FEED_SQL = f"""
SELECT * FROM change_feed WHERE _commit_version > {RETENTION_CUTOFF}
UNION ALL
SELECT origin, amount, 'insert', _commit_version, _commit_timestamp FROM change_feed
WHERE _commit_version <= {RETENTION_CUTOFF} AND _change_type <> 'update_preimage'
QUALIFY _change_type <> 'delete' AND row_number() OVER (
    PARTITION BY origin ORDER BY {ORIGIN_PRECEDENCE}, _commit_timestamp DESC) = 1"""


def feed_retention_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with commits up to version 90 compacted to one insert per live origin."""
    feed = Workspace(spark, data_dir).change_feed()
    maintenance.apply_retention(feed, ORIGIN_KEY, RETENTION_CUTOFF)
    return feed.read()


PURGE_CUTOFF = 80

PURGED_FEED_SQL = f"""
SELECT * FROM change_feed f ANTI JOIN {latest_origin_changes_sql()} w
  ON f.origin IS NOT DISTINCT FROM w.origin
 AND w.change_type = 'delete' AND w.commit_version <= {PURGE_CUTOFF}"""


def purge_deleted_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge all feed rows for origins whose latest change is a delete at or before version 80."""
    feed = Workspace(spark, data_dir).change_feed()
    maintenance.purge_deleted(feed, ORIGIN_KEY, PURGE_CUTOFF)
    return feed.read()


RESTORED_VERSION = 100

COMPENSATING_COMMIT_SQL = f"""
SELECT origin, amount, if(net > 0, 'delete', 'insert') AS _change_type,
       (SELECT max(_commit_version) + 1 FROM change_feed) AS _commit_version
FROM (
    SELECT origin, amount, sum(sign) AS net, unnest(range(CAST(abs(sum(sign)) AS BIGINT)))
    FROM {SIGNED_FEED} WHERE _commit_version > {RESTORED_VERSION} GROUP BY origin, amount)"""


def restore_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return a compensating commit that restores the source's rows to version 100."""
    feed = Workspace(spark, data_dir).change_feed()
    return feed.read(start=maintenance.restore_version(feed, RESTORED_VERSION)).drop(
        FEED_TIMESTAMP_COL
    )


CORRECTING_COMMIT_SQL = f"""
WITH head AS (SELECT coalesce(max(_commit_version), 0) AS version FROM change_feed),
trusted AS (
    SELECT coalesce(max(snapshot_version), -1) AS version FROM source_snapshots
    WHERE snapshot_version <= (SELECT version FROM head)),
shortfall AS (
    SELECT origin, amount, 1 AS copies FROM source_snapshots
    WHERE snapshot_version = (SELECT version FROM trusted)
    UNION ALL
    SELECT origin, amount, -sign FROM {SIGNED_FEED}
    WHERE _commit_version <= (SELECT version FROM trusted))
SELECT origin, amount, if(net > 0, 'insert', 'delete') AS _change_type,
       (SELECT version FROM trusted) AS _commit_version
FROM (
    SELECT origin, amount, sum(copies) AS net, unnest(range(CAST(abs(sum(copies)) AS BIGINT)))
    FROM shortfall GROUP BY origin, amount)"""


def feed_correcting_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for missing or duplicated feed rows, stored in a separate table.

    Reconciles against the latest snapshot at or before the feed's head and warns about later ones.
    """
    workspace = Workspace(spark, data_dir)
    feed = workspace.change_feed()
    snapshots = workspace.read("source_snapshots")
    head_version = feed.head() or 0
    versions = get_distinct_versions(snapshots, SNAPSHOT_VERSION_COL)
    if newer_versions := [version for version in versions if version > head_version]:
        warnings.warn(
            f"snapshots {newer_versions} are beyond the feed, which ends at {head_version}",
            stacklevel=2,
        )
    version = max(set(versions) - set(newer_versions), default=-1)
    corrections = workspace.new_table("fixes")
    maintenance.correct_from_snapshot(
        feed, get_snapshot(snapshots, version), version, corrections
    )
    return corrections.read().drop(FEED_TIMESTAMP_COL)


def compact_streamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, row count and checksum ``before`` and ``after`` small-file compaction.

    The feed starts with one folder per commit, as written by a stream. The sender writes the last
    commit concurrently with compaction, and it is reported as ``meanwhile``. The ``before`` row
    simulates a recipient that opens the feed before compaction but only reads it afterwards.
    """
    workspace = Workspace(spark, data_dir)
    changes = workspace.read("change_feed")
    last_version = get_max_value(changes, FEED_VERSION_COL, default=0)
    feed = StoredFeed(spark, workspace.path("feed"), versions_per_folder=1)
    feed.create(changes.schema)
    feed.commit(changes.hint("rebalance", FEED_VERSION_COL), through=last_version - 1)

    uncompacted_state = feed.current()
    uncompacted_df = feed.read()
    run_concurrently(
        spark,
        lambda: maintenance.compact_files(feed, as_of=uncompacted_state),
        lambda: feed.commit(changes, through=last_version),
    )
    return (
        _summarize_feed("before", uncompacted_df)
        .union(_summarize_feed("after", feed.read(end=last_version - 1)))
        .union(_summarize_feed("meanwhile", feed.read(start=last_version)))
    )


def _summarize_feed(stage: str, df: DataFrame) -> DataFrame:
    return df.withColumn("_file", F.input_file_name()).select(
        F.lit(stage).alias("stage"),
        F.count_distinct("_file").alias("files"),
        F.count("*").alias("feed_rows"),
        F.min(FEED_VERSION_COL).alias("first_version"),
        F.max(FEED_VERSION_COL).alias("last_version"),
        rows_checksum(df.columns).alias("checksum"),
    )
