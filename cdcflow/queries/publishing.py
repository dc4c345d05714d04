"""Queries for the data a sender publishes: snapshots, captured change feeds and filtered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.operators.feed import get_max_value, rename_change_columns
from cdcflow.operators.snapshots import get_latest_snapshot, get_snapshot
from cdcflow.plans.sender import capture_snapshots, publish_filtered
from cdcflow.queries.sql import LATEST_SNAPSHOT, latest_origin_changes_sql
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY, SNAPSHOT_VERSION_COL, COMMIT_VERSION_COL
from cdcflow.sources.datasets import read_table
from cdcflow.sources.publication import Publication

CURRENT_SNAPSHOT_SQL = f"SELECT origin, amount FROM {LATEST_SNAPSHOT}"


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the source table."""
    return get_latest_snapshot(read_table(spark, data_dir, "source_snapshots"))


PUBLISHED_ROWS_SQL = f"""
SELECT 'changes' AS section, origin, amount, _change_type AS change_type,
       _commit_version AS commit_version, _commit_timestamp AS commit_timestamp
FROM change_feed
UNION ALL SELECT 'snapshot', origin, amount, NULL, snapshot_version, NULL FROM {LATEST_SNAPSHOT}"""


def publish_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot and its change feed, and return all rows a recipient can read."""
    workspace = Workspace(spark, data_dir)
    snapshots = workspace.read("source_snapshots")
    publication = Publication(spark, workspace.path("share"))
    version = get_max_value(snapshots, SNAPSHOT_VERSION_COL)
    publication.publish(
        get_snapshot(snapshots, version), version, workspace.change_feed()
    )

    published = publication.open()
    snapshot = published.snapshot.withColumn(
        COMMIT_VERSION_COL, F.lit(published.version).cast("long")
    )
    changes = rename_change_columns(published.feed.read())
    return changes.select(F.lit("changes").alias("section"), "*").unionByName(
        snapshot.withColumn("section", F.lit("snapshot")), allowMissingColumns=True
    )


CAPTURED_FEED_SQL = """
WITH keyed AS (
    SELECT origin, snapshot_version AS version, max(amount) AS amount
    FROM source_snapshots GROUP BY ALL),
versions AS (
    SELECT version, lead(version) OVER (ORDER BY version) AS next_version
    FROM (SELECT DISTINCT version FROM keyed)),
earlier AS (
    SELECT origin, next_version AS version, amount
    FROM keyed JOIN versions USING (version) WHERE next_version IS NOT NULL),
changes AS (
    SELECT n.*, if(o.version IS NULL, 'insert', 'update_postimage') AS kind
    FROM keyed n LEFT JOIN earlier o
      ON n.version = o.version AND n.origin IS NOT DISTINCT FROM o.origin
    WHERE o.version IS NULL OR n.amount IS DISTINCT FROM o.amount
    UNION ALL
    SELECT o.*, if(n.version IS NULL, 'delete', 'update_preimage')
    FROM earlier o LEFT JOIN keyed n
      ON n.version = o.version AND n.origin IS NOT DISTINCT FROM o.origin
    WHERE n.version IS NULL OR n.amount IS DISTINCT FROM o.amount)
SELECT origin, amount, kind AS _change_type, version AS _commit_version,
       commit_timestamp AS _commit_timestamp
FROM changes LEFT JOIN commit_history ON commit_version = version"""


def change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed by diffing consecutive full snapshots of the source table."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.new_feed()
    capture_snapshots(
        workspace.read("source_snapshots"),
        workspace.read("commit_history"),
        feed,
        ORIGIN_KEY,
    )
    return feed.read()


MIN_VISIBLE_AMOUNT = 1000

FILTERED_FEED_SQL = f"""
WITH steps AS (
    SELECT *, lag(shown) OVER (PARTITION BY origin ORDER BY commit_version) AS shown_before
    FROM (
        SELECT *, if(change_type <> 'delete' AND amount >= {MIN_VISIBLE_AMOUNT}, amount, NULL)
                  AS shown
        FROM {latest_origin_changes_sql(per="origin, _commit_version")}))
SELECT origin, coalesce(shown, shown_before) AS amount,
       CASE WHEN shown IS NULL THEN 'delete' WHEN shown_before IS NULL THEN 'insert'
            ELSE 'update' END AS change_type,
       commit_version
FROM steps WHERE shown IS NOT NULL OR shown_before IS NOT NULL"""


def filtered_share_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed for a recipient restricted to origins with an amount of at least 1000."""
    workspace = Workspace(spark, data_dir)
    shared_table = workspace.new_table("shared")
    row_filter = F.col("amount") >= MIN_VISIBLE_AMOUNT
    publish_filtered(
        workspace.read("change_feed"), ORIGIN_KEY, row_filter, shared_table
    )
    return shared_table.read()
