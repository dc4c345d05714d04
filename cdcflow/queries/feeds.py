"""Queries for each step of change feed processing, from raw rows to one change per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow.operators import compaction, feed
from cdcflow.plans.recipient import stage_changes
from cdcflow.queries.sql import REPLICA_HIGH_WATER_MARK
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY
from cdcflow.sources.datasets import read_table
from cdcflow.sources.frames import create_local_df

START_VERSION = 60

FEED_FROM_VERSION_SQL = (
    f"SELECT * FROM change_feed WHERE _commit_version >= {START_VERSION}"
)


def change_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw changes from version 60 (inclusive) to the feed's head."""
    return feed.changes_between(
        read_table(spark, data_dir, "change_feed"), start=START_VERSION
    )


FEED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (
           ORDER BY _commit_version, origin NULLS FIRST, _change_type NULLS FIRST,
                    amount NULLS FIRST, _commit_timestamp) AS INTEGER) AS row_no, *
FROM change_feed QUALIFY row_no <= 5"""


def change_feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five changes in the feed."""
    return feed.preview(read_table(spark, data_dir, "change_feed"), ORIGIN_KEY)


RENAMED_FEED_SQL = """
SELECT origin, amount, _change_type AS change_type, _commit_version AS commit_version,
       _commit_timestamp AS commit_timestamp
FROM change_feed"""


def rename_change_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the feed's CDC metadata columns to the names used by merges."""
    return feed.rename_change_columns(read_table(spark, data_dir, "change_feed"))


WITHOUT_PREIMAGES_SQL = f"{RENAMED_FEED_SQL} WHERE _change_type <> 'update_preimage'"


def drop_preimages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop update preimages and rows with a null change type from the renamed feed."""
    return feed.drop_preimages(rename_change_columns(spark, data_dir))


NORMALIZED_CHANGES_SQL = f"""
SELECT * REPLACE (if(change_type = 'update_postimage', 'update', change_type) AS change_type)
FROM ({WITHOUT_PREIMAGES_SQL})"""


def changes_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the feed into a changelog of inserts, updates and deletes."""
    return feed.normalize_changes(read_table(spark, data_dir, "change_feed"))


EARLIEST_CHANGES_SQL = f"""
SELECT * FROM ({NORMALIZED_CHANGES_SQL})
QUALIFY rank() OVER (PARTITION BY origin ORDER BY commit_version) = 1"""


def earliest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest change per origin, including ties."""
    return compaction.get_earliest_changes_per_key(
        changes_normalized(spark, data_dir), ORIGIN_KEY
    )


_LATEST_PER_ORIGIN = """
QUALIFY row_number() OVER (
    PARTITION BY origin
    ORDER BY commit_version DESC, change_type = 'delete', amount DESC NULLS LAST,
             change_type DESC, commit_timestamp DESC) = 1"""

LATEST_STAGED_CHANGES_SQL = f"""
SELECT * FROM staged_changes WHERE change_type IS NOT NULL {_LATEST_PER_ORIGIN}"""


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged batch to the latest change per origin for merging."""
    staged = read_table(spark, data_dir, "staged_changes")
    return compaction.get_latest_change_per_key(staged, ORIGIN_KEY)


LATEST_CHANGES_SQL = f"SELECT * FROM ({NORMALIZED_CHANGES_SQL}) {_LATEST_PER_ORIGIN}"


def stage_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest change per origin from the entire feed, including deletes."""
    workspace = Workspace(spark, data_dir)
    return stage_changes(
        workspace.change_feed(), workspace.new_table("staging"), ORIGIN_KEY, start=None
    )


HIGH_WATER_MARK_SQL = f"SELECT {REPLICA_HIGH_WATER_MARK} AS mark"


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the high-water ``mark`` where the next incremental sync starts."""
    mark = feed.get_high_water_mark(read_table(spark, data_dir, "sync_replica"))
    return create_local_df(spark, [(mark,)], "mark long")


PENDING_CHANGES_SQL = f"""
SELECT * FROM ({NORMALIZED_CHANGES_SQL})
WHERE commit_version >= {REPLICA_HIGH_WATER_MARK} {_LATEST_PER_ORIGIN}"""


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next sync's changes: the latest per origin from the high-water mark onward."""
    mark = feed.get_high_water_mark(read_table(spark, data_dir, "sync_replica"))
    backlog = feed.changes_between(
        read_table(spark, data_dir, "change_feed"), start=mark
    )
    return compaction.compact_changes(backlog, ORIGIN_KEY)
