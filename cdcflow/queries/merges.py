"""Queries that apply the staged batch to the incremental replica using each merge strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow.operators import merge
from cdcflow.operators.compaction import get_latest_change_per_key
from cdcflow.plans.merges import (
    MergeFunction,
    merge_and_relay,
    merge_batch,
    merge_rejecting_ambiguous,
)
from cdcflow.queries.feeds import LATEST_STAGED_CHANGES_SQL
from cdcflow.queries.sql import IS_NEWER, literal_merge_sql, merged_replica_sql
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import (
    FEED_TIMESTAMP_COL,
    FEED_VERSION_COL,
    ORIGIN_KEY,
    COMMIT_TIMESTAMP_COL,
)

_BATCH = f"({LATEST_STAGED_CHANGES_SQL})"


def _build_merge_sql(
    update: str = "FALSE", delete: str = "FALSE", insert: str = "FALSE"
) -> str:
    return f"SELECT * FROM {merged_replica_sql(_BATCH, update=update, delete=delete, insert=insert)}"


GUARDED_MERGE_SQL = f"SELECT * FROM {merged_replica_sql(_BATCH)}"


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch into the replica, using a version guard to skip stale changes."""
    return _run_stored_merge(spark, data_dir, merge.merge_changes)


UPDATE_ONLY_SQL = _build_merge_sql(update=f"c.change_type = 'update' AND {IS_NEWER}")


def merge_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply newer updates to matching replica rows without inserting or deleting any."""
    return _run_stored_merge(spark, data_dir, merge.merge_updates)


DELETE_ONLY_SQL = _build_merge_sql(delete=f"c.change_type = 'delete' AND {IS_NEWER}")


def merge_delete_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove replica rows that match a delete with a newer version."""
    return _run_stored_merge(spark, data_dir, merge.merge_deletes)


INSERT_ONLY_SQL = _build_merge_sql(insert="c.change_type <> 'delete'")


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert origins missing from the replica, leaving existing rows unchanged."""
    return _run_stored_merge(spark, data_dir, merge.merge_inserts)


_IS_WRITE = "c.change_type IN ('insert', 'update')"
UPSERT_SQL = _build_merge_sql(update=_IS_WRITE, insert=_IS_WRITE)


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's inserts and updates into the replica, overwriting even newer rows."""
    return _run_stored_merge(spark, data_dir, merge.upsert_changes)


DELETE_BY_KEY_SQL = _build_merge_sql(delete="c.change_type = 'delete'")


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all replica rows for origins deleted in the batch, regardless of version."""
    return _run_stored_merge(spark, data_dir, merge.delete_by_key)


LITERAL_MERGE_SQL = f"SELECT * FROM {literal_merge_sql('staged_changes')}"


def merge_changes_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a plain SQL merge without deduplicating the batch, rejecting ambiguous matches."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    rejects = workspace.new_table("rejects")
    merge_rejecting_ambiguous(
        replica, workspace.read("staged_changes"), ORIGIN_KEY, rejects
    )
    return replica.read()


_OUTCOMES = f"""(
    SELECT c.origin, r.amount AS old_amount, r.latest_version, c.amount, c.commit_version,
           CASE WHEN c.change_type IS NULL THEN 'untouched'
                WHEN r.held IS NULL
                     THEN if(c.change_type = 'delete', 'unmatched_delete', 'inserted')
                WHEN NOT {IS_NEWER} THEN 'stale'
                ELSE if(c.change_type = 'delete', 'deleted', 'updated') END AS outcome
    FROM (SELECT *, TRUE AS held FROM sync_replica) r
    FULL JOIN {_BATCH} c ON r.origin IS NOT DISTINCT FROM c.origin)"""

MERGE_OUTCOME_COUNTS_SQL = f"""
SELECT listed.outcome, count(found.outcome) AS row_count
FROM (VALUES ('inserted'), ('updated'), ('deleted'), ('stale'), ('untouched'),
             ('unmatched_delete')) listed(outcome)
LEFT JOIN {_OUTCOMES} found ON listed.outcome = found.outcome
GROUP BY listed.outcome"""


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a guarded merge would insert, update, delete and skip, without writing."""
    workspace = Workspace(spark, data_dir)
    changes = get_latest_change_per_key(
        workspace.read("staged_changes").drop(COMMIT_TIMESTAMP_COL), ORIGIN_KEY
    )
    return merge.dry_run(workspace.read("sync_replica"), changes, ORIGIN_KEY)


RELAYED_CHANGES_SQL = f"""
WITH outcomes AS {_OUTCOMES}
SELECT origin, old_amount AS amount, latest_version,
       if(outcome = 'deleted', 'delete', 'update_preimage') AS _change_type
FROM outcomes WHERE outcome IN ('deleted', 'updated')
UNION ALL
SELECT origin, amount, commit_version, if(outcome = 'inserted', 'insert', 'update_postimage')
FROM outcomes WHERE outcome IN ('inserted', 'updated')"""


def merge_relay_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch into the replica and return the commit published to downstream recipients."""
    workspace = Workspace(spark, data_dir)
    relay_feed = workspace.new_feed("relay")
    merge_and_relay(
        workspace.table_from("sync_replica"),
        workspace.read("staged_changes"),
        ORIGIN_KEY,
        relay_feed,
    )
    return relay_feed.read().drop(FEED_VERSION_COL, FEED_TIMESTAMP_COL)


def _run_stored_merge(
    spark: SparkSession, data_dir: str, merge_fn: MergeFunction
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    merge_batch(replica, workspace.read("staged_changes"), ORIGIN_KEY, merge_fn)
    return replica.read()
