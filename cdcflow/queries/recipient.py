"""Queries that set up, refresh, sync and rebuild a recipient's replicas of the traffic table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.audits.replicas import compute_range_checksums
from cdcflow.functions.changes import to_exact_decimal
from cdcflow.operators.compaction import get_live_rows_with_key_updates
from cdcflow.operators.feed import get_max_value
from cdcflow.operators.multiset import replay_without_key
from cdcflow.operators.snapshots import get_latest_snapshot, get_snapshot
from cdcflow.plans import recipient
from cdcflow.plans.catch_up import catch_up
from cdcflow.queries.feeds import NORMALIZED_CHANGES_SQL
from cdcflow.queries.sql import (
    IS_NEWER,
    LATEST_SNAPSHOT,
    ORIGIN_PRECEDENCE,
    REPLICA_HIGH_WATER_MARK,
    SIGNED_FEED,
    literal_merge_sql,
    live_origins,
    merged_replica_sql,
    latest_origin_changes_sql,
)
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY, ROW_VERSION_COL, SNAPSHOT_VERSION_COL
from cdcflow.session import run_concurrently
from cdcflow.sources.tables import PartitionedTable, StoredTable

_BACKLOG = latest_origin_changes_sql(f"_commit_version >= {REPLICA_HIGH_WATER_MARK}")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the full-refresh replica with the latest snapshot and return its rows."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("refresh_replica")
    recipient.full_refresh(
        get_latest_snapshot(workspace.read("source_snapshots")), replica
    )
    return replica.read()


NUM_KEY_RANGES = 32


def refresh_changed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the replica's key ranges whose checksums differ from the published table's.

    Both tables are first partitioned by key range, which would normally be a one-time setup step.
    """
    workspace = Workspace(spark, data_dir)
    key_range = F.pmod(F.xxhash64(F.substring("origin", 1, 2)), F.lit(NUM_KEY_RANGES))
    published, replica = (
        PartitionedTable(
            spark, workspace.path(name), ["key_range"], {"key_range": key_range}
        )
        for name in ("published", "copy")
    )
    run_concurrently(
        spark,
        lambda: published.overwrite(
            get_latest_snapshot(workspace.read("source_snapshots"))
        ),
        lambda: replica.overwrite(workspace.read("refresh_replica")),
    )
    recipient.refresh_ranges(
        published, compute_range_checksums(published.read(), key_range), replica
    )
    return replica.read()


SYNCED_REPLICA_SQL = f"SELECT * FROM {merged_replica_sql(_BACKLOG)}"


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replica from its high-water mark using a version-guarded merge."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    recipient.incremental_sync(workspace.change_feed(), replica, ORIGIN_KEY)
    return replica.read()


FIRST_SYNC_END_VERSION = 100

_FIRST_BACKLOG = latest_origin_changes_sql(
    f"_commit_version BETWEEN {REPLICA_HIGH_WATER_MARK} AND {FIRST_SYNC_END_VERSION}"
)
_SECOND_BACKLOG = latest_origin_changes_sql(
    "_commit_version >= (SELECT coalesce(max(latest_version), 0) FROM synced)"
)
REPLICA_AFTER_EACH_STAGE_SQL = f"""
WITH synced AS {merged_replica_sql(_FIRST_BACKLOG)}
SELECT 'first' AS stage, * FROM synced
UNION ALL SELECT 'second', * FROM {merged_replica_sql(_SECOND_BACKLOG, "synced")}
UNION ALL SELECT 'rebuilt', * FROM {live_origins("_commit_version >= 0")}"""


def catalog_sync_and_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a catalog replica with SQL after each of two syncs and after a full rebuild."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.new_catalog_table("replica")
    staging = workspace.new_catalog_table("staging")
    feed, stage_dfs = workspace.change_feed(), []

    def record_stage(stage: str) -> None:
        stage_dfs.append(spark.sql(f"SELECT '{stage}' AS stage, * FROM {replica.name}"))

    replica.overwrite(workspace.read("sync_replica"))
    for stage, end_version in (("first", FIRST_SYNC_END_VERSION), ("second", None)):
        recipient.incremental_sync(
            feed, replica, ORIGIN_KEY, staging=staging, through=end_version
        )
        record_stage(stage)
    recipient.rebuild_replica(feed, staging, replica, ORIGIN_KEY)
    record_stage("rebuilt")
    return reduce(DataFrame.union, stage_dfs)


SYNC_CONFLICTS_SQL = f"""
WITH held AS (
    SELECT *, TRUE AS is_held FROM sync_replica
    QUALIFY row_number() OVER (
        PARTITION BY origin ORDER BY latest_version DESC NULLS LAST, amount DESC NULLS LAST) = 1),
upcoming AS (
    SELECT f.*, is_held, h.amount AS held_amount,
           _change_type IN ('delete', 'update_preimage') AS is_before
    FROM change_feed f LEFT JOIN held h ON f.origin IS NOT DISTINCT FROM h.origin
    WHERE _change_type IS NOT NULL AND _commit_version >= {REPLICA_HIGH_WATER_MARK}
      AND coalesce(_commit_version > latest_version, TRUE)
    QUALIFY rank() OVER (PARTITION BY f.origin ORDER BY _commit_version) = 1)
SELECT origin,
       CASE WHEN is_held IS NULL THEN if(
                bool_or(_change_type IN ('update_preimage', 'update_postimage')),
                'update_missing', NULL)
            WHEN bool_and(_change_type = 'insert') THEN 'insert_exists'
            WHEN bool_and(amount IS DISTINCT FROM held_amount) FILTER (is_before)
                THEN 'amount_differs' END AS "conflict",
       _commit_version AS commit_version, held_amount,
       max(amount) FILTER (is_before) AS expected_amount
FROM upcoming GROUP BY origin, is_held, _commit_version, held_amount
HAVING "conflict" IS NOT NULL"""


def sync_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origins where the next sync would overwrite a local edit or mask a missed change."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    conflicts = workspace.new_table("conflicts")
    recipient.check_conflicts(workspace.change_feed(), replica, ORIGIN_KEY, conflicts)
    return conflicts.read()


_IS_WRITE = "c.change_type IN ('insert', 'update_postimage')"
UNGUARDED_REPLICA_SQL = "SELECT * FROM " + merged_replica_sql(
    _BACKLOG, update=_IS_WRITE, delete="c.change_type = 'delete'", insert=_IS_WRITE
)


def incremental_sync_unguarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replica from its high-water mark without checking row versions."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    recipient.unguarded_sync(workspace.change_feed(), replica, ORIGIN_KEY)
    return replica.read()


OLDEST_FIRST_REPLICA_SQL = "SELECT * FROM " + literal_merge_sql(f"""(
    SELECT * FROM ({NORMALIZED_CHANGES_SQL}) WHERE commit_version >= {REPLICA_HIGH_WATER_MARK}
    QUALIFY rank() OVER (PARTITION BY origin ORDER BY commit_version) = 1)""")


def incremental_sync_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each origin's earliest changes in the backlog using a plain SQL merge."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    recipient.oldest_first_sync(workspace.change_feed(), replica, ORIGIN_KEY)
    return replica.read()


REPLICA_WITH_TOMBSTONES_SQL = f"""
WITH backlog AS {_BACKLOG}
SELECT r.origin,
       if({IS_NEWER} AND c.change_type <> 'delete', c.amount, r.amount) AS amount,
       greatest(r.latest_version, c.commit_version) AS latest_version,
       coalesce({IS_NEWER} AND c.change_type = 'delete', FALSE) AS is_deleted
FROM sync_replica r LEFT JOIN backlog c ON r.origin IS NOT DISTINCT FROM c.origin
UNION ALL
SELECT origin, amount, commit_version, change_type = 'delete'
FROM backlog c ANTI JOIN sync_replica r ON r.origin IS NOT DISTINCT FROM c.origin"""


def soft_delete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the replica, keeping deleted origins as tombstones."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    recipient.soft_delete_sync(workspace.change_feed(), replica, ORIGIN_KEY)
    return replica.read()


REBUILT_REPLICA_SQL = f"SELECT * FROM {live_origins('_commit_version >= 0')}"


def replica_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the replica from scratch by replaying the entire feed through a staging table."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.table_from("sync_replica")
    recipient.rebuild_replica(
        workspace.change_feed(), workspace.new_table("staging"), replica, ORIGIN_KEY
    )
    return replica.read()


_SUMMARY_AGGREGATES = "count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 0))"
REPLICA_STAGES_SQL = f"""
SELECT * FROM (
    SELECT 'setup', 'incremental', {_SUMMARY_AGGREGATES}, coalesce(max(latest_version), 0) FROM sync_replica
    UNION ALL SELECT 'setup', 'full', {_SUMMARY_AGGREGATES}, NULL FROM refresh_replica
    UNION ALL VALUES ('reset', 'incremental', 0, 0, 0), ('reset', 'full', 0, 0, NULL)
    UNION ALL SELECT 'reload', 'incremental', {_SUMMARY_AGGREGATES}, coalesce(max(latest_version), 0)
              FROM ({REBUILT_REPLICA_SQL})
    UNION ALL SELECT 'reload', 'full', {_SUMMARY_AGGREGATES}, NULL FROM {LATEST_SNAPSHOT}
) stages(stage, replica_kind, row_count, total_amount, mark)"""


def recipient_setup_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each replica's row count, total and high-water mark after setup, reset and reload."""
    workspace = Workspace(spark, data_dir)
    incremental_replica = workspace.table_from("sync_replica")
    full_replica = workspace.table_from("refresh_replica")
    summaries = []

    def record_stage(stage: str) -> None:
        summaries.append(_summarize_replica(stage, "incremental", incremental_replica))
        summaries.append(_summarize_replica(stage, "full", full_replica))

    recipient.setup_replicas(incremental_replica, full_replica)
    record_stage("setup")
    recipient.reset_replicas(incremental_replica, full_replica)
    record_stage("reset")
    feed = workspace.change_feed()
    snapshot = get_latest_snapshot(workspace.read("source_snapshots"))
    run_concurrently(
        spark,
        lambda: recipient.incremental_sync(feed, incremental_replica, ORIGIN_KEY),
        lambda: recipient.full_refresh(snapshot, full_replica),
    )
    record_stage("reload")
    return reduce(DataFrame.union, summaries)


BOOTSTRAPPED_REPLICA_SQL = "SELECT * FROM " + merged_replica_sql(
    latest_origin_changes_sql(
        "_commit_version > (SELECT coalesce(max(snapshot_version), 0) FROM source_snapshots)"
    ),
    replica=f"""(
    SELECT origin, max(amount) AS amount, snapshot_version AS latest_version
    FROM {LATEST_SNAPSHOT} GROUP BY ALL)""",
)


def bootstrap_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new replica from the latest snapshot, then apply later changes from the feed."""
    workspace = Workspace(spark, data_dir)
    snapshots = workspace.read("source_snapshots")
    replica = workspace.new_table("replica")
    version = get_max_value(snapshots, SNAPSHOT_VERSION_COL, default=0)
    snapshot = get_snapshot(snapshots, version)
    recipient.bootstrap_replica(
        snapshot, version, workspace.change_feed(), replica, ORIGIN_KEY
    )
    return replica.read()


REPLICA_WITH_KEY_CHANGES_SQL = """
SELECT origin, amount, _commit_version AS latest_version
FROM (SELECT *, _change_type IN ('delete', 'update_preimage') AS removes FROM change_feed)
WHERE removes IS NOT NULL
QUALIFY NOT removes AND row_number() OVER (
    PARTITION BY origin ORDER BY _commit_version DESC, removes, amount DESC NULLS LAST) = 1"""


def sync_with_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica that applies key updates, leaving no row under a renamed origin's old key."""
    workspace = Workspace(spark, data_dir)
    replica = workspace.new_table("replica")
    replica.overwrite(
        get_live_rows_with_key_updates(workspace.read("change_feed"), ORIGIN_KEY)
    )
    return replica.read()


KEYLESS_TABLE_SQL = f"""
SELECT origin, amount FROM (
    SELECT origin, amount, unnest(range(CAST(sum(sign) AS BIGINT)))
    FROM {SIGNED_FEED} GROUP BY origin, amount)"""


def keyless_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the source's rows, including duplicates, from the feed without assuming a key."""
    workspace = Workspace(spark, data_dir)
    table = workspace.new_table("replica")
    table.overwrite(replay_without_key(workspace.read("change_feed")))
    return table.read()


COMMITS_PER_STEP = 25

CATCH_UP_LOG_SQL = f"""
WITH numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY _commit_version) - 1) // {COMMITS_PER_STEP} + 1 AS step
    FROM change_feed),
steps AS (
    SELECT step, min(_commit_version) AS first_version, max(_commit_version) AS last_version
    FROM numbered GROUP BY step),
winners AS (
    SELECT origin, step, _commit_version AS version, _change_type <> 'delete' AS live
    FROM numbered WHERE _change_type <> 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY origin, step ORDER BY {ORIGIN_PRECEDENCE}) = 1),
spans AS (
    SELECT *, lag(live, 1, FALSE) OVER own AS was_live, lead(step) OVER own AS next_step
    FROM winners WINDOW own AS (PARTITION BY origin ORDER BY step))
SELECT CAST(s.step AS INTEGER) AS round_no, first_version, last_version,
       count(*) FILTER (w.step = s.step AND live AND NOT was_live) AS inserted,
       count(*) FILTER (w.step = s.step AND live AND was_live) AS updated,
       count(*) FILTER (w.step = s.step AND NOT live AND was_live) AS deleted,
       count(*) FILTER (live) AS replica_rows,
       coalesce(max(version) FILTER (live), 0) AS mark
FROM steps s LEFT JOIN spans w ON w.step <= s.step AND coalesce(w.next_step > s.step, TRUE)
GROUP BY s.step, first_version, last_version"""


def catch_up_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an empty replica to the feed's head in batches of 25 commits and return the log."""
    workspace = Workspace(spark, data_dir)
    return catch_up(
        workspace.change_feed(),
        workspace.new_table("replica"),
        ORIGIN_KEY,
        COMMITS_PER_STEP,
    )


DEDUPED_REPLICA_SQL = """
SELECT *, count(*) OVER (PARTITION BY origin) - 1 AS removed_rows FROM sync_replica
QUALIFY row_number() OVER (
    PARTITION BY origin ORDER BY latest_version DESC NULLS LAST, amount DESC NULLS LAST) = 1"""


def replica_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replica and return each origin's latest row with its removed-row count."""
    replica = Workspace(spark, data_dir).table_from("sync_replica")
    return recipient.remove_duplicates(replica, ORIGIN_KEY)


def _summarize_replica(
    stage: str, replica_kind: str, replica: StoredTable
) -> DataFrame:
    df = replica.read()
    high_water_mark = (
        F.coalesce(F.max(ROW_VERSION_COL), F.lit(0))
        if ROW_VERSION_COL in df.columns
        else F.lit(None)
    )
    return df.select(
        F.lit(stage).alias("stage"),
        F.lit(replica_kind).alias("replica_kind"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(to_exact_decimal("amount")), F.lit(0)).alias("total_amount"),
        high_water_mark.cast("long").alias("mark"),
    )
