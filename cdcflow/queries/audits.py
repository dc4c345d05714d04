"""Exact data quality checks for the traffic table's feed, snapshots and replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.audits import feeds, keys, replicas
from cdcflow.operators.feed import get_high_water_mark
from cdcflow.operators.snapshots import get_latest_snapshot
from cdcflow.queries.sql import REPLICA_HIGH_WATER_MARK, SIGNED_FEED
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY, ROUTE_KEY
from cdcflow.session import run_concurrently
from cdcflow.sources.datasets import read_table

KEY_VIOLATIONS_SQL = """
SELECT snapshot_version, origin, count(*) AS row_count,
       count(DISTINCT [amount]) AS distinct_amounts
FROM source_snapshots GROUP BY snapshot_version, origin
HAVING count(*) > 1 OR coalesce(origin, '') = ''"""


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, null or empty origin keys in each snapshot."""
    violations = keys.find_key_violations(
        read_table(spark, data_dir, "source_snapshots"), ORIGIN_KEY
    )
    return violations.withColumnRenamed("distinct_values", "distinct_amounts")


def origin_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins in the feed that differ only in case, whitespace or Unicode normalization."""
    collisions = keys.find_normalized_key_collisions(
        read_table(spark, data_dir, "change_feed"), "origin"
    )
    return collisions.withColumnRenamed("row_count", "feed_rows")


FEED_PROBLEMS_SQL = f"""
WITH unknown AS (
    SELECT * FROM {SIGNED_FEED} r ANTI JOIN {SIGNED_FEED} w
      ON r.origin IS NOT DISTINCT FROM w.origin AND r.amount IS NOT DISTINCT FROM w.amount
     AND w.sign = 1 AND w._commit_version < r._commit_version
    WHERE r.sign = -1)
SELECT * FROM (
    SELECT origin, _commit_version, 'unknown_before', count(*) FROM unknown GROUP BY ALL
    UNION ALL
    SELECT origin, _commit_version, 'bad_type', count(*) FROM change_feed
    WHERE coalesce(_change_type, '')
          NOT IN ('insert', 'delete', 'update_preimage', 'update_postimage') GROUP BY ALL
    UNION ALL
    SELECT origin, _commit_version, 'unpaired', CAST(abs(sum(sign)) AS BIGINT) FROM {SIGNED_FEED}
    WHERE _change_type NOT IN ('insert', 'delete') GROUP BY ALL
    UNION ALL
    SELECT origin, _commit_version, 'repeated',
           count(*) - count(DISTINCT (amount, _change_type, _commit_timestamp))
    FROM change_feed GROUP BY ALL
) problems(origin, commit_version, problem, row_count)
WHERE row_count > 0"""


def feed_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unknown types, unpaired images, duplicates and orphan removals by origin and commit."""
    return feeds.find_integrity_violations(
        read_table(spark, data_dir, "change_feed"), ORIGIN_KEY
    )


COMMIT_METRICS_SQL = """
SELECT *, CAST(sum(inserts - deletes) OVER (ORDER BY commit_version) AS BIGINT) AS table_rows,
       feed_rows = 0 AND commit_kind NOT IN ('create', 'optimize') AS is_gap
FROM (
    SELECT coalesce(commit_version, _commit_version) AS commit_version, commit_kind,
           count(*) FILTER (_change_type = 'insert') AS inserts,
           count(*) FILTER (_change_type = 'update_postimage') AS updates,
           count(*) FILTER (_change_type = 'delete') AS deletes,
           count(_commit_version) AS feed_rows
    FROM commit_history FULL JOIN change_feed ON commit_version = _commit_version
    GROUP BY 1, 2)"""


def commit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change counts and table size per commit, and flag commits missing from the feed."""
    feed, commits = (
        read_table(spark, data_dir, t) for t in ("change_feed", "commit_history")
    )
    return feeds.compute_commit_metrics(feed, commits)


SNAPSHOT_MISMATCHES_SQL = f"""
SELECT snapshot_version, origin, amount, CAST(sum(exported) AS BIGINT) AS snapshot_copies,
       CAST(sum(replayed) AS BIGINT) AS feed_copies
FROM (
    SELECT snapshot_version, origin, amount, 1 AS exported, 0 AS replayed FROM source_snapshots
    UNION ALL
    SELECT snapshot_version, origin, amount, 0, sign
    FROM {SIGNED_FEED} JOIN (SELECT DISTINCT snapshot_version FROM source_snapshots)
      ON _commit_version <= snapshot_version)
GROUP BY ALL HAVING sum(exported) <> sum(replayed)"""


def feed_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that differ between each snapshot and the feed replayed up to its version."""
    feed, snapshots = (
        read_table(spark, data_dir, t) for t in ("change_feed", "source_snapshots")
    )
    return feeds.find_snapshot_mismatches(feed, snapshots)


_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(b.{name} IS DISTINCT FROM a.{name}, '{name}', NULL)"
    for name in ("amount", "fare", "carrier", "stops", "remark")
)
CHANGED_COLUMNS_SQL = f"""
SELECT DISTINCT b.table_id, b.origin, b.destination, b._commit_version AS commit_version,
       list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS changed_columns
FROM route_feed b JOIN route_feed a
  ON b.table_id = a.table_id AND b._commit_version = a._commit_version
 AND b.origin IS NOT DISTINCT FROM a.origin AND b.destination IS NOT DISTINCT FROM a.destination
WHERE b._change_type = 'update_preimage' AND a._change_type = 'update_postimage'"""


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each route update; the list is empty for no-op updates."""
    return feeds.changed_columns(read_table(spark, data_dir, "route_feed"), ROUTE_KEY)


REPLICA_FINDINGS_SQL = f"""
WITH source AS (
    SELECT origin, list([amount]) AS amounts FROM source_snapshots
    WHERE snapshot_version = (
        SELECT max(snapshot_version) FROM source_snapshots
        WHERE snapshot_version <= {REPLICA_HIGH_WATER_MARK})
    GROUP BY origin),
replica AS (SELECT origin, list([amount]) AS amounts FROM sync_replica GROUP BY origin)
SELECT coalesce(s.origin, r.origin) AS origin,
       CASE WHEN r.amounts IS NULL THEN 'missing' WHEN s.amounts IS NULL THEN 'extra'
            WHEN NOT list_has_all(s.amounts, r.amounts) THEN 'wrong_amount'
            WHEN len(r.amounts) > 1 THEN 'duplicated' END AS finding,
       coalesce(len(s.amounts), 0) AS source_rows, coalesce(len(r.amounts), 0) AS replica_rows
FROM source s FULL JOIN replica r ON s.origin IS NOT DISTINCT FROM r.origin
WHERE finding IS NOT NULL"""


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica by origin with the latest snapshot at or below its high-water mark."""
    replica = read_table(spark, data_dir, "sync_replica")
    snapshots = read_table(spark, data_dir, "source_snapshots")
    source = get_latest_snapshot(snapshots, up_to=get_high_water_mark(replica))
    return replicas.reconcile(source, replica, ORIGIN_KEY)


def copy_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and full-refresh replica checksums for each two-character origin prefix."""
    workspace = Workspace(spark, data_dir)
    source = get_latest_snapshot(workspace.read("source_snapshots"))
    replica = workspace.read("refresh_replica")
    source_checksums = workspace.new_table("source_checksums")
    replica_checksums = workspace.new_table("copy_checksums")
    key_range = F.substring("origin", 1, 2)
    run_concurrently(
        spark,
        lambda: source_checksums.overwrite(
            replicas.compute_range_checksums(source, key_range)
        ),
        lambda: replica_checksums.overwrite(
            replicas.compute_range_checksums(replica, key_range)
        ),
    )
    return replicas.compare_checksums(source_checksums.read(), replica_checksums.read())
