"""Queries over the shared route tables: multi-table CDC with composite keys and nested payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.operators.shares import compute_sync_lag, list_recipient_tables
from cdcflow.plans import shares
from cdcflow.plans.derived import MaterializedJoinView
from cdcflow.queries.sql import live_origins, latest_route_changes_sql
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import FEED_TIMESTAMP_COL, ORIGIN_KEY, ROUTE_KEY
from cdcflow.sources.deliveries import DeliveryStore
from cdcflow.sources.tables import PartitionedTable

RECIPIENT = "north_desk"

_ROUTE_KEY_COLUMNS = "table_id, origin, destination"
_VALUE_COLUMNS = "amount, fare, carrier, stops"
_HIGH_WATER_MARK = "(SELECT coalesce(max(latest_version), 0) FROM route_replica WHERE table_id = f.table_id)"
_ROUTE_JOIN_CONDITION = """r.table_id = w.table_id AND r.origin IS NOT DISTINCT FROM w.origin
    AND r.destination IS NOT DISTINCT FROM w.destination"""


def _build_route_sync_sql(value_columns: str, tables: str = "TRUE") -> str:
    is_newer_version = "coalesce(r.latest_version < w.latest_version, TRUE)"
    return f"""
WITH winners AS (
    SELECT {_ROUTE_KEY_COLUMNS}, {value_columns}, _commit_version AS latest_version, _change_type
    FROM {latest_route_changes_sql(f"_commit_version >= {_HIGH_WATER_MARK} AND {tables}")}),
writes AS (SELECT * EXCLUDE (_change_type) FROM winners WHERE _change_type <> 'delete')
SELECT w.* FROM writes w LEFT JOIN route_replica r ON {_ROUTE_JOIN_CONDITION} WHERE {is_newer_version}
UNION ALL BY NAME
SELECT * FROM route_replica r ANTI JOIN winners w ON {_ROUTE_JOIN_CONDITION} AND {is_newer_version}"""


TABLE_LISTING_SQL = f"""
SELECT recipient_name, concat_ws('.', share_name, schema_name, table_name) AS full_name,
       table_id, with_feed,
       (SELECT count(*) FROM {latest_route_changes_sql()} w
        WHERE w.table_id = t.table_id AND _change_type <> 'delete') AS current_rows
FROM share_grants JOIN share_tables t USING (share_name)"""


def share_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables each recipient can read, with fully qualified names and row counts."""
    input_dfs = map(
        Workspace(spark, data_dir).read, ("share_grants", "share_tables", "route_feed")
    )
    return list_recipient_tables(*input_dfs, ROUTE_KEY)


RECIPIENT_REPLICAS_SQL = _build_route_sync_sql(
    _VALUE_COLUMNS,
    tables=f"""table_id IN (
        SELECT table_id FROM share_tables JOIN share_grants USING (share_name)
        WHERE with_feed AND recipient_name = '{RECIPIENT}')""",
)


def share_sync_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the tables whose change feeds ``RECIPIENT`` can read and return all route replicas."""
    workspace = Workspace(spark, data_dir)
    replicas = _create_route_replicas(workspace)
    grants, catalog, feed = map(
        workspace.read, ("share_grants", "share_tables", "route_feed")
    )
    shares.sync_recipient(RECIPIENT, grants, catalog, feed, replicas, ROUTE_KEY)
    return replicas.read()


WIDENED_REPLICAS_SQL = _build_route_sync_sql(f"{_VALUE_COLUMNS}, remark")


def sync_with_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new source column to the route replicas' schema, then sync and return them."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.read("route_feed")
    replicas = _create_route_replicas(workspace)
    shares.add_new_columns(feed, replicas)
    shares.sync_tables(feed, replicas, ROUTE_KEY)
    return replicas.read()


SYNC_LAG_SQL = f"""
WITH listed AS (
    SELECT share_name, table_id,
           share_name || '.' || schema_name || '.' || table_name AS full_name, {_HIGH_WATER_MARK} AS mark
    FROM share_tables f)
SELECT share_name, table_id, full_name, mark, max(_commit_version) AS head_version,
       count(*) FILTER (_commit_version > mark) AS pending_rows,
       count(DISTINCT (origin, destination)) FILTER (_commit_version > mark) AS pending_routes,
       min(_commit_timestamp) FILTER (_commit_version > mark) AS oldest_pending,
       CASE sign(mark - max(_commit_version)) WHEN -1 THEN 'behind' WHEN 0 THEN 'current'
            WHEN 1 THEN 'ahead' ELSE 'no_feed' END AS sync_state
FROM listed LEFT JOIN route_feed USING (table_id)
GROUP BY share_name, table_id, full_name, mark"""


def share_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica high-water mark and sync backlog for each shared table."""
    input_dfs = map(
        Workspace(spark, data_dir).read, ("share_tables", "route_feed", "route_replica")
    )
    return compute_sync_lag(*input_dfs, ROUTE_KEY).withColumnRenamed(
        "pending_keys", "pending_routes"
    )


_WAS_RESET = """table_id IN (
    SELECT table_id FROM route_replica r GROUP BY table_id
    HAVING max(latest_version) > (
        SELECT max(_commit_version) FROM route_feed WHERE table_id = r.table_id))"""
REBUILT_TABLES_SQL = f"""
SELECT {_ROUTE_KEY_COLUMNS}, {_VALUE_COLUMNS}, _commit_version AS latest_version
FROM {latest_route_changes_sql(_WAS_RESET)} WHERE _change_type <> 'delete'"""


def source_reset_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the replicas whose source tables were recreated."""
    workspace = Workspace(spark, data_dir)
    replicas = _create_route_replicas(workspace)
    reset_table_ids = shares.recover_reset_tables(
        workspace.read("route_feed"), replicas, ROUTE_KEY
    )
    return replicas.read_partitions(replicas.current(), reset_table_ids)


REPAIR_SET_SQL = f"""
WITH expected AS (
    SELECT * FROM {latest_route_changes_sql(f"_commit_version <= {_HIGH_WATER_MARK}")} WHERE _change_type <> 'delete')
SELECT {_ROUTE_KEY_COLUMNS}, 'insert' AS change_type, {_VALUE_COLUMNS}, _commit_version AS commit_version
FROM expected w ANTI JOIN route_replica r ON {_ROUTE_JOIN_CONDITION}
UNION ALL
SELECT {_ROUTE_KEY_COLUMNS}, 'update', {_VALUE_COLUMNS}, _commit_version
FROM expected w SEMI JOIN route_replica r ON {_ROUTE_JOIN_CONDITION}
 AND (r.amount, r.fare, r.carrier, r.stops) IS DISTINCT FROM (w.amount, w.fare, w.carrier, w.stops)
UNION ALL BY NAME
SELECT DISTINCT {_ROUTE_KEY_COLUMNS}, 'delete' AS change_type
FROM route_replica r ANTI JOIN expected w ON {_ROUTE_JOIN_CONDITION}
WHERE table_id IN (SELECT table_id FROM route_feed f WHERE _commit_version <= {_HIGH_WATER_MARK})"""


def replica_repair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the route replicas with the change feed and return the applied repairs."""
    workspace = Workspace(spark, data_dir)
    repairs = workspace.new_table("repairs")
    shares.repair_replicas(
        workspace.read("route_feed"),
        _create_route_replicas(workspace),
        ROUTE_KEY,
        repairs,
    )
    return repairs.read()


DELIVERED_ROWS_SQL = f"""
SELECT recipient_name, {_ROUTE_KEY_COLUMNS}, {_VALUE_COLUMNS}, remark
FROM (SELECT DISTINCT recipient_name, table_id
      FROM share_grants JOIN share_tables USING (share_name))
JOIN {latest_route_changes_sql()} USING (table_id)
WHERE _change_type <> 'delete'"""


def recipient_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver current routes from each recipient's granted tables and return the delivered rows."""
    workspace = Workspace(spark, data_dir)
    deliveries = DeliveryStore(spark, workspace.path("deliveries"))
    grants, catalog, feed = map(
        workspace.read, ("share_grants", "share_tables", "route_feed")
    )
    shares.deliver(grants, catalog, feed, ROUTE_KEY, deliveries)
    return deliveries.read()


FIRST_BUILD_CUTOFF = "2024-01-21"

ENRICHED_ROUTES_SQL = f"""
WITH places AS {live_origins()}
SELECT table_id, r.origin, destination, r.amount,
       o.amount AS origin_amount, d.amount AS destination_amount
FROM {latest_route_changes_sql()} r
JOIN places o ON o.origin IS NOT DISTINCT FROM r.origin
JOIN places d ON d.origin IS NOT DISTINCT FROM r.destination
WHERE _change_type <> 'delete'"""


def joined_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh a materialized view joining routes to origin and destination amounts."""
    workspace = Workspace(spark, data_dir)
    view = MaterializedJoinView(
        spark, workspace.path("view"), ROUTE_KEY, ORIGIN_KEY, ["origin", "destination"]
    )
    route_feed = workspace.read("route_feed").drop("fare", "carrier", "stops", "remark")
    location_feed = workspace.read("change_feed")
    is_before_cutoff = F.col(FEED_TIMESTAMP_COL) < F.lit(FIRST_BUILD_CUTOFF).cast(
        "timestamp_ntz"
    )
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        view.refresh(
            route_feed.filter(batch_filter), location_feed.filter(batch_filter)
        )
    return view.read()


def _create_route_replicas(workspace: Workspace) -> PartitionedTable:
    replicas = shares.open_partitioned_table(
        workspace.spark, workspace.path("replicas")
    )
    replicas.overwrite(workspace.read("route_replica"))
    return replicas
