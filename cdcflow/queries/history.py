"""History queries for the traffic table: time travel, SCD Type 2, daily totals and renames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.operators import history, lineage
from cdcflow.operators.feed import rename_change_columns
from cdcflow.plans.derived import Scd2History
from cdcflow.queries.sql import (
    ORIGIN_PRECEDENCE,
    live_origins,
    latest_origin_changes_sql,
)
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    INSERT,
    ORIGIN_KEY,
    POSTIMAGE,
    ROUTE_KEY,
    COMMIT_TIMESTAMP_COL,
    COMMIT_VERSION_COL,
)
from cdcflow.sources.datasets import read_table

AS_OF_TIMESTAMP = datetime(2024, 1, 16)

TABLE_AS_OF_SQL = "SELECT * FROM " + live_origins(
    f"""_commit_version <= (
        SELECT max(commit_version) FROM commit_history WHERE commit_timestamp <= '{AS_OF_TIMESTAMP}')"""
)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table as of 2024-01-16 00:00."""
    feed, commits = (
        read_table(spark, data_dir, t) for t in ("change_feed", "commit_history")
    )
    return history.table_as_of(feed, commits, ORIGIN_KEY, AS_OF_TIMESTAMP)


OLD_VERSION, NEW_VERSION = 60, 90

NET_CHANGES_SQL = f"""
SELECT coalesce(o.origin, n.origin) AS origin,
       CASE WHEN o.latest_version IS NULL THEN 'insert' WHEN n.latest_version IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.amount AS old_amount, n.amount AS new_amount
FROM {live_origins(f"_commit_version <= {OLD_VERSION}")} o
FULL JOIN {live_origins(f"_commit_version <= {NEW_VERSION}")} n
  ON o.origin IS NOT DISTINCT FROM n.origin
WHERE change_type <> 'update' OR o.amount IS DISTINCT FROM n.amount"""


def net_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values for each origin that differs between versions 60 and 90."""
    feed = read_table(spark, data_dir, "change_feed")
    return history.compute_net_changes(feed, ORIGIN_KEY, OLD_VERSION, NEW_VERSION)


VALIDITY_PERIODS_SQL = f"""
WITH times AS (
    SELECT origin, _commit_version, max(_commit_timestamp) AS committed_at
    FROM change_feed WHERE _change_type <> 'update_preimage' GROUP BY ALL)
SELECT w.origin, amount, commit_version AS from_version,
       lead(commit_version) OVER own AS to_version,
       committed_at AS valid_from, lead(committed_at) OVER own AS valid_to,
       to_version IS NULL AS is_current
FROM {latest_origin_changes_sql(per="origin, _commit_version")} w
JOIN times t ON w.origin IS NOT DISTINCT FROM t.origin AND commit_version = _commit_version
WINDOW own AS (PARTITION BY w.origin ORDER BY commit_version)
QUALIFY change_type <> 'delete'"""


def origin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each origin's amount in two incremental loads."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.change_feed()
    scd2 = Scd2History(spark, workspace.path("history"), ORIGIN_KEY)
    scd2.load(feed, through=(feed.head() or 0) // 2)
    scd2.load(feed)
    return scd2.read()


DAILY_TOTALS_SQL = f"""
WITH dates AS (
    SELECT CAST(unnest(generate_series(
        CAST(min(commit_timestamp) AS DATE), CAST(max(commit_timestamp) AS DATE), INTERVAL 1 DAY))
        AS DATE) AS closing_date
    FROM commit_history),
days AS (
    SELECT closing_date, max(commit_version) AS closing_version
    FROM dates JOIN commit_history ON CAST(commit_timestamp AS DATE) <= closing_date GROUP BY ALL),
live AS (
    SELECT closing_date, amount, _change_type
    FROM days JOIN change_feed ON _commit_version <= closing_version
    WHERE _change_type <> 'update_preimage'
    QUALIFY _change_type <> 'delete' AND row_number() OVER (
        PARTITION BY closing_date, origin ORDER BY {ORIGIN_PRECEDENCE}) = 1)
SELECT closing_date, closing_version, count(_change_type) AS live_origins,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 0)) AS total_amount
FROM days LEFT JOIN live USING (closing_date) GROUP BY ALL"""


def daily_closing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the keyed table's origin count and total amount at the end of each day."""
    feed, commits = (
        read_table(spark, data_dir, t) for t in ("change_feed", "commit_history")
    )
    totals = history.compute_daily_totals(feed, commits, ORIGIN_KEY, "amount")
    return totals.withColumnsRenamed(
        {"live_keys": "live_origins", "total": "total_amount"}
    )


ROUTES_AS_OF_JOIN_SQL = f"""
WITH writes AS (
    SELECT DISTINCT table_id, origin, destination, _change_type AS change_type,
           _commit_version AS commit_version, _commit_timestamp AS commit_timestamp
    FROM route_feed WHERE _change_type IN ('insert', 'update_postimage')),
states AS (
    SELECT * FROM change_feed WHERE _change_type <> 'update_preimage'
    QUALIFY row_number() OVER (
        PARTITION BY origin, _commit_timestamp ORDER BY {ORIGIN_PRECEDENCE}) = 1)
SELECT w.*, if(_change_type <> 'delete', amount, NULL) AS origin_amount,
       if(_change_type <> 'delete', _commit_version, NULL) AS origin_version
FROM writes w LEFT JOIN states s
  ON w.origin IS NOT DISTINCT FROM s.origin AND _commit_timestamp <= commit_timestamp
QUALIFY row_number() OVER (
    PARTITION BY table_id, w.origin, destination, change_type, commit_version
    ORDER BY _commit_timestamp DESC) = 1"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each route insert or update to its origin's amount as of the commit timestamp."""
    upserts = (
        rename_change_columns(read_table(spark, data_dir, "route_feed"))
        .filter(F.col(CHANGE_TYPE_COL).isin(INSERT, POSTIMAGE))
        .select(
            *ROUTE_KEY.columns,
            CHANGE_TYPE_COL,
            COMMIT_VERSION_COL,
            COMMIT_TIMESTAMP_COL,
        )
        .distinct()
    )
    origin_feed = read_table(spark, data_dir, "change_feed")
    return history.lookup_values_at_commit_time(
        upserts, origin_feed, ORIGIN_KEY, ["amount"], prefix="origin_"
    )


RENAME_CHAINS_SQL = """
WITH RECURSIVE images AS (
    SELECT DISTINCT * FROM change_feed
    WHERE _change_type IN ('update_preimage', 'update_postimage')),
lone AS (
    SELECT *, _change_type = 'update_preimage' AS departs FROM images a
    ANTI JOIN images b ON a.origin IS NOT DISTINCT FROM b.origin
     AND a._commit_version = b._commit_version AND a._change_type <> b._change_type),
renames AS (
    SELECT _commit_version AS commit_version, amount,
           max(origin) FILTER (departs) AS old_origin,
           max(origin) FILTER (NOT departs) AS new_origin
    FROM lone WHERE amount IS NOT NULL GROUP BY ALL
    HAVING count(*) = 2 AND count(*) FILTER (departs) = 1),
links AS (
    SELECT a.*, b.commit_version AS next_version, b.amount AS next_amount
    FROM renames a LEFT JOIN renames b
      ON a.new_origin IS NOT DISTINCT FROM b.old_origin AND b.commit_version > a.commit_version
    QUALIFY row_number() OVER (
        PARTITION BY a.commit_version, a.amount ORDER BY b.commit_version, b.amount) = 1),
walk AS (
    SELECT *, new_origin AS final_origin, CAST(1 AS BIGINT) AS hops FROM links
    UNION ALL
    SELECT w.commit_version, w.amount, w.old_origin, w.new_origin,
           l.next_version, l.next_amount, l.new_origin, hops + 1
    FROM walk w JOIN links l ON l.commit_version = w.next_version AND l.amount = w.next_amount)
SELECT * EXCLUDE (next_version, next_amount) FROM walk WHERE next_version IS NULL"""


def rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin rename with the final name in its rename chain."""
    chains = lineage.trace_rename_lineage(
        read_table(spark, data_dir, "change_feed"), "origin", "amount"
    )
    return chains.withColumnsRenamed(
        {f"{prefix}_key": f"{prefix}_origin" for prefix in ("old", "new", "final")}
    )
