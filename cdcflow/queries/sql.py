"""Shared SQL fragments, written as parenthesised DuckDB subqueries."""

from __future__ import annotations

ORIGIN_PRECEDENCE = (
    "_commit_version DESC, _change_type = 'delete', amount DESC NULLS LAST"
)

LATEST_SNAPSHOT = """(
    SELECT * FROM source_snapshots
    WHERE snapshot_version = (SELECT max(snapshot_version) FROM source_snapshots))"""

REPLICA_HIGH_WATER_MARK = "(SELECT coalesce(max(latest_version), 0) FROM sync_replica)"

SIGNED_FEED = """(
    SELECT *, CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END AS sign
    FROM change_feed
    WHERE _change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage'))"""


def latest_origin_changes_sql(condition: str = "TRUE", per: str = "origin") -> str:
    """Build SQL for the latest change in each group of change feed rows matching ``condition``."""
    return f"""(
    SELECT origin, amount, _change_type AS change_type, _commit_version AS commit_version
    FROM change_feed
    WHERE _change_type <> 'update_preimage' AND ({condition})
    QUALIFY row_number() OVER (
        PARTITION BY {per} ORDER BY {ORIGIN_PRECEDENCE}, _change_type DESC) = 1)"""


def live_origins(condition: str = "TRUE") -> str:
    """Build SQL for the replica state after applying change feed rows matching ``condition``."""
    return f"""(
    SELECT origin, amount, commit_version AS latest_version
    FROM {latest_origin_changes_sql(condition)} WHERE change_type <> 'delete')"""


def latest_route_changes_sql(condition: str = "TRUE") -> str:
    """Build SQL for the latest change per route among feed rows ``f`` matching ``condition``."""
    return f"""(
    SELECT * FROM route_feed f
    WHERE _change_type <> 'update_preimage' AND ({condition})
    QUALIFY row_number() OVER (
        PARTITION BY table_id, origin, destination
        ORDER BY _commit_version DESC, _change_type = 'delete', _change_type DESC) = 1)"""


IS_NEWER = "coalesce(r.latest_version < c.commit_version, TRUE)"


def merged_replica_sql(
    changes: str,
    replica: str = "sync_replica",
    update: str = IS_NEWER,
    delete: str = f"c.change_type = 'delete' AND {IS_NEWER}",
    insert: str = "c.change_type <> 'delete'",
) -> str:
    """Build SQL for replica ``r`` after merging changes ``c``, with a version guard by default."""
    should_upsert = f"c.change_type IS NOT NULL AND (r.held IS NULL OR ({update}))"
    return f"""(
    SELECT CASE WHEN r.held THEN r.origin ELSE c.origin END AS origin,
           CASE WHEN {should_upsert} THEN c.amount ELSE r.amount END AS amount,
           CASE WHEN {should_upsert} THEN c.commit_version ELSE r.latest_version END AS latest_version
    FROM (SELECT *, TRUE AS held FROM {replica}) r
    FULL JOIN {changes} c ON r.origin IS NOT DISTINCT FROM c.origin
    WHERE CASE WHEN c.change_type IS NULL THEN TRUE
               WHEN r.held THEN NOT ({delete})
               ELSE {insert} END)"""


def literal_merge_sql(batch: str) -> str:
    """Build SQL for a three-clause merge into ``sync_replica``, skipping ambiguous matches."""
    return f"""(
    WITH single AS (SELECT * FROM {batch} QUALIFY count(*) OVER (PARTITION BY origin) = 1)
    SELECT r.origin,
           if(c.change_type = 'update', c.amount, r.amount) AS amount,
           if(c.change_type = 'update', c.commit_version, r.latest_version) AS latest_version
    FROM sync_replica r
    LEFT JOIN single c ON r.origin = c.origin AND r.latest_version < c.commit_version
    WHERE c.change_type IS DISTINCT FROM 'delete'
    UNION ALL
    SELECT origin, amount, commit_version
    FROM {batch} c ANTI JOIN sync_replica r ON r.origin = c.origin
    WHERE change_type <> 'delete')"""
