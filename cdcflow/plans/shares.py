"""Multi-table jobs that store each shared table's replica as a partition of a single table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.operators.compaction import get_latest_raw_changes, get_live_rows
from cdcflow.operators.joins import broadcast_if_small
from cdcflow.operators.merge import merge_unguarded
from cdcflow.operators.shares import (
    filter_changes_from_marks,
    get_granted_tables,
    compute_repair_changes,
    fan_out_to_recipients,
    get_high_water_marks,
    get_sync_positions,
)
from cdcflow.plans.merges import merge_into
from cdcflow.schema import (
    RECIPIENT_COL,
    TABLE_ID_COL,
    Key,
    replica_schema,
    table_schema,
)
from cdcflow.sources.deliveries import DeliveryStore
from cdcflow.sources.tables import PartitionedTable, StoredTable

TABLES_PER_JOB = 64

log = logging.getLogger(__name__)


def open_partitioned_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open a stored table partitioned by table ID, such as a set of replicas."""
    return PartitionedTable(spark, path, by=[TABLE_ID_COL])


def list_tables(recipient: str, grants: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the shares, schemas and tables a recipient can read, with a change feed access flag."""
    return get_granted_tables(
        grants.filter(F.col(RECIPIENT_COL) == recipient), catalog
    ).select(
        "share_name",
        "schema_name",
        "table_name",
        "full_name",
        TABLE_ID_COL,
        "with_feed",
    )


def sync_recipient(
    recipient: str,
    grants: DataFrame,
    catalog: DataFrame,
    feed: DataFrame,
    replicas: PartitionedTable,
    key: Key,
) -> dict[int, int]:
    """Run :func:`sync_tables` for every table whose change feed is shared with the recipient."""
    feed_tables = list_tables(recipient, grants, catalog).filter("with_feed")
    return sync_tables(feed, replicas, key, _collect_table_ids(feed_tables))


def sync_tables(
    feed: DataFrame,
    replicas: PartitionedTable,
    key: Key,
    table_ids: Sequence[int] | None = None,
    tables_per_job: int = TABLES_PER_JOB,
) -> dict[int, int]:
    """Sync each table (default: all in the feed) from its high-water mark; return those marks.

    Each batch of up to ``tables_per_job`` tables shares one scan and one merge. The merge is
    distributed by key, so skewed table sizes do not cause stragglers. Batches commit separately,
    so a rerun after an interruption finds no backlog for finished batches and completes the rest.
    """
    replicas.create(replica_schema(feed.schema))
    table_ids = _collect_table_ids(feed) if table_ids is None else table_ids
    all_marks = {}
    for start in range(0, len(table_ids), tables_per_job):
        batch = table_ids[start : start + tables_per_job]
        state = replicas.current()
        parts = replicas.parts_of(state, batch)
        stored_marks = get_high_water_marks(
            replicas.read_parts(parts, state.schema)
        ).collect()
        marks = dict.fromkeys(batch, 0) | {
            row[TABLE_ID_COL]: row.mark for row in stored_marks
        }
        changes = get_latest_raw_changes(filter_changes_from_marks(feed, marks), key)
        merge_into(replicas, changes, key, within=parts)
        all_marks |= marks
    return all_marks


def add_new_columns(feed: DataFrame, replicas: StoredTable) -> list[str]:
    """Evolve the replica schema to include the feed's new columns, and return their names.

    This is a metadata-only change: existing files read as null in the new columns.
    """
    state = replicas.current()
    new_fields = [
        field
        for field in table_schema(feed.schema)
        if field.name not in state.schema.names
    ]
    if new_fields:
        data_schema = table_schema(state.schema)
        metadata_fields = [
            field for field in state.schema if field.name not in data_schema.names
        ]
        replicas.switch(
            state,
            schema=StructType(
                [*data_schema, *new_fields, *metadata_fields]
            ).toNullable(),
        )
    return [field.name for field in new_fields]


def recover_reset_tables(
    feed: DataFrame, replicas: PartitionedTable, key: Key
) -> list[int]:
    """Rebuild the replicas that are ahead of their feed, and return their table IDs.

    Versions restart when a sender recreates a table, so a version-guarded sync would otherwise
    treat every new change as stale.
    """
    state = replicas.current()
    positions = get_sync_positions(feed, replicas.read_parts(state.parts, state.schema))
    reset_ids = _collect_table_ids(
        positions.filter(F.col("mark") > F.col("head_version"))
    )
    if reset_ids:
        log.warning(
            "rebuilding the replicas of tables %s, which their sender has reset",
            reset_ids,
        )
        rebuilt = get_live_rows(feed.filter(F.col(TABLE_ID_COL).isin(reset_ids)), key)
        replicas.replace_partitions(state, reset_ids, rebuilt)
    return reset_ids


def repair_replicas(
    feed: DataFrame, replicas: PartitionedTable, key: Key, repairs: StoredTable
) -> None:
    """Write the replica-to-feed diff to ``repairs`` and merge it without a version check."""
    state = replicas.current()
    repairs.overwrite(
        compute_repair_changes(
            feed, replicas.read_parts(state.parts, state.schema), key
        )
    )
    changes = repairs.read()
    if drifted_ids := _collect_table_ids(changes):
        merge_into(
            replicas,
            changes,
            key,
            merge_unguarded,
            replicas.parts_of(state, drifted_ids),
        )


def deliver(
    grants: DataFrame,
    catalog: DataFrame,
    feed: DataFrame,
    key: Key,
    deliveries: DeliveryStore,
) -> None:
    """Replace ``deliveries`` with the current rows of each recipient's tables.

    Each table's rows are computed once for all recipients. Tables with no recipients are skipped.
    """
    granted = broadcast_if_small(
        get_granted_tables(grants, catalog).select(TABLE_ID_COL).distinct()
    )
    live_rows = get_live_rows(feed.join(granted, TABLE_ID_COL, "left_semi"), key)
    table_rows = live_rows.select(*table_schema(feed.schema).names)
    deliveries.replace(fan_out_to_recipients(grants, catalog, table_rows))


def _collect_table_ids(df: DataFrame) -> list[int]:
    """Collect the sorted distinct table IDs, which take no more memory than a partition listing."""
    return sorted(row[0] for row in df.select(TABLE_ID_COL).distinct().collect())
