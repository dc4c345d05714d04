"""Deduplicate an at-least-once change feed into logs that contain each change exactly once."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.operators.joins import join_on_key
from cdcflow.operators.snapshots import dedupe_by_key
from cdcflow.schema import FEED_TYPE_COL, FEED_VERSION_COL, Key
from cdcflow.sources.tables import Generation, PartitionedTable
from cdcflow.streaming.journal import apply_batches
from cdcflow.streaming.sinks import TRIGGER_SECONDS

MAX_LISTED_COMMITS = 10_000


def deduplicate_into_logs(
    feed: DataFrame,
    logs: PartitionedTable,
    key: Key,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    stop_event: threading.Event | None = None,
) -> None:
    """Append the first delivery of each change to its table's log and drop duplicates.

    A change is identified by its key, type and version. Duplicates can arrive arbitrarily late,
    so a state store would grow without bound. Each batch is instead anti-joined against the logs
    themselves, reading only the keys of the commits that appear in the batch.
    """
    change_key = key.per(FEED_TYPE_COL, FEED_VERSION_COL)

    def append_new_changes(batch_df: DataFrame, metadata: Mapping[str, object]) -> None:
        generation = logs.current()
        new_df = dedupe_by_key(batch_df, change_key)
        if generation.parts:
            existing_df = _read_overlapping_commits(logs, generation, batch_df).select(
                *change_key.columns
            )
            new_df = join_on_key(new_df, existing_df, change_key.columns, "left_anti")
        logs.replace(generation, (), new_df, **metadata)

    logs.create(feed.schema)
    apply_batches(
        feed, logs, checkpoint, append_new_changes, trigger_seconds, stop_event
    )


def _read_overlapping_commits(
    logs: PartitionedTable, generation: Generation, batch_df: DataFrame
) -> DataFrame:
    """Read log rows the batch may duplicate, or scan all logs if it spans too many commits."""
    commits = (
        batch_df.select(logs.by[0], FEED_VERSION_COL)
        .distinct()
        .take(MAX_LISTED_COMMITS + 1)
    )
    if len(commits) > MAX_LISTED_COMMITS:
        return logs.read_parts(generation.parts, generation.schema)
    versions = sorted({version for _, version in commits})
    log_df = logs.read_partitions(generation, {table for table, _ in commits})
    return log_df.filter(F.col(FEED_VERSION_COL).isin(versions))
