"""Catch-up sync that processes a large backlog in bounded batches of commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cdcflow.operators.compaction import get_latest_raw_changes
from cdcflow.operators.feed import get_distinct_versions, get_max_value
from cdcflow.operators.merge import (
    DELETED,
    INSERTED,
    UPDATED,
    apply_outcomes,
    compute_merge_outcomes,
    outcome_counts,
)
from cdcflow.plans.merges import write_merge
from cdcflow.schema import ROW_VERSION_COL, Key, replica_schema
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.tables import StoredTable

LOG_COLUMNS = (
    "round_no int, first_version long, last_version long, inserted long, updated long, "
    "deleted long, replica_rows long, mark long"
)


def catch_up(
    feed: StoredFeed,
    replica: StoredTable,
    key: Key,
    commits_per_step: int = 25,
    max_steps: int | None = None,
) -> DataFrame:
    """Sync to the feed's head in steps, and return the replica's step log, including earlier runs.

    Each step commits the replica together with its log entry. A later call resumes after the last
    entry rather than at the high-water mark, which a delete-only step would not advance.
    ``max_steps`` limits the steps per call, to fit a maintenance window.
    """
    replica.create(replica_schema(feed.current().schema))
    if (synced_version := replica.note("synced_through")) is not None:
        start_version = synced_version + 1
    else:
        start_version = synced_version = get_max_value(replica.read(), ROW_VERSION_COL)
    # A replica started after retention ran has none of the keys whose deletes were purged.
    cutoff = feed.note("rebuild_below")
    is_exempt = replica.note("catch_up_cutoff") == cutoff
    feed.check_continuity(
        None if is_exempt else synced_version, replica.note("follows")
    )

    versions = get_distinct_versions(feed.read(start_version))
    for offset in range(0, len(versions), commits_per_step)[:max_steps]:
        step_versions = versions[offset : offset + commits_per_step]
        _apply_step(feed, replica, key, step_versions[0], step_versions[-1], cutoff)
    return create_local_df(replica.spark, replica.note("catch_up_log", []), LOG_COLUMNS)


def _apply_step(
    feed: StoredFeed,
    replica: StoredTable,
    key: Key,
    first_version: int,
    last_version: int,
    cutoff: int | None,
) -> None:
    """Merge a range of commits, counting outcomes during the write to avoid a second join."""
    generation = replica.current()
    observation = Observation()

    def merge_with_metrics(
        target: DataFrame, changes: DataFrame, key: Key
    ) -> DataFrame:
        outcomes = compute_merge_outcomes(target, changes, key)
        return apply_outcomes(outcomes.observe(observation, *outcome_counts()))

    changes = get_latest_raw_changes(feed.read(first_version, last_version), key)
    parts_to_add, parts_to_remove = write_merge(
        replica, generation, changes, key, merge_with_metrics
    )
    merged = replica.read_parts(
        sorted({*generation.parts, *parts_to_add} - {*parts_to_remove}),
        generation.schema,
    )
    ((row_count, high_water_mark),) = merged.agg(
        F.count("*"), F.max(ROW_VERSION_COL)
    ).collect()

    log = generation.notes.get("catch_up_log", [])
    counts = observation.get
    metrics = [
        counts[INSERTED],
        counts[UPDATED],
        counts[DELETED],
        row_count,
        high_water_mark or 0,
    ]
    replica.switch(
        generation,
        add=parts_to_add,
        remove=parts_to_remove,
        synced_through=last_version,
        follows=feed.lineage(),
        catch_up_cutoff=cutoff,
        catch_up_log=[*log, [len(log) + 1, first_version, last_version, *metrics]],
    )
