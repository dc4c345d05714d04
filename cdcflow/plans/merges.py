"""Jobs that merge change sets into stored replicas, which are hash-partitioned by key.

The affected partitions are derived from the changes alone, and only those are read and rewritten.
The partition count doubles as a replica grows; existing partitions are split when next rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import row_sign, utc_now
from cdcflow.operators.compaction import get_latest_change_per_key
from cdcflow.operators.joins import salted_join
from cdcflow.operators.merge import (
    find_ambiguous_changes,
    merge_changes,
    merge_inserts,
    merge_literally,
    missing_rows,
    resulting_changes,
)
from cdcflow.schema import (
    FEED_TIMESTAMP_COL,
    FEED_VERSION_COL,
    ROW_VERSION_COL,
    COMMIT_TIMESTAMP_COL,
    Key,
)
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.frames import conform_to_schema
from cdcflow.sources.partitions import HashPartitions
from cdcflow.sources.scratch import Scratch
from cdcflow.sources.tables import Generation, TablePart, StoredTable

MergeFunction = Callable[[DataFrame, DataFrame, Key], DataFrame]


def merge_into(
    replica: StoredTable,
    changes: DataFrame,
    key: Key,
    merge_fn: MergeFunction = merge_changes,
    within: Sequence[TablePart] | None = None,
    **metadata: Any,
) -> None:
    """Atomically commit the result of ``merge_fn(replica, changes, key)``.

    ``within`` restricts the merge to the given parts; no other part may contain the changed keys.
    """
    generation = replica.current()
    parts_to_add, parts_to_remove = write_merge(
        replica, generation, changes, key, merge_fn, within
    )
    # Two merges that only insert the same new key replace no common part; last_merge forces a conflict.
    replica.switch(
        generation,
        add=parts_to_add,
        remove=parts_to_remove,
        last_merge=uuid.uuid4().hex,
        **metadata,
    )


def write_merge(
    replica: StoredTable,
    generation: Generation,
    changes: DataFrame,
    key: Key,
    merge_fn: MergeFunction,
    within: Sequence[TablePart] | None = None,
) -> tuple[Sequence[TablePart], Sequence[TablePart]]:
    """Write a merge's result, and return the parts to add to and remove from the replica.

    An insert-only merge writes just the new rows and removes no parts.
    """
    partitions = HashPartitions(replica, generation, key)
    is_insert_only = merge_fn is merge_inserts
    with Scratch(replica.spark, "changes") as scratch:
        if partitions.can_prune:
            changes = scratch.save(changes)
        affected_parts = partitions.holding(changes) if within is None else within
        target = replica.read_parts(affected_parts, generation.schema)
        output_rows = (missing_rows if is_insert_only else merge_fn)(
            target, changes, key
        )
        return partitions.write(conform_to_schema(output_rows, generation.schema)), (
            () if is_insert_only else affected_parts
        )


def merge_batch(
    replica: StoredTable,
    batch: DataFrame,
    key: Key,
    merge_fn: MergeFunction = merge_changes,
) -> None:
    """Deduplicate a staged batch to the latest change per key, and merge it into the replica."""
    merge_into(
        replica,
        get_latest_change_per_key(batch.drop(COMMIT_TIMESTAMP_COL), key),
        key,
        merge_fn,
    )


def merge_rejecting_ambiguous(
    replica: StoredTable, batch: DataFrame, key: Key, rejects: StoredTable
) -> None:
    """Merge a non-deduplicated batch with SQL semantics, writing ambiguous changes to ``rejects``."""
    rejects.overwrite(find_ambiguous_changes(replica.read(), batch, key))
    merge_into(replica, batch, key, merge_literally)


def merge_and_relay(
    replica: StoredTable, batch: DataFrame, key: Key, relay_feed: StoredFeed
) -> int | None:
    """Merge a batch and publish the resulting changes as the next commit of the replica's own feed.

    Returns that commit's version, or None if the batch changed nothing. The commit is written
    first and then applied to the replica, so the two stay consistent if the job fails in between.
    """
    changes = get_latest_change_per_key(batch.drop(COMMIT_TIMESTAMP_COL), key)
    version = 1
    if relay_feed.exists():
        _apply_relayed_commits(replica, relay_feed, key)
        version += relay_feed.head() or 0
    output_changes = resulting_changes(replica.read(), changes, key).withColumns(
        {FEED_VERSION_COL: F.lit(version).cast("long"), FEED_TIMESTAMP_COL: utc_now()}
    )
    relay_feed.create(output_changes.schema)
    if not relay_feed.commit(output_changes, through=version, skip_empty=True):
        return None
    _apply_relayed_commits(replica, relay_feed, key)
    return version


def _apply_relayed_commits(
    replica: StoredTable, relay_feed: StoredFeed, key: Key
) -> None:
    """Sync the replica to its own feed's head. Rows with the same key and version change together."""

    def apply_commit(target: DataFrame, commit: DataFrame, key: Key) -> DataFrame:
        join_keys = [*key.columns, ROW_VERSION_COL]
        removed_keys = commit.filter(row_sign() == -1).select(*join_keys).distinct()
        added_rows = commit.filter(row_sign() == 1).select(*target.columns)
        return salted_join(target, removed_keys, join_keys, "left_anti").union(
            added_rows
        )

    checkpoint_key = f"relayed-{relay_feed.current().identity}"
    for version in range(
        replica.note(checkpoint_key, 0) + 1, (relay_feed.head() or 0) + 1
    ):
        merge_into(
            replica,
            relay_feed.read(version, version),
            key,
            apply_commit,
            **{checkpoint_key: version},
        )
