"""A recipient's jobs: set replicas up, and keep them current in bulk or from the change feed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.audits.replicas import (
    compare_checksums,
    compute_range_checksums,
    find_sync_conflicts,
)
from cdcflow.operators.compaction import (
    compact_changes,
    dedupe_replica,
    get_earliest_changes_per_key,
    get_latest_raw_changes,
)
from cdcflow.operators.feed import (
    get_high_water_mark,
    normalize_change_type,
    normalize_changes,
)
from cdcflow.operators.merge import (
    merge_changes,
    merge_literally,
    merge_unguarded,
    merge_with_tombstones,
)
from cdcflow.operators.snapshots import dedupe_by_key
from cdcflow.plans.merges import MergeFunction, merge_into
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    DELETE,
    INSERT,
    IS_DELETED_COL,
    POSTIMAGE,
    ROW_VERSION_COL,
    TRAFFIC_SCHEMA,
    Key,
    replica_schema,
)
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.scratch import Scratch
from cdcflow.sources.tables import PartitionedTable, StoredTable

CHANGES_VIEW = "replica_changes"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """The replica's high-water ``mark`` before a sync, and the feed's ``head`` that it read to."""

    mark: int
    head: int | None
    lineage: str | None = field(default=None, repr=False, compare=False)

    def progress(self) -> dict[str, object]:
        """The notes that are stored with the synced rows."""
        return {"synced_through": self.head, "follows": self.lineage}

    @property
    def mark_beyond_head(self) -> bool:
        """True if the replica has versions that the feed lacks, as after a reset by the sender."""
        return self.mark > (self.head or 0)


def setup_replicas(
    incremental: StoredTable, full: StoredTable, schema: StructType = TRAFFIC_SCHEMA
) -> None:
    """Create the incremental replica and the full copy of a table, each only if it is absent."""
    incremental.create(replica_schema(schema))
    full.create(schema)


def reset_replicas(
    incremental: StoredTable,
    full: StoredTable,
    schema: StructType = TRAFFIC_SCHEMA,
    view: str = CHANGES_VIEW,
) -> None:
    """Drop both replicas and the staging view, whichever exist, and set up again."""
    incremental.drop()
    full.drop()
    incremental.spark.catalog.dropTempView(view)
    setup_replicas(incremental, full, schema)


def full_refresh(published: DataFrame, copy: StoredTable) -> None:
    """Replace the local copy with the published snapshot. Until that is done the old one stays."""
    copy.create(published.schema)
    copy.overwrite(published)


def refresh_ranges(
    published: PartitionedTable, published_checksums: DataFrame, copy: PartitionedTable
) -> list[object]:
    """Refetch only the key ranges whose checksums differ, and return those ranges.

    Both tables are partitioned by the same range, which is never null, and the sender computes
    ``published_checksums`` of it once for all recipients. A range that matches is neither read
    from the sender nor written again.
    """
    (key_range,) = copy.labels.values()
    offered = published.current()
    copy.create(offered.schema)
    seen = copy.current()
    held = compute_range_checksums(copy.read_parts(seen.parts, seen.schema), key_range)
    differing = compare_checksums(published_checksums, held).filter(~F.col("in_sync"))
    if stale := sorted(
        row.key_range for row in differing.select("key_range").collect()
    ):
        copy.replace_partitions(seen, stale, published.read_partitions(offered, stale))
    return stale


def incremental_sync(
    feed: StoredFeed,
    replica: StoredTable,
    key: Key,
    view: str | None = CHANGES_VIEW,
    *,
    staging: StoredTable | None = None,
    through: int | None = None,
) -> SyncReport:
    """Merge the newest change per key since the replica's mark, where it is newer than the row.

    The replica is created if it is absent. The merged changes stay available to SQL as the
    temporary ``view``, and overwrite ``staging`` if that is given. ``through`` ends the sync at a
    version before the feed's head.
    """
    sync = _SyncState(feed, replica, key, through)
    changes = compact_changes(sync.backlog, key)
    if staging is None:
        sync.merge_news(lambda news: compact_changes(news, key), merge_changes)
    else:
        staging.overwrite(changes)
        changes = staging.read()
        sync.merge_news(lambda _: changes, merge_changes)
    if view is not None:
        changes.createOrReplaceTempView(view)
    return sync.report


def unguarded_sync(feed: StoredFeed, replica: StoredTable, key: Key) -> SyncReport:
    """Sync without comparing versions, so that local edits to re-read keys are overwritten too.

    A key whose newest change is of an unknown type is left alone.
    """

    def known_changes(news: DataFrame) -> DataFrame:
        is_known = F.col(CHANGE_TYPE_COL).isin(INSERT, POSTIMAGE, DELETE)
        return normalize_change_type(get_latest_raw_changes(news, key).filter(is_known))

    sync = _SyncState(feed, replica, key)
    sync.merge_news(known_changes, merge_unguarded)
    return sync.report


def oldest_first_sync(feed: StoredFeed, replica: StoredTable, key: Key) -> SyncReport:
    """Merge each key's *oldest* changes since the mark, with plain SQL ``MERGE`` semantics.

    This is what a hand-written sync does if it ranks by ascending version. It is right only
    while each key changes once between syncs, and is here to reproduce replicas built that way.
    """
    sync = _SyncState(feed, replica, key)
    changes = get_earliest_changes_per_key(normalize_changes(sync.backlog), key)
    with Scratch(feed.spark, "changes") as scratch:
        merge_into(
            replica,
            scratch.save(changes),
            key,
            merge_literally,
            **sync.report.progress(),
        )
    return sync.report


def soft_delete_sync(feed: StoredFeed, replica: StoredTable, key: Key) -> SyncReport:
    """Sync, keeping deleted keys as rows flagged ``is_deleted``. The first run adds that column."""
    sync = _SyncState(feed, replica, key)
    if IS_DELETED_COL in replica.current().schema.names:
        sync.merge_news(
            lambda news: get_latest_raw_changes(news, key), merge_with_tombstones
        )
    else:
        flagged = replica.read().withColumn(IS_DELETED_COL, F.lit(False))
        merged = merge_with_tombstones(
            flagged, get_latest_raw_changes(sync.backlog, key), key
        )
        replica.overwrite(merged, **sync.report.progress())
    return sync.report


def check_conflicts(
    feed: StoredFeed, replica: StoredTable, key: Key, conflicts: StoredTable
) -> None:
    """Overwrite ``conflicts`` with the keys whose row is not what their next change expects."""
    held = replica.read()
    conflicts.overwrite(
        find_sync_conflicts(held, feed.read(get_high_water_mark(held)), key)
    )


def stage_changes(
    feed: StoredFeed,
    staging: StoredTable,
    key: Key,
    start: int | None = 0,
    end: int | None = None,
    view: str = CHANGES_VIEW,
) -> DataFrame:
    """Overwrite ``staging`` with the newest change per key, and offer it as a temporary view."""
    staging.overwrite(compact_changes(feed.read(start, end), key))
    staged = staging.read()
    staged.createOrReplaceTempView(view)
    return staged


def rebuild_replica(
    feed: StoredFeed, staging: StoredTable, replica: StoredTable, key: Key
) -> SyncReport:
    """Discard the replica, recreate it empty, and merge the whole feed in through ``staging``."""
    schema = replica_schema(feed.current().schema)
    replica.drop()
    replica.create(schema)
    report = SyncReport(
        get_high_water_mark(replica.read()), feed.head(), feed.lineage()
    )
    staged = stage_changes(feed, staging, key, report.mark, report.head)
    merge_into(replica, staged, key, **report.progress())
    return report


def bootstrap_replica(
    snapshot: DataFrame, version: int, feed: StoredFeed, replica: StoredTable, key: Key
) -> SyncReport:
    """Load a replica from the snapshot taken after commit ``version``, then sync what followed."""
    loaded = dedupe_by_key(snapshot, key).withColumn(
        ROW_VERSION_COL, F.lit(version).cast("long")
    )
    replica.overwrite(
        loaded, snapshot_version=version, synced_through=version, follows=None
    )
    return incremental_sync(feed, replica, key)


def remove_duplicates(replica: StoredTable, key: Key) -> DataFrame:
    """Keep only each key's newest row. Returns the kept rows with their ``removed_rows``."""
    seen = replica.current()
    kept = dedupe_replica(replica.read_parts(seen.parts, seen.schema), key)
    # The count stays in the files for the report; readers of the replica do not ask for it.
    written = replica.write(kept)
    replica.switch(seen, add=written, remove=seen.parts)
    return replica.read_parts(written, kept.schema)


class _SyncState:
    """Where a replica stands against its feed, and the raw ``backlog`` from its mark on."""

    def __init__(
        self,
        feed: StoredFeed,
        replica: StoredTable,
        key: Key,
        through: int | None = None,
    ) -> None:
        self._feed = feed
        self._replica = replica
        self._key = key
        self._offered = feed.current()
        replica.create(replica_schema(self._offered.schema))
        notes = replica.current().notes
        report = SyncReport(
            get_high_water_mark(replica.read()), feed.head(), feed.lineage()
        )
        position = max(report.mark, notes.get("synced_through") or 0)
        feed.check_continuity(position, notes.get("follows"))
        if report.mark_beyond_head:
            log.warning(
                "%s is beyond its feed and may need a rebuild: %s", replica.path, report
            )
        else:
            log.info("syncing %s: %s", replica.path, report)
        if through is not None and through < (report.head or 0):
            report = replace(report, head=through)

        self.report, self._start = report, report.mark
        if (snapshot_version := notes.get("snapshot_version")) is not None:
            self._start = max(self._start, snapshot_version + 1)
        self.backlog = feed.read(self._start, report.head)

    def merge_news(
        self, reduce: Callable[[DataFrame], DataFrame], merge: MergeFunction
    ) -> None:
        """Reduce the backlog to changes and merge them, leaving out commits that can do nothing.

        Those are the ones that the same kind of sync has applied, if the replica is as it left it
        and they have gained no late rows. If there is no other commit, nothing is written.
        """

        def sync_through(version: int | None) -> str:
            rows = self._feed.fingerprint(version, self._offered)
            return f"{merge.__name__} by {self._key} of {rows}"

        seen = self._replica.current()
        head = self.report.head
        news = self.backlog
        if seen.outcome_of == sync_through(synced := seen.notes.get("synced_through")):
            if synced == head:
                return
            if synced is not None:
                news = self._feed.read(max(self._start, synced + 1), head)
        progress = {**self.report.progress(), "outcome_of": sync_through(head)}
        merge_into(self._replica, reduce(news), self._key, merge, **progress)
