"""Sender batch jobs that load files, derive and publish change feeds, and reset the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.operators.compaction import get_live_rows
from cdcflow.operators.feed import get_distinct_versions
from cdcflow.operators.history import filter_visible_changes
from cdcflow.operators.joins import join_on_key
from cdcflow.operators.snapshots import capture_changes, upserts_as_changes
from cdcflow.plans.merges import merge_into
from cdcflow.plans.recipient import incremental_sync
from cdcflow.schema import (
    FEED_TIMESTAMP_COL,
    FEED_VERSION_COL,
    SNAPSHOT_VERSION_COL,
    COMMIT_TIMESTAMP_COL,
    TRAFFIC_SCHEMA,
    COMMIT_VERSION_COL,
    Key,
    feed_schema,
)
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.landing import FILE_ID_COL, parse_lines, read_csv
from cdcflow.sources.ledger import UploadLedger, entries_to_df
from cdcflow.sources.publication import Publication
from cdcflow.sources.scratch import materialize
from cdcflow.sources.tables import StoredTable


def backfill(
    lines: DataFrame,
    table: StoredTable,
    quarantine: StoredTable,
    load_name: str,
    schema: StructType = TRAFFIC_SCHEMA,
) -> DataFrame:
    """Append valid lines to ``table`` and malformed lines to ``quarantine``.

    Writes to each table are idempotent per ``load_name``, so an interrupted load can be rerun.
    Returns every data line with its fields and ``verdict``, plus its raw text if quarantined.
    """
    is_valid = F.col("verdict") == "ok"
    parsed = parse_lines(lines, schema).withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    )
    parsed = materialize(parsed, "backfill")
    accepted = parsed.filter(is_valid).select(*schema.names)
    rejected = parsed.filter(~is_valid).select(
        "file_path", "line_no", "line_text", "verdict"
    )
    idempotency_key = f"loaded-{load_name}"
    for target, df in ((quarantine, rejected), (table, accepted)):
        target.create(df.schema)
        state = target.current()
        if idempotency_key not in state.notes:
            target.replace(state, (), df, **{idempotency_key: True})
    return parsed


def publish_upserts(
    landing_dir: str,
    table: StoredTable,
    feed: StoredFeed,
    key: Key,
    schema: StructType = TRAFFIC_SCHEMA,
) -> None:
    """Publish each new upload as one commit that upserts by key.

    ``table`` keeps one row per key, and ``feed`` records the inserts and updates. All pending
    uploads are read and compared in a single pass.
    """
    table.create(schema)
    feed.create(feed_schema(schema))
    _apply_pending_upserts(table, feed, key)
    pending = UploadLedger(feed).pending(landing_dir)
    if not pending:
        return
    commits = entries_to_df(table.spark, pending).drop("file_path")
    upserts = (
        read_csv(
            table.spark,
            [entry.location for entry in pending],
            schema,
            with_file_id=True,
        )
        .join(commits, FILE_ID_COL)
        .select(*schema.names, FEED_VERSION_COL)
    )
    commit_times = commits.select(FEED_VERSION_COL, FEED_TIMESTAMP_COL).distinct()
    changes = upserts_as_changes(table.read(), upserts, key).join(
        commit_times, FEED_VERSION_COL
    )
    feed.commit(changes, through=pending[-1].version)
    _apply_pending_upserts(table, feed, key)


def capture_snapshots(
    snapshots: DataFrame, commits: DataFrame, feed: StoredFeed, key: Key
) -> list[int]:
    """Append one commit to the feed per new snapshot, and return those versions.

    ``snapshots`` must include the last captured snapshot, as the baseline for the next diff.
    Commit timestamps come from ``commits`` and are null for versions missing from it.
    """
    feed.create(feed_schema(snapshots.schema))
    head = feed.head()
    all_versions = get_distinct_versions(snapshots, SNAPSHOT_VERSION_COL)
    versions = [version for version in all_versions if head is None or version > head]
    if not versions:
        return []
    if head is not None and head not in all_versions:
        raise ValueError(
            f"snapshot {head} is needed to tell what changed in {versions[0]}"
        )
    commit_times = commits.filter(F.col(COMMIT_VERSION_COL).isin(versions)).select(
        F.col(COMMIT_VERSION_COL).alias(FEED_VERSION_COL),
        F.col(COMMIT_TIMESTAMP_COL).alias(FEED_TIMESTAMP_COL),
    )
    changes = capture_changes(snapshots, key, versions, previous=head)
    feed.commit(
        changes.join(commit_times, FEED_VERSION_COL, "left"), through=versions[-1]
    )
    return versions


def publish_new_commits(feed: StoredFeed, publication: Publication) -> bool:
    """Append only unpublished commits to the publication's feed; return whether any were added."""
    published_feed = publication.feed()
    head = feed.head()
    published_head = published_feed.head()
    feed.check_continuity(published_head, published_feed.lineage())
    return head is not None and published_feed.commit(
        feed.read(published_head, head), through=head
    )


def replicate_in_stages(
    changes: DataFrame,
    versions: Sequence[int],
    feed: StoredFeed,
    replica: StoredTable,
    key: Key,
) -> None:
    """Commit raw ``changes`` to the feed up to each of ``versions``, syncing after each commit."""
    feed.create(changes.schema)
    for version in versions:
        feed.commit(changes, through=version)
        incremental_sync(feed, replica, key)


def publish_filtered(
    feed: DataFrame, key: Key, row_filter: Column, target: StoredTable
) -> None:
    """Overwrite ``target`` with the changes visible to a recipient restricted by ``row_filter``."""
    target.overwrite(filter_visible_changes(feed, key, row_filter))


def reset_source(
    table: StoredTable,
    publication: Publication | None = None,
    feed: StoredFeed | None = None,
    schema: StructType = TRAFFIC_SCHEMA,
) -> None:
    """Unpublish a table, drop it and its feed, and recreate the table empty.

    Ingest progress is dropped with the table, so the next ingest reprocesses every landing file.
    Versions then restart, and recipients' syncs report that their replicas need a rebuild.
    """
    if publication is not None:
        publication.withdraw()
    if feed is not None:
        feed.drop()
    table.drop()
    table.create(schema)


def _apply_pending_upserts(table: StoredTable, feed: StoredFeed, key: Key) -> None:
    """Apply the feed's pending inserts and updates to the keyed table."""

    def upsert_rows(target: DataFrame, source: DataFrame, key: Key) -> DataFrame:
        unmatched = join_on_key(
            target, source.select(*key.columns), key.columns, "left_anti"
        )
        return unmatched.union(source.select(*target.columns))

    synced_version = table.note("synced_through", 0)
    head = feed.head() or 0
    if synced_version < head:
        upserts = get_live_rows(feed.read(synced_version + 1, head), key)
        merge_into(table, upserts, key, upsert_rows, synced_through=head)
