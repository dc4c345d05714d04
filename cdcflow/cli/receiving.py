"""Recipient-side commands."""

from cdcflow.cli.registry import command
from cdcflow.errors import TableNotFoundError
from cdcflow.operators import merge as merges
from cdcflow.operators.compaction import get_latest_change_per_key
from cdcflow.plans import recipient
from cdcflow.plans.catch_up import catch_up
from cdcflow.plans.derived import Scd2History
from cdcflow.plans.merges import merge_and_relay, merge_batch, merge_rejecting_ambiguous
from cdcflow.schema import ORIGIN_KEY, TRAFFIC_SCHEMA
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.landing import stream_parquet
from cdcflow.sources.opening import open_feed, read_rows, open_table
from cdcflow.sources.publication import Publication
from cdcflow.streaming.folds import AggregateTable, replica_aggregation
from cdcflow.streaming.sinks import TRIGGER_SECONDS

SYNC_MODES = {
    "guarded": recipient.incremental_sync,
    "unguarded": recipient.unguarded_sync,
    "soft-delete": recipient.soft_delete_sync,
    "oldest-first": recipient.oldest_first_sync,
}
MERGE_CLAUSES = {
    "all": merges.merge_changes,
    "updates": merges.merge_updates,
    "deletes": merges.merge_deletes,
    "inserts": merges.merge_inserts,
    "forced-upserts": merges.upsert_changes,
    "forced-deletes": merges.delete_by_key,
}


@command("setup")
def _setup(spark, replica, copy, schema=TRAFFIC_SCHEMA):
    """Create a recipient's incremental replica and full copy if they do not exist."""
    recipient.setup_replicas(
        open_table(spark, replica), open_table(spark, copy), schema
    )


@command("reset")
def _reset(spark, replica, copy, schema=TRAFFIC_SCHEMA):
    """Drop a recipient's incremental replica and full copy, and recreate them as empty tables."""
    recipient.reset_replicas(
        open_table(spark, replica), open_table(spark, copy), schema
    )


@command("refresh")
def _refresh(spark, source, copy):
    """Overwrite the full copy with the source's current snapshot."""
    recipient.full_refresh(read_rows(spark, source), open_table(spark, copy))


@command("sync", mode=SYNC_MODES)
def _sync(spark, feed, replica, key=ORIGIN_KEY, mode="guarded"):
    """Merge the changes since the replica's high-water mark into it."""
    return SYNC_MODES[mode](open_feed(spark, feed), open_table(spark, replica), key)


@command("conflicts")
def _conflicts(spark, feed, replica, destination, key=ORIGIN_KEY):
    """Before a sync, write the keys whose replica row conflicts with their next change."""
    conflicts_table = open_table(spark, destination)
    recipient.check_conflicts(
        open_feed(spark, feed), open_table(spark, replica), key, conflicts_table
    )
    return conflicts_table.read()


@command("rebuild")
def _rebuild(spark, feed, staging, replica, key=ORIGIN_KEY):
    """Rebuild the replica from scratch by replaying the entire feed."""
    tables = open_table(spark, staging), open_table(spark, replica)
    return recipient.rebuild_replica(open_feed(spark, feed), *tables, key)


@command("bootstrap")
def _bootstrap(spark, share, replica, key=ORIGIN_KEY):
    """Initialize a replica from a publication's snapshot and sync subsequent commits."""
    published = Publication(spark, share).open()
    if published.feed is None or published.version is None:
        raise TableNotFoundError(
            f"{share} is published without its feed or its version"
        )
    target = open_table(spark, replica)
    return recipient.bootstrap_replica(
        published.snapshot, published.version, published.feed, target, key
    )


@command("catch-up")
def _catch_up(spark, feed, replica, key=ORIGIN_KEY, commits_per_step=25):
    """Process a large backlog in bounded batches, saving the replica after each batch."""
    return catch_up(
        open_feed(spark, feed), open_table(spark, replica), key, commits_per_step
    )


@command("follow")
def _follow(
    spark,
    inbox,
    replica,
    checkpoint,
    key=ORIGIN_KEY,
    files_per_batch=1,
    trigger=TRIGGER_SECONDS,
):
    """Stream feed files into a replica, handling late, out-of-order and duplicate files."""
    schema = spark.read.parquet(inbox, recursiveFileLookup=True).schema
    target = AggregateTable(open_table(spark, replica), replica_aggregation(key))
    target.follow(
        stream_parquet(spark, inbox, schema, files_per_batch), checkpoint, trigger
    )
    return target.read()


@command("merge", clauses=MERGE_CLAUSES)
def _merge(spark, staging, replica, key=ORIGIN_KEY, clauses="all"):
    """Merge a staged batch of changes into a replica."""
    merge_batch(
        open_table(spark, replica),
        read_rows(spark, staging),
        key,
        MERGE_CLAUSES[clauses],
    )


@command("merge-sql")
def _merge_sql(spark, staging, replica, rejects, key=ORIGIN_KEY):
    """Merge a raw batch with SQL MERGE semantics, writing ambiguous changes to --rejects."""
    batch = read_rows(spark, staging)
    rejects_table = open_table(spark, rejects)
    merge_rejecting_ambiguous(open_table(spark, replica), batch, key, rejects_table)
    return rejects_table.read()


@command("dry-run")
def _dry_run(spark, staging, replica, key=ORIGIN_KEY):
    """Count the merge actions for a staged batch without applying them."""
    changes = get_latest_change_per_key(read_rows(spark, staging), key)
    return merges.dry_run(read_rows(spark, replica), changes, key)


@command("relay")
def _relay(spark, staging, replica, feed, key=ORIGIN_KEY):
    """Merge a staged batch and commit the resulting changes to the replica's own feed."""
    batch = read_rows(spark, staging)
    replica_feed = StoredFeed(spark, feed)
    version = merge_and_relay(open_table(spark, replica), batch, key, replica_feed)
    return "nothing changed" if version is None else f"committed version {version}"


@command("history")
def _history(spark, feed, destination, key=ORIGIN_KEY):
    """Load new commits into an SCD Type 2 history table."""
    Scd2History(spark, destination, key).load(open_feed(spark, feed))
