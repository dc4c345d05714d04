"""Maintenance commands for stored feeds and replicas."""

from cdcflow.cli.registry import command
from cdcflow.plans import maintenance, recipient
from cdcflow.schema import ORIGIN_KEY
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.opening import open_feed, read_rows, open_table, read_plain_parquet
from cdcflow.sources.publication import Publication
from cdcflow.sources.tables import StoredTable


@command("adopt")
def _adopt(spark, source, table):
    """Create a stored table or feed from existing Parquet files without copying them."""
    if not StoredTable(spark, table).create(
        read_plain_parquet(spark, source).schema, source
    ):
        return f"{table} exists already"


@command("compact")
def _compact(spark, feed):
    """Compact a stored feed's small files while it is in use."""
    return f"replaced {maintenance.compact_files(StoredFeed(spark, feed))} files"


@command("retain")
def _retain(spark, feed, version, key=ORIGIN_KEY):
    """Collapse a stored feed's commits up to --version into one row per active key."""
    maintenance.apply_retention(StoredFeed(spark, feed), key, version)


@command("purge")
def _purge(spark, feed, version, key=ORIGIN_KEY):
    """Purge keys from a stored feed if they were deleted by --version and never reinserted."""
    maintenance.purge_deleted(StoredFeed(spark, feed), key, version)


@command("restore")
def _restore(spark, feed, version):
    """Append a commit that reverts all changes after --version."""
    return f"committed version {maintenance.restore_version(StoredFeed(spark, feed), version)}"


@command("correct")
def _correct(spark, feed, source, version, destination):
    """Write a corrections table for feed rows missing or duplicated up to snapshot --version."""
    snapshot = read_rows(spark, source)
    corrections_table = open_table(spark, destination)
    maintenance.correct_from_snapshot(
        open_feed(spark, feed), snapshot, version, corrections_table
    )
    return corrections_table.read()


@command("dedupe")
def _dedupe(spark, replica, key=ORIGIN_KEY):
    """Deduplicate a replica, keeping the latest row per key, and list the affected keys."""
    return recipient.remove_duplicates(open_table(spark, replica), key).filter(
        "removed_rows > 0"
    )


@command("unused-files")
def _unused_files(spark, table):
    """List the data files that a stored table, feed or publication no longer uses."""
    publication = Publication(spark, table)
    return (
        publication if publication.was_created() else StoredTable(spark, table)
    ).unused_files()
