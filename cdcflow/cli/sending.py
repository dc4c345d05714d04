"""Sender-side commands."""

from pyspark.sql import functions as F

from cdcflow.cli.registry import command
from cdcflow.plans import sender
from cdcflow.schema import ORIGIN_KEY, TRAFFIC_SCHEMA
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.landing import read_lines
from cdcflow.sources.opening import open_feed, read_rows, open_table
from cdcflow.sources.publication import Publication
from cdcflow.streaming.ingest import IngestStream
from cdcflow.streaming.sinks import TRIGGER_SECONDS


@command("ingest")
def _ingest(
    spark,
    landing,
    table,
    checkpoint,
    feed=None,
    schema=TRAFFIC_SCHEMA,
    files_per_batch=1,
    trigger=TRIGGER_SECONDS,
):
    """Stream landing CSV files into a table. With --feed, also write one feed commit per file."""
    target = open_table(spark, table)
    stream = IngestStream(landing, target, checkpoint, schema, files_per_batch, trigger)
    if feed is None:
        stream.run()
    else:
        stream.run_with_feed(StoredFeed(spark, feed))


@command("ingest-upserts")
def _ingest_upserts(spark, landing, table, feed, schema=TRAFFIC_SCHEMA, key=ORIGIN_KEY):
    """Upsert new landing files by key, publishing existing keys as updates in the feed."""
    sender.publish_upserts(
        landing, open_table(spark, table), StoredFeed(spark, feed), key, schema
    )


@command("backfill")
def _backfill(spark, landing, table, quarantine, name, schema=TRAFFIC_SCHEMA):
    """Backfill landing files once per --name and quarantine malformed lines."""
    targets = open_table(spark, table), open_table(spark, quarantine)
    sender.backfill(read_lines(spark, landing), *targets, name, schema)
    return targets[1].read()


@command("capture")
def _capture(spark, snapshots, commits, feed, key=ORIGIN_KEY):
    """Append a feed commit for each full snapshot that has not been captured yet."""
    inputs = read_rows(spark, snapshots), read_rows(spark, commits)
    return sender.capture_snapshots(*inputs, StoredFeed(spark, feed), key)


@command("publish")
def _publish(spark, table, share, version=None, feed=None):
    """Publish a table's snapshot at --version. With --feed, also publish its change feed."""
    change_feed = None if feed is None else open_feed(spark, feed)
    Publication(spark, share).publish(read_rows(spark, table), version, change_feed)


@command("publish-commits")
def _publish_commits(spark, feed, share):
    """Append unpublished commits to a publication's feed."""
    sender.publish_new_commits(open_feed(spark, feed), Publication(spark, share))


@command("publish-filtered")
def _publish_filtered(spark, feed, visible, destination, key=ORIGIN_KEY):
    """Write a change feed with a recipient's row-level filter applied."""
    changes = open_feed(spark, feed).read()
    target = open_table(spark, destination)
    sender.publish_filtered(changes, key, F.expr(visible), target)


@command("reset-source")
def _reset_source(spark, table, share=None, feed=None, schema=TRAFFIC_SCHEMA):
    """Unpublish and recreate a source table so that the next ingest reloads every file."""
    publication = None if share is None else Publication(spark, share)
    source_feed = None if feed is None else StoredFeed(spark, feed)
    sender.reset_source(open_table(spark, table), publication, source_feed, schema)
