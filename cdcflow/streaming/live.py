"""Run a sender and polling recipients concurrently to measure replication lag."""

from __future__ import annotations

import threading
import time
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cdcflow.plans.recipient import incremental_sync
from cdcflow.schema import Key, feed_schema, replica_schema
from cdcflow.session import run_concurrently
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.landing import list_files
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming.ingest import IngestStream

POLL_LOG_DDL = (
    "recipient_name string, poll_no int, elapsed_seconds double, synced_version long, "
    "commits_behind long, uploads_behind long, stale_seconds double, replica_rows long"
)


class Poller(NamedTuple):
    """A recipient's replica and its polling interval."""

    replica: StoredTable
    pause_seconds: float


class LiveRun:
    """Publishes a landing folder on the ingest stream's trigger while recipients poll the feed."""

    def __init__(self, ingest: IngestStream, feed: StoredFeed, key: Key) -> None:
        self._ingest = ingest
        self._feed = feed
        self._key = key
        self._stop = threading.Event()
        self._started = time.monotonic()
        self._landings: list[tuple[float, int]] = []

    def until_current(self, pollers: Mapping[str, Poller]) -> DataFrame:
        """Run until every recipient has synced all landed uploads, and return one row per poll.

        ``commits_behind`` and ``uploads_behind`` count the published commits and landed uploads
        missing from the replica when a poll ends. ``stale_seconds`` is the time since the oldest
        missing upload was first seen, or 0 if there is none.
        """
        spark = self._feed.spark
        self._feed.create(feed_schema(self._ingest.schema))
        self._count_uploads()

        def run_sender() -> None:
            try:
                self._ingest.run_with_feed(self._feed, self._stop)
            finally:
                self._stop.set()

        def run_recipients() -> list[list[tuple]]:
            try:
                return run_concurrently(
                    spark, *(partial(self._poll, *item) for item in pollers.items())
                )
            finally:
                self._stop.set()

        _, poll_logs = run_concurrently(spark, run_sender, run_recipients)
        return create_local_df(
            spark, [row for poll_log in poll_logs for row in poll_log], POLL_LOG_DDL
        )

    def _poll(self, recipient_name: str, poller: Poller) -> list[tuple]:
        poller.replica.create(replica_schema(self._feed.current().schema))
        poll_log, synced_version, row_count = [], 0, 0
        while True:
            sender_stopped = self._stop.wait(poller.pause_seconds)
            if (self._feed.head() or 0) > synced_version:
                synced_version = incremental_sync(
                    self._feed, poller.replica, self._key, view=None
                ).head
                row_count = poller.replica.read().count()
            head_version = self._feed.head() or 0
            upload_count = self._count_uploads()
            now = time.monotonic()
            stale_since = min(
                (ts for ts, count in self._landings if count > synced_version),
                default=now,
            )
            lag_metrics = (
                head_version - synced_version,
                upload_count - synced_version,
                now - stale_since,
            )
            poll_log.append(
                (
                    recipient_name,
                    len(poll_log) + 1,
                    now - self._started,
                    synced_version,
                    *lag_metrics,
                    row_count,
                )
            )
            if sender_stopped or synced_version >= upload_count:
                return poll_log

    def _count_uploads(self) -> int:
        uploads_df = (
            list_files(self._feed.spark, self._ingest.landing)
            .select("upload")
            .distinct()
        )
        counted_at = time.monotonic()
        count = uploads_df.count()
        self._landings.append((counted_at, count))
        return count
