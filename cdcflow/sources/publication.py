"""Publish a sender's table to a location shared with its recipients."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cdcflow.errors import TableNotFoundError
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.tables import StoredTable, list_data_files


@dataclass(frozen=True)
class PublishedSnapshot:
    """A snapshot, the last commit version it includes, and the change feed published with it."""

    snapshot: DataFrame
    version: int | None
    feed: StoredFeed | None


class Publication:
    """A destination directory that recipients read. Storage permissions control access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._snapshot = StoredTable(spark, f"{self.path}/snapshot")

    def exists(self) -> bool:
        return self._snapshot.exists()

    def was_created(self) -> bool:
        """Return whether a publication was ever created at this path, even if since withdrawn."""
        return self._snapshot.was_created()

    def publish(
        self,
        snapshot_df: DataFrame,
        version: int | None,
        feed: StoredFeed | None = None,
    ) -> None:
        """Publish a snapshot and an optional change feed, replacing the previous publication.

        The feed goes to a new directory referenced only by the snapshot, which is committed last.
        Recipients therefore switch to the new snapshot and feed atomically.
        """
        feed_name = None
        if feed is not None:
            feed_name = f"changes-{uuid.uuid4().hex}"
            head_version = feed.head()
            StoredFeed(self.spark, f"{self.path}/{feed_name}").overwrite(
                feed.read(end=head_version),
                head=head_version,
                lineage=feed.lineage(),
                rebuild_below=feed.note("rebuild_below"),
            )
        self._snapshot.overwrite(snapshot_df, version=version, feed=feed_name)

    def withdraw(self) -> None:
        """Unpublish the table. No-op if it is not published."""
        self._snapshot.drop()

    def open(self) -> PublishedSnapshot:
        """Return the currently published snapshot with its version and change feed."""
        generation = self._snapshot.current()
        feed_name = generation.notes["feed"]
        return PublishedSnapshot(
            self._snapshot.read_parts(generation.parts, generation.schema),
            generation.notes["version"],
            StoredFeed(self.spark, f"{self.path}/{feed_name}") if feed_name else None,
        )

    def feed(self) -> StoredFeed:
        """Return the currently published change feed."""
        feed = self.open().feed
        if feed is None:
            raise TableNotFoundError(
                f"{self.path} is published without its change feed"
            )
        return feed

    def unused_files(self) -> DataFrame:
        """List data files left by previous publications; see :meth:`StoredTable.unused_files`."""
        feed = self.open().feed if self.exists() else None
        feed_dirs = self._snapshot.files.find(self.path, "changes-*")
        stale_dirs = [
            feed_dir for feed_dir in feed_dirs if feed is None or feed_dir != feed.path
        ]
        return self._snapshot.unused_files().union(
            list_data_files(self.spark, stale_dirs)
        )
