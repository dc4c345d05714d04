"""Persistent mapping from landed uploads to commit versions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcflow.schema import FEED_TIMESTAMP_COL, FEED_VERSION_COL
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.files import FileSystem, escape_glob, plain_path
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.landing import FILE_ID_COL, list_files
from cdcflow.sources.tables import StoredTable

LEDGER_DDL = f"file_path string, {FILE_ID_COL} long, {FEED_VERSION_COL} long, {FEED_TIMESTAMP_COL} timestamp_ntz"
EPOCH = datetime(1970, 1, 1)
MAX_LEDGER_PARTS = 32
ENTRIES_PER_FILE = 1_000_000


class LedgerEntry(NamedTuple):
    """A landed file with its commit version and timestamp."""

    file_path: str
    file_id: int
    version: int
    committed_at: datetime

    @property
    def location(self) -> str:
        """The file's URI as a glob-escaped path for Spark readers."""
        return escape_glob(plain_path(self.file_path))


class UploadLedger:
    """Assigns versions to a feed's uploads, starting at 1, ordered by landing time and then path.

    A version is persisted before any row uses it, so it is stable across restarts and late files.
    Uploads with no rows, including zero-byte files, also get a version. The commit timestamp is
    the later of the upload's landing time and the previous commit's timestamp.
    """

    def __init__(self, feed: StoredFeed) -> None:
        self._feed = feed
        self._table = StoredTable(
            feed.spark, f"{feed.path}/ledger-{feed.current().identity}"
        )
        self._table.create(StructType.fromDDL(LEDGER_DDL))

    def pending(self, landing_dir: str) -> list[LedgerEntry]:
        """Assign versions to new uploads and return the files not yet in the feed, in order.

        Only metadata for pending files is collected, never file contents or ingested paths.
        """
        head_version = self._feed.head() or 0
        version = F.col(FEED_VERSION_COL)
        pending_files = (
            list_files(self._table.spark, landing_dir)
            .join(self._table.read(), ["file_path", FILE_ID_COL], "full")
            .filter(version.isNull() | (version > head_version))
            .collect()
        )
        entries = [
            LedgerEntry(
                row.file_path,
                row[FILE_ID_COL],
                row[FEED_VERSION_COL],
                row[FEED_TIMESTAMP_COL],
            )
            for row in pending_files
            if row[FEED_VERSION_COL] is not None
        ]
        if new_files := [row for row in pending_files if row[FEED_VERSION_COL] is None]:
            entries += self._enter(new_files, head_version)
        return sorted(entries, key=lambda entry: (entry.version, entry.file_path))

    def _enter(self, new_files: Sequence[Row], head_version: int) -> list[LedgerEntry]:
        uploads = defaultdict(list)
        for row in new_files:
            uploads[row.upload].append(row)
        commit_order = sorted(
            (max(map(self._modified, rows)), name) for name, rows in uploads.items()
        )

        generation = self._table.current()
        version = max(head_version, generation.notes.get("last_version", 0))
        commit_ms = generation.notes.get("last_millis", 0)
        entries = []
        for modified_ms, name in commit_order:
            version = version + 1
            commit_ms = max(commit_ms, modified_ms)
            committed_at = EPOCH + timedelta(milliseconds=commit_ms)
            for row in uploads[name]:
                entries.append(
                    LedgerEntry(row.file_path, row[FILE_ID_COL], version, committed_at)
                )
        entries_df = entries_to_df(self._table.spark, entries).coalesce(1)
        self._table.replace(
            generation, (), entries_df, last_version=version, last_millis=commit_ms
        )
        if len(generation.parts) >= MAX_LEDGER_PARTS:
            self._table.pack(
                generation, generation.parts, files=version // ENTRIES_PER_FILE + 1
            )
        return entries

    def _modified(self, file_info: Row) -> int:
        if file_info.modified_ms is not None:
            return file_info.modified_ms
        path = plain_path(file_info.file_path)
        return FileSystem(self._table.spark, path).modified(path)


def entries_to_df(spark: SparkSession, entries: Sequence[LedgerEntry]) -> DataFrame:
    """Convert ledger entries to a DataFrame that can be joined on the file ID."""
    return create_local_df(spark, entries, LEDGER_DDL)
