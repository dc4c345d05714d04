"""Stream landed CSV files into the sender's source table and, optionally, its change feed."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cdcflow.errors import CheckpointMismatchError
from cdcflow.plans.recipient import full_refresh
from cdcflow.schema import FEED_TYPE_COL, INSERT, TRAFFIC_SCHEMA, feed_schema
from cdcflow.session import run_concurrently
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.files import FileSystem
from cdcflow.sources.frames import conform_to_schema, create_empty_df
from cdcflow.sources.landing import (
    FILE_ID_COL,
    read_csv,
    report_hidden_uploads,
    stream_csv,
)
from cdcflow.sources.ledger import LedgerEntry, UploadLedger, entries_to_df
from cdcflow.sources.tables import Generation, TablePart, StoredTable
from cdcflow.streaming.sinks import (
    TRIGGER_SECONDS,
    SinkOffset,
    finished_batches,
    start_file_sink,
    watch_query,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestStream:
    """Streams one landing folder into a table, which other folders' streams may share.

    Progress is stored under ``checkpoint``, separately for each folder and table identity, so
    dropping the table also resets its progress. ``labels`` are constant string columns prepended
    to the schema to record each row's lineage.
    """

    landing: str
    table: StoredTable
    checkpoint: str
    schema: StructType = field(default_factory=lambda: TRAFFIC_SCHEMA)
    files_per_batch: int = 1
    trigger_seconds: float | None = TRIGGER_SECONDS
    labels: Mapping[str, str] = field(default_factory=dict)

    def start(self) -> StreamingQuery:
        """Create the table if needed and start appending every landed row exactly once."""
        return self._start(by_file=False)

    def run(self, stop_event: threading.Event | None = None) -> None:
        """Run the stream until it terminates or ``stop_event`` is set."""
        watch_query(self.start(), self._after_batches, stop_event)

    def run_with_feed(
        self, feed: StoredFeed, stop_event: threading.Event | None = None
    ) -> None:
        """Run the stream and publish each ingested upload as one commit of inserts.

        Commits follow ledger order. An upload ingested out of order waits for earlier uploads,
        so versions do not depend on batch size or restarts. A feed supports only one such
        producer.
        """
        feed.create(feed_schema(self._table_schema()))
        self.table.create(self._table_schema())
        committer = _Committer(self, self._sink(), feed)

        def publish_commits() -> None:
            committer.commit_ready()
            self._after_batches()

        # Backlog batches run back to back, so publish several at a time.
        min_interval_seconds = TRIGGER_SECONDS if self.trigger_seconds is None else 0
        watch_query(
            self._start(by_file=True), publish_commits, stop_event, min_interval_seconds
        )

    def _after_batches(self) -> None:
        self.table.refresh()
        report_hidden_uploads(self.table.spark, self.landing)

    def _start(self, by_file: bool) -> StreamingQuery:
        self.table.create(self._table_schema())
        generation = self.table.current()
        sink_path = self._sink()
        checkpoint = self._attach(generation, sink_path, by_file)
        stream_df = stream_csv(
            self.table.spark, self.landing, self.schema, self.files_per_batch
        )
        stream_df = stream_df.withColumns(
            {name: F.lit(value) for name, value in self.labels.items()}
        )
        sink_schema = _with_file_id(generation.schema) if by_file else generation.schema
        return start_file_sink(
            conform_to_schema(stream_df, sink_schema),
            sink_path,
            checkpoint,
            self.trigger_seconds,
        )

    def _attach(self, generation: Generation, sink_path: str, by_file: bool) -> str:
        """Register the sink as a table part and return the only checkpoint path it may use."""
        stream_name = sink_path.rpartition("/")[2]
        part = TablePart(sink_path, own_layout=True)
        checkpoint = FileSystem(self.table.spark, self.checkpoint).qualified(
            f"{self.checkpoint}/{stream_name}"
        )
        stream_config = {"checkpoint": checkpoint, "with_feed": by_file}
        if stream_name not in generation.notes:
            self.table.files.make_folder(sink_path)
            self.table.switch(generation, add=[part], **{stream_name: stream_config})
        elif generation.notes[stream_name] != stream_config:
            raise CheckpointMismatchError(
                f"{self.landing} is already read with {generation.notes[stream_name]}"
            )
        elif part not in generation.parts:
            raise CheckpointMismatchError(
                f"{self.table.path} was overwritten; reset it to ingest"
            )
        return checkpoint

    def _table_schema(self) -> StructType:
        label_fields = [StructField(name, StringType()) for name in self.labels]
        return StructType([*label_fields, *self.schema])

    def _sink(self) -> str:
        landing_path = FileSystem(self.table.spark, self.landing).qualified(
            self.landing
        )
        stream_id = uuid.uuid5(uuid.UUID(self.table.current().identity), landing_path)
        return f"{self.table.path}/data/stream-{stream_id.hex}"


class _Committer:
    """Publishes a stream's output rows, tagged with their source file IDs, as feed commits."""

    def __init__(self, ingest: IngestStream, sink_path: str, feed: StoredFeed) -> None:
        self._ingest = ingest
        self._sink = sink_path
        self._feed = feed
        self._ledger = UploadLedger(feed)
        self._note = sink_path.rpartition("/")[2]
        self._position = SinkOffset(*feed.note(self._note, ()))
        self._written_to: dict[int, tuple[str, ...]] = {}
        self._has_rows: dict[int, bool] = {}
        self._has_run = False

    def commit_ready(self) -> None:
        """Commit ready uploads in order. Repeat calls run no Spark job without a new batch."""
        spark = self._feed.spark
        batches = dict(finished_batches(spark, self._sink, self._position))
        if self._has_run and not batches:
            return
        self._has_run, self._position = True, max(batches, default=self._position)
        output_paths = tuple(path for paths in batches.values() for path in paths)
        ingested_ids, pending = run_concurrently(
            spark,
            lambda: _collect_file_ids(self._read(output_paths)),
            lambda: self._ledger.pending(self._ingest.landing),
        )
        self._written_to |= {
            entry.file_id: output_paths
            for entry in pending
            if entry.file_id in ingested_ids
        }
        if ready := self._ready(pending):
            self._commit(ready)

    def _ready(self, pending: Sequence[LedgerEntry]) -> list[LedgerEntry]:
        """Return the entries of the leading uploads whose files are all ingested or empty."""
        not_ingested = [
            entry for entry in pending if entry.file_id not in self._written_to
        ]
        self._look_into(
            [entry for entry in not_ingested if entry.file_id not in self._has_rows]
        )
        blocking_entry = next(
            (entry for entry in not_ingested if self._has_rows[entry.file_id]), None
        )
        if blocking_entry is None:
            return list(pending)
        log.info(
            "commit %d waits for %s", blocking_entry.version, blocking_entry.file_path
        )
        return [entry for entry in pending if entry.version < blocking_entry.version]

    def _look_into(self, entries: Sequence[LedgerEntry]) -> None:
        """Check which of the landed files have rows in a single job, and cache the result."""
        if entries:
            paths = [entry.location for entry in entries]
            schema = self._ingest.schema
            non_empty_ids = _collect_file_ids(
                read_csv(self._feed.spark, paths, schema, with_file_id=True)
            )
            self._has_rows |= {
                entry.file_id: entry.file_id in non_empty_ids for entry in entries
            }

    def _commit(self, entries: Sequence[LedgerEntry]) -> None:
        path_groups = {}
        for entry in entries:
            self._has_rows.pop(entry.file_id, None)
            if paths := self._written_to.pop(entry.file_id, ()):
                path_groups[paths[0]] = paths
        inserts_df = (
            self._read([path for paths in path_groups.values() for path in paths])
            .join(
                entries_to_df(self._feed.spark, entries).drop("file_path"), FILE_ID_COL
            )
            .withColumn(FEED_TYPE_COL, F.lit(INSERT))
        )
        # Don't save the offset while out-of-order uploads are pending: a restart must reread them.
        metadata = {} if self._written_to else {self._note: list(self._position)}
        self._feed.commit(inserts_df, through=entries[-1].version, **metadata)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self._feed.spark
        sink_schema = _with_file_id(self._ingest.table.current().schema)
        return (
            spark.read.schema(sink_schema).parquet(*paths)
            if paths
            else create_empty_df(spark, sink_schema)
        )


def ingest_and_refresh(ingest: IngestStream, replica: StoredTable) -> None:
    """Ingest all available files, then overwrite ``replica`` with the source table."""
    replace(ingest, trigger_seconds=None).run()
    full_refresh(ingest.table.read(), replica)


def start_folder_streams(
    folders: Mapping[str, str], table: StoredTable, checkpoint: str, **options
) -> dict[str, StreamingQuery]:
    """Start one :class:`IngestStream` per landing folder, with its name in the ``folder`` column.

    Each stream has its own checkpoint, so it can be stopped and restarted independently.
    """
    queries = {}
    try:
        for name, landing_path in folders.items():
            ingest = IngestStream(
                landing_path, table, checkpoint, labels={"folder": name}, **options
            )
            queries[name] = ingest.start()
    except BaseException:
        for query in queries.values():
            query.stop()
        raise
    return queries


def _collect_file_ids(df: DataFrame) -> set[int]:
    return {row[0] for row in df.select(FILE_ID_COL).distinct().collect()}


def _with_file_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField(FILE_ID_COL, LongType())])
