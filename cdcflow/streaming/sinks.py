"""Start and monitor streaming queries that write to Spark's exactly-once Parquet sink."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cdcflow.errors import CheckpointMismatchError
from cdcflow.sources.files import FileSystem, escape_glob, plain_path

TRIGGER_SECONDS = 30.0
WATCH_INTERVAL_SECONDS = 1.0
SINK_METADATA_DIR = "_spark_metadata"


class SinkOffset(NamedTuple):
    """A read offset in a file sink: the next Spark batch ID and the last file read."""

    next_batch: int = 0
    last_file: str | None = None


def start_file_sink(
    stream_df: DataFrame, sink_path: str, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start appending a stream to ``sink_path``, exactly once across failures and restarts."""
    spark = stream_df.sparkSession
    # With a new checkpoint, the sink would treat the first batches as retries and skip them.
    has_batches = FileSystem(spark, sink_path).last_name(
        f"{sink_path}/{SINK_METADATA_DIR}", "[0-9]*"
    )
    if has_batches and not FileSystem(spark, checkpoint).exists(checkpoint):
        raise CheckpointMismatchError(f"{sink_path} has rows, but {checkpoint} is gone")

    writer = stream_df.writeStream.format("parquet").outputMode("append")
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
    return writer.start(sink_path, checkpointLocation=checkpoint)


def finished_batches(
    spark: SparkSession, sink_path: str, offset: SinkOffset
) -> Iterator[tuple[SinkOffset, list[str]]]:
    """Yield the end offset and file paths of each batch committed to the sink since ``offset``.

    Spark writes one metadata log per batch ID. It periodically writes a compacted log of all files
    so far instead, and later deletes the earlier logs. Each log is therefore read in reverse,
    stopping at the last file already processed.
    """
    fs = FileSystem(spark, sink_path)
    log_dir = f"{sink_path}/{SINK_METADATA_DIR}"

    def find_next_log(batch_id: int) -> tuple[int, str] | None:
        if fs.exists(f"{log_dir}/{batch_id}"):
            return batch_id, f"{log_dir}/{batch_id}"
        compact_paths = fs.find(log_dir, "[0-9]*.compact")
        compact_logs = (
            (int(path.rpartition("/")[2].partition(".")[0]), path)
            for path in compact_paths
        )
        return min(
            (entry for entry in compact_logs if entry[0] >= batch_id), default=None
        )

    while next_log := find_next_log(offset.next_batch):
        batch_id, log_path = next_log
        entries = (
            json.loads(line) for line in fs.lines_from_end(log_path) if line[0] == "{"
        )
        logged_paths = (plain_path(entry["path"]) for entry in entries)
        new_paths = list(takewhile(lambda path: path != offset.last_file, logged_paths))
        offset = SinkOffset(
            batch_id + 1, new_paths[0] if new_paths else offset.last_file
        )
        yield offset, [escape_glob(path) for path in new_paths]


def watch_query(
    query: StreamingQuery,
    on_progress: Callable[[], object],
    stop_event: threading.Event | None = None,
    min_interval_seconds: float = 0,
) -> None:
    """Call ``on_progress`` whenever the query makes progress, and once more after it terminates.

    While it runs, calls are at least ``min_interval_seconds`` apart. Returns when the query ends or
    ``stop_event`` is set. If the query or callback fails, stops the query and raises the error.
    """
    last_timestamp = None
    next_call_at = time.monotonic() + min_interval_seconds
    try:
        while not query.awaitTermination(WATCH_INTERVAL_SECONDS) and not (
            stop_event and stop_event.is_set()
        ):
            progress = query.lastProgress
            if (
                progress is not None
                and progress.timestamp != last_timestamp
                and time.monotonic() >= next_call_at
            ):
                last_timestamp, next_call_at = (
                    progress.timestamp,
                    time.monotonic() + min_interval_seconds,
                )
                on_progress()
    finally:
        query.stop()
    on_progress()
