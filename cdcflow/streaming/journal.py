"""Apply each micro-batch of a stream to a stored table exactly once.

This replaces ``foreachBatch``, which opens a callback port in the Python process. Spark schedules
the batches, assigns their IDs and commits them to its file sink. The table stores the last applied
offset atomically with its rows, so stopping at any point neither loses nor duplicates a batch.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from cdcflow.errors import CheckpointMismatchError
from cdcflow.sources.files import FileSystem
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming.sinks import (
    SinkOffset,
    finished_batches,
    start_file_sink,
    watch_query,
)

ApplyBatch = Callable[[DataFrame, Mapping[str, object]], None]


def apply_batches(
    stream_df: DataFrame,
    table: StoredTable,
    checkpoint: str,
    apply_batch: ApplyBatch,
    trigger_seconds: float | None,
    stop_event: threading.Event | None = None,
) -> None:
    """Call ``apply_batch(batch_df, metadata)`` for each batch not yet applied to ``table``.

    ``apply_batch`` must commit ``metadata`` as table notes in the same write as the batch's
    changes. The sink is stored under ``checkpoint``; its data files are not reread once applied.
    """
    spark = table.spark
    fs = FileSystem(spark, checkpoint)
    checkpoint_dir = f"{fs.qualified(checkpoint)}/{table.current().identity}"
    if (saved_dir := table.note("checkpoint")) and not (
        saved_dir == checkpoint_dir and fs.exists(checkpoint_dir)
    ):
        raise CheckpointMismatchError(
            f"{table.path} can only be continued from {saved_dir}"
        )
    sink_path = f"{checkpoint_dir}/journal"

    def apply_new_batches() -> None:
        for offset, paths in finished_batches(
            spark, sink_path, SinkOffset(*table.note("position", ()))
        ):
            if paths:
                batch_df = spark.read.schema(stream_df.schema).parquet(*paths)
                apply_batch(
                    batch_df, {"position": list(offset), "checkpoint": checkpoint_dir}
                )

    query = start_file_sink(
        stream_df, sink_path, f"{checkpoint_dir}/progress", trigger_seconds
    )
    watch_query(query, apply_new_batches, stop_event)
