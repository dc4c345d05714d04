"""Stored feed maintenance: file compaction, retention, key purging and recovery from bad commits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.errors import CdcFlowError, ConcurrentChangeError
from cdcflow.functions.changes import utc_now
from cdcflow.operators.multiset import compute_corrections, compute_rollback_changes
from cdcflow.operators.retention import collapse_history, purge_deleted_keys
from cdcflow.schema import FEED_TIMESTAMP_COL, FEED_VERSION_COL, Key
from cdcflow.sources.feeds import StoredFeed, prune_parts_by_version
from cdcflow.sources.files import FileSystem
from cdcflow.sources.tables import Generation, StoredTable

TARGET_FILE_BYTES = 128 * 1024**2


def compact_files(
    table: StoredTable,
    target_bytes: int = TARGET_FILE_BYTES,
    as_of: Generation | None = None,
) -> int:
    """Compact the small files of a feed or table into files of about ``target_bytes``.

    Returns the number of files replaced. Directories that have well-sized files or are written by
    a stream are skipped, concurrent commits are preserved, and readers keep using the old files
    until they reload the table. ``as_of`` limits compaction to an earlier generation's files.
    """
    generation = as_of or table.current()
    parts = [part for part in generation.parts if not part.own_layout]
    usage_by_part = {
        part: FileSystem(table.spark, part.path).usage(part.path) for part in parts
    }
    small_file_parts = {
        part: usage
        for part, usage in usage_by_part.items()
        if usage.size < usage.files * target_bytes / 4
    }
    num_input_files = sum(usage.files for usage in small_file_parts.values())
    total_bytes = sum(usage.size for usage in small_file_parts.values())
    # Parallelize small inputs across the cores too, keeping files at least 1/16 of the target size.
    parallelism = min(
        table.spark.sparkContext.defaultParallelism, 16 * total_bytes // target_bytes
    )
    num_output_files = max(math.ceil(total_bytes / target_bytes), parallelism)
    if num_output_files >= num_input_files:
        return 0
    table.pack(generation, list(small_file_parts), num_output_files)
    return num_input_files


def apply_retention(feed: StoredFeed, key: Key, cutoff: int) -> None:
    """Collapse the commits up to ``cutoff`` to one row per live key, without rewriting later parts.

    This drops the deletes in that range, so the cutoff is recorded, and syncs reject
    replicas that are behind it.
    """
    generation = feed.current()
    parts_to_rewrite = prune_parts_by_version(generation, None, cutoff)
    retained_rows = collapse_history(
        feed.read_parts(parts_to_rewrite, generation.schema), key, cutoff
    )
    feed.replace(
        generation,
        parts_to_rewrite,
        retained_rows,
        **_build_retention_metadata(feed, generation, cutoff),
    )


def purge_deleted(feed: StoredFeed, key: Key, cutoff: int) -> None:
    """Rewrite the feed without the keys deleted at or before ``cutoff`` and never reinserted.

    As with :func:`apply_retention`, replicas behind the cutoff must be rebuilt. The erasure is
    complete once the feed's unreferenced files have been removed from storage.
    """
    generation = feed.current()
    retained_rows = purge_deleted_keys(
        feed.read_parts(generation.parts, generation.schema), key, cutoff
    )
    feed.replace(
        generation,
        generation.parts,
        retained_rows,
        **_build_retention_metadata(feed, generation, cutoff),
    )


def restore_version(feed: StoredFeed, version: int) -> int:
    """Append one commit that rolls back all commits after ``version``, and return its version."""
    feed.check_continuity(version)
    head_version = feed.head() or 0
    rollback_changes = _add_commit_metadata(
        compute_rollback_changes(feed.read(version + 1, head_version)), head_version + 1
    )
    if not feed.commit(rollback_changes, through=head_version + 1):
        raise ConcurrentChangeError(
            f"another job committed to {feed.path}; run this one again"
        )
    return head_version + 1


def correct_from_snapshot(
    feed: StoredFeed, snapshot: DataFrame, version: int, corrections: StoredTable
) -> None:
    """Overwrite ``corrections`` with changes that fix missing or duplicate rows up to a snapshot.

    The corrections are feed rows at the snapshot's ``version``. Replaying them with the feed, as a
    multiset, yields the snapshot plus the later commits. They are never written to the feed itself,
    where a keyed sync would mistake them for a key's latest change.
    """
    feed.check_continuity(version)
    if version > (head_version := feed.head() or 0):
        raise CdcFlowError(
            f"snapshot {version} is beyond the feed's last version, {head_version}"
        )
    corrections.overwrite(
        _add_commit_metadata(
            compute_corrections(feed.read(end=version), snapshot), version
        )
    )


def _add_commit_metadata(changes: DataFrame, version: int) -> DataFrame:
    return changes.withColumns(
        {FEED_VERSION_COL: F.lit(version).cast("long"), FEED_TIMESTAMP_COL: utc_now()}
    )


def _build_retention_metadata(
    feed: StoredFeed, generation: Generation, cutoff: int
) -> dict[str, int | None]:
    """Build metadata that records the cutoff and preserves the head version when rows are removed."""
    head_version = feed.head()
    metadata = {
        "rebuild_below": max(
            min(cutoff, head_version or 0), generation.notes.get("rebuild_below") or 0
        )
    }
    if generation.notes.get("head") is None:
        metadata["head"] = head_version
    return metadata
