"""A stored change feed: versioned commits, appended in order and readable from any version."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.errors import RebuildRequiredError
from cdcflow.operators.feed import changes_between, get_max_value
from cdcflow.schema import FEED_VERSION_COL
from cdcflow.sources.files import FileSystem
from cdcflow.sources.frames import conform_to_schema
from cdcflow.sources.tables import Generation, TablePart, StoredTable, cluster_by_range

VERSIONS_PER_FOLDER = 32


class StoredFeed(StoredTable):
    """A change feed partitioned into directories by version range.

    Reads prune directories before the start version without listing or opening them, so sync
    cost scales with the backlog rather than the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        versions_per_folder: int = VERSIONS_PER_FOLDER,
    ) -> None:
        super().__init__(spark, path)
        self.versions_per_folder = versions_per_folder
        self._scanned_head: tuple[str, int | None] = ("", None)

    def read(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Read versions ``start`` to ``end``. Both bounds are inclusive and optional."""
        generation = self.current()
        df = self.read_parts(
            prune_parts_by_version(generation, start, end), generation.schema
        )
        return changes_between(df, start, end)

    def head(self) -> int | None:
        """Return the latest commit version, including empty commits, or None if there is none."""
        return self._head(self.current())

    def fingerprint(
        self, end: int | None = None, as_of: Generation | None = None
    ) -> str:
        """Hash metadata to detect possible changes up to version ``end`` without reading rows."""
        parts = prune_parts_by_version(as_of or self.current(), None, end)
        # Only external directories, which have no known version range, can grow.
        sizes = [
            FileSystem(self.spark, part.path).size(part.path)
            for part in parts
            if not part.covers
        ]
        return hashlib.sha256(repr((end, parts, sizes)).encode()).hexdigest()

    def lineage(self) -> str | None:
        """Return the lineage ID, or None if unknown. Copies share it; a feed reset changes it."""
        return self.note("lineage")

    def check_continuity(
        self, synced_version: int | None, lineage: str | None = None
    ) -> None:
        """Raise if a consumer at ``synced_version`` of ``lineage`` cannot resume from this feed."""
        metadata = self.current().notes
        if lineage and metadata.get("lineage") not in (None, lineage):
            raise RebuildRequiredError(
                f"{self.path} was started over; what followed the earlier feed must be rebuilt"
            )
        if synced_version and synced_version < (
            metadata.get("rebuild_below") or synced_version
        ):
            raise RebuildRequiredError(
                f"{self.path} has dropped deletes up to version {metadata['rebuild_below']}; "
                f"what was synced only to version {synced_version} must be rebuilt"
            )

    def overwrite(self, df: DataFrame, **metadata: Any) -> None:
        super().overwrite(df, **{"head": None, **metadata})

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows of any version, e.g. late data. Not idempotent, unlike :meth:`commit`."""
        generation = self.current()
        head_versions = {
            self._head(generation),
            get_max_value(df, FEED_VERSION_COL),
        } - {None}
        self.replace(
            generation, (), df, head=max(head_versions, default=None), **metadata
        )

    def commit(
        self, df: DataFrame, through: int, *, skip_empty: bool = False, **metadata: Any
    ) -> bool:
        """Append the commits in ``df`` that are newer than the head, up to version ``through``.

        Already committed versions are skipped, so retries are idempotent. With ``skip_empty``,
        the head is unchanged if there are no new rows. Returns whether the head advanced.
        """
        generation = self.current()
        head = self._head(generation)
        if head is not None and through <= head:
            return False
        start = None if head is None else head + 1
        new_changes_df = conform_to_schema(
            changes_between(df, start, through), generation.schema
        )
        parts = [
            _clip_version_range(part, start, through)
            for part in self.write(new_changes_df)
        ]
        if skip_empty and not parts:
            return False
        lineage = generation.notes.get("lineage", generation.identity)
        self.switch(generation, add=parts, head=through, lineage=lineage, **metadata)
        return True

    def write(self, df: DataFrame) -> list[TablePart]:
        range_size = self.versions_per_folder
        version = F.col(FEED_VERSION_COL)
        partition_exprs = {"from_version": version - F.pmod(version, F.lit(range_size))}
        parts = self.write_split(df, partition_exprs, gather=False)
        return [
            TablePart(path, (int(first), int(first) + range_size - 1))
            for path, (first,), _ in parts
        ]

    def pack(
        self, generation: Generation, parts: Sequence[TablePart], files: int
    ) -> None:
        """Compact ``parts`` into one directory covering their full range, ordered by version."""
        df = cluster_by_range(
            self.read_parts(parts, generation.schema), [FEED_VERSION_COL], files
        )
        (compacted_part,) = super().write(df)
        if all(part.covers for part in parts):
            start_versions, end_versions = zip(*(part.covers for part in parts))
            compacted_part = compacted_part._replace(
                covers=(min(start_versions), max(end_versions))
            )
        self.switch(generation, add=[compacted_part], remove=parts)

    def _head(self, generation: Generation) -> int | None:
        if (head := generation.notes.get("head")) is not None:
            return head
        cached = self._scanned_head
        fingerprint = self.fingerprint(as_of=generation)
        if cached[0] != fingerprint:
            latest_start = max(
                (part.covers[0] for part in generation.parts if part.covers),
                default=None,
            )
            df = self.read_parts(
                prune_parts_by_version(generation, latest_start, None),
                generation.schema,
            )
            head = get_max_value(df, FEED_VERSION_COL) if generation.parts else None
            cached = self._scanned_head = fingerprint, head
        return cached[1]


def prune_parts_by_version(
    generation: Generation, start: int | None, end: int | None
) -> list[TablePart]:
    """Return the feed parts that may contain a version in the inclusive range."""

    def overlaps(first: int, last: int) -> bool:
        return (start is None or last >= start) and (end is None or first <= end)

    return [
        part for part in generation.parts if not part.covers or overlaps(*part.covers)
    ]


def _clip_version_range(part: TablePart, start: int | None, end: int) -> TablePart:
    first, last = part.covers
    return part._replace(
        covers=(first if start is None else max(first, start), min(last, end))
    )
