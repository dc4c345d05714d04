"""Replay stored data as incrementally arriving files, to backfill or test a stream."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.sources.files import FileSystem
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.ledger import EPOCH
from cdcflow.sources.scratch import create_temp_dir

MIN_PART_LINES = 100_000
MAX_PART_LINES = 5_000_000


@dataclass(frozen=True)
class StagedFiles:
    """Files staged in a temporary directory, to be moved into ``inbox`` oldest first.

    ``folders`` maps each original landing directory name to its path under ``inbox``, and
    ``landed_at`` holds the files' original landing times, if available.
    """

    files: FileSystem
    inbox: str
    moves: Sequence[tuple[str, str]]
    file_count: int
    folders: Mapping[str, str] = field(default_factory=dict)
    landed_at: Sequence[datetime] = ()

    def files_per_batch(self, num_batches: int) -> int:
        """Return the batch size needed to process all files in about ``num_batches`` batches."""
        return max(1, math.ceil(self.file_count / num_batches))

    def waves(self, num_steps: int) -> Iterator[int]:
        """Move files to the inbox in ``num_steps`` steps, yielding the running total after each."""
        return self._arrive(
            len(self.moves) * step // num_steps for step in range(1, num_steps + 1)
        )

    def waves_around(self, cutoff: datetime) -> Iterator[int]:
        """Like :meth:`waves`, in two steps: files landed before a UTC cutoff, then the rest."""
        return self._arrive([bisect_left(self.landed_at, cutoff), len(self.moves)])

    def all_at_once(self) -> str:
        """Move all files to the inbox and return its path."""
        next(self.waves(1))
        return self.inbox

    def _arrive(self, end_offsets: Iterable[int]) -> Iterator[int]:
        num_moved = 0
        for end_offset in end_offsets:
            for source, target in self.moves[num_moved:end_offset]:
                self.files.move(source, target)
            num_moved = end_offset
            yield num_moved


def replay_deliveries(df: DataFrame, num_deliveries: int) -> StagedFiles:
    """Split rows round-robin into Parquet deliveries, without shuffling or preserving order."""
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark, "deliveries")
    fs = FileSystem(spark, temp_dir)
    delivery_id = F.monotonically_increasing_id() % num_deliveries
    df.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
        f"{temp_dir}/waiting"
    )
    fs.make_folder(f"{temp_dir}/inbox")
    staged_dirs = fs.find(f"{temp_dir}/waiting", "delivery=*")
    moves = [
        (path, f"{temp_dir}/inbox/delivery-{i}") for i, path in enumerate(staged_dirs)
    ]
    return StagedFiles(
        fs, f"{temp_dir}/inbox", moves, fs.usage(f"{temp_dir}/waiting").files
    )


def replay_landing(
    lines_df: DataFrame, by_folder: bool = False, lines_per_part: int | None = None
) -> StagedFiles:
    """Restore archived lines (``file_path, modified_at, line_no, line_text``) as CSV uploads.

    Lines are written unchanged. A file longer than ``lines_per_part`` (by default about half the
    lines per core) becomes a directory of part files that each repeat the header, so no single
    task has to write the whole file. Archived paths are never reused: uploads are numbered in
    order of landing time and original path. With ``by_folder``, each top-level directory in the
    archive gets its own output directory.
    """
    spark = lines_df.sparkSession
    if lines_per_part is None:
        target_lines = lines_df.count() // (2 * spark.sparkContext.defaultParallelism)
        lines_per_part = min(max(target_lines, MIN_PART_LINES), MAX_PART_LINES)
    temp_dir = create_temp_dir(spark, "landing")
    fs = FileSystem(spark, temp_dir)
    inbox = f"{temp_dir}/inbox"
    uploads = _write_parts(lines_df, lines_per_part, f"{temp_dir}/waiting")

    dir_names = (
        sorted({path.partition("/")[0] for path in uploads}) if by_folder else []
    )
    target_dirs = {name: f"{inbox}/folder-{i:06d}" for i, name in enumerate(dir_names)}
    for target_dir in (inbox, *target_dirs.values()):
        fs.make_folder(target_dir)

    moves = []
    sorted_paths = sorted(uploads, key=lambda path: (uploads[path].landed_at, path))
    for i, path in enumerate(sorted_paths):
        target_dir = target_dirs.get(path.partition("/")[0], inbox)
        moves.append(
            (_assemble_upload(fs, uploads[path]), f"{target_dir}/upload-{i:09d}.csv")
        )
    file_count = sum(len(upload.parts) for upload in uploads.values())
    landed_at = [uploads[path].landed_at for path in sorted_paths]
    return StagedFiles(fs, inbox, moves, file_count, target_dirs, landed_at)


@dataclass
class _Upload:
    """Metadata for an archived file, including the staging directory for its parts."""

    digest: str
    folder: str
    landed_at: datetime
    header: str = ""
    parts: set[int] = field(default_factory=set)


def _write_parts(
    lines_df: DataFrame, lines_per_part: int, staging_dir: str
) -> dict[str, _Upload]:
    """Write each file as parts with a header, and return upload metadata by original path."""
    line_no = F.col("line_no")
    lines_df = lines_df.withColumns(
        {"digest": F.md5("file_path"), "part": F.floor(line_no / lines_per_part)}
    )
    header = F.when(line_no == 1, F.col("line_text")).alias("header")
    summary_df = lines_df.groupBy("file_path", "digest", "part", header).agg(
        F.max("modified_at")
    )
    uploads = {}
    for path, digest, part, first_line, modified_at in summary_df.collect():
        upload = uploads.setdefault(
            path, _Upload(digest, f"{staging_dir}/digest={digest}", modified_at)
        )
        upload.landed_at = max(upload.landed_at, modified_at)
        upload.parts.add(part)
        if first_line is not None:
            upload.header = first_line

    headers_df = create_local_df(
        lines_df.sparkSession,
        [
            (u.digest, part, None, u.header)
            for u in uploads.values()
            for part in u.parts
        ],
        "digest string, part long, line_no long, line_text string",
    )
    (
        headers_df.union(lines_df.filter(line_no != 1).select(*headers_df.columns))
        .repartition("digest", "part")
        .sortWithinPartitions("digest", "part", line_no.asc_nulls_first())
        .drop("line_no")
        .write.partitionBy("digest", "part")
        .text(staging_dir, compression="none")
    )
    return uploads


def _assemble_upload(fs: FileSystem, upload: _Upload) -> str:
    """Set each part's modification time and return the file or directory to move to the inbox."""
    part_paths = fs.find(upload.folder, "part=*/part-*")
    for part_path in part_paths:
        fs.set_modified(
            part_path, max((upload.landed_at - EPOCH) // timedelta(milliseconds=1), 0)
        )
    if len(part_paths) == 1:
        return part_paths[0]
    upload_dir = f"{upload.folder}/whole"
    fs.make_folder(upload_dir)
    for i, part_path in enumerate(part_paths):
        fs.move(part_path, f"{upload_dir}/part-{i:06d}.csv")
    return upload_dir
