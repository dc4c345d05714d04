"""Test helpers for building small DataFrames, tables and input files."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.sources.datasets import TABLE_SCHEMAS, TRAFFIC_DDL
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.tables import StoredTable

PRE, POST = "update_preimage", "update_postimage"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def commit_time_for(version: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=version)


def make_table_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """From rows of (origin, amount)."""
    return create_local_df(spark, rows, TRAFFIC_DDL)


def make_replica_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """From rows of (origin, amount, latest_version)."""
    return create_local_df(spark, rows, TABLE_SCHEMAS["sync_replica"])


def make_snapshots_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """From rows of (origin, amount, snapshot_version)."""
    return create_local_df(spark, rows, TABLE_SCHEMAS["source_snapshots"])


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """From rows of (origin, amount, type, version)."""
    return create_local_df(
        spark,
        [(*row, commit_time_for(row[-1])) for row in rows],
        TABLE_SCHEMAS["change_feed"],
    )


def make_changes_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """From rows of (origin, amount, type, version)."""
    return create_local_df(
        spark,
        [(*row, commit_time_for(row[-1])) for row in rows],
        TABLE_SCHEMAS["staged_changes"],
    )


def create_stored_table(df: DataFrame, path: Path) -> StoredTable:
    table = StoredTable(df.sparkSession, str(path))
    table.overwrite(df)
    return table


def create_stored_feed(
    spark: SparkSession, path: Path, rows: Sequence[tuple], **options
) -> StoredFeed:
    feed = StoredFeed(spark, str(path), **options)
    feed.overwrite(make_feed_df(spark, rows).coalesce(1))
    return feed


def commit(feed: StoredFeed, rows: Sequence[tuple]) -> bool:
    return feed.commit(
        make_feed_df(feed.spark, rows).coalesce(1), through=max(row[-1] for row in rows)
    )


def to_multiset(rows: DataFrame | StoredTable | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, excluding commit timestamp columns."""
    if isinstance(rows, StoredTable):
        rows = rows.read()
    if isinstance(rows, DataFrame):
        rows = rows.drop("_commit_timestamp", "commit_timestamp").collect()
    return Counter(map(tuple, rows))


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a dataset's Parquet table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_landing_file(
    landing_dir: Path, name: str, lines: Sequence[str], day: float = 0
) -> None:
    """Atomically write a CSV file, with no trailing newline, to a landing directory."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text("\n".join(["origin,amount", *lines]), encoding="utf-8")
    mtime = 1_704_067_200 + day * 86_400
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(path)


def deliver(input_dir: Path, name: str, df: DataFrame) -> None:
    """Write ``df`` to ``input_dir`` as one Parquet file with a later mtime than existing files."""
    input_dir.mkdir(exist_ok=True)
    path = input_dir / f"{name}.parquet"
    pq.write_table(df.toArrow(), path)
    mtime = 1_704_067_200 + len(list(input_dir.iterdir()))
    os.utime(path, (mtime, mtime))


def fast_forward_checkpoint(
    checkpoint_dir: Path,
    sink_dir: Path,
    num_batches: int,
    started_at_ms: int = 0,
    earlier_files: Sequence[str] = (),
) -> None:
    """Advance a stream's checkpoint and sink log to simulate ``num_batches`` completed batches.

    The stream must have run one batch, and ``num_batches`` must be a multiple of ten.
    """
    offsets = (checkpoint_dir / "offsets/0").read_text()
    offsets = re.sub(r'(?<="batchTimestampMs":)\d+', str(started_at_ms), offsets)
    for batch_id in (num_batches - 2, num_batches - 1):
        (checkpoint_dir / f"offsets/{batch_id}").write_text(offsets)
        (checkpoint_dir / f"commits/{batch_id}").write_text(
            (checkpoint_dir / "commits/0").read_text()
        )
    version, *entries = (sink_dir / "_spark_metadata/0").read_text().splitlines()
    earlier_entries = [
        re.sub(r'(?<="path":")[^"]+', path, entries[0]) for path in earlier_files
    ]
    compact_log = sink_dir / f"_spark_metadata/{num_batches - 1}.compact"
    compact_log.write_text("\n".join([version, *earlier_entries, *entries]))


def find_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails inside a Spark task when evaluated."""
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


@contextmanager
def stopped_before_switch(table: StoredTable, after: int = 0) -> Iterator[None]:
    """Simulate a crash after the enclosed job writes data for ``table`` but before it commits.

    The first ``after`` commits to the table are allowed to proceed.
    """
    create_text = table.files.create_text
    allowed_calls = iter(range(after))

    def create_text_or_crash(path: str, text: str) -> bool:
        if next(allowed_calls, None) is None:
            raise SimulatedCrash
        return create_text(path, text)

    with mock.patch.object(
        table.files, "create_text", create_text_or_crash
    ), pytest.raises(SimulatedCrash):
        yield


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("+- == Initial Plan ==")[0]
