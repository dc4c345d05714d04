"""Tests for streaming consumers with late data, duplicates, interruptions and restarts."""

import os

import pytest

from cdcflow.errors import CheckpointMismatchError
from cdcflow.plans.shares import open_partitioned_table
from cdcflow.schema import ORIGIN_KEY, ROUTE_KEY
from cdcflow.sources.datasets import declared_schema, read_table
from cdcflow.sources.landing import stream_parquet
from cdcflow.sources.opening import read_rows
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming import dedupe, folds
from tests.helpers import (
    POST,
    PRE,
    to_multiset,
    deliver,
    make_feed_df,
    fast_forward_checkpoint,
    stopped_before_switch,
)


class Consumer:
    """Test harness that streams changes from its own input directory into an aggregate table."""

    def __init__(self, spark, folder, aggregation):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.target = folds.AggregateTable(
            StoredTable(spark, str(folder / "table")), aggregation
        )

    def send(self, *rows):
        self.sent += 1
        deliver(self.folder / "inbox", str(self.sent), make_feed_df(self.spark, rows))

    def run(self, checkpoint="check points"):
        input_dir = str(self.folder / "inbox")
        stream_df = stream_parquet(
            self.spark, input_dir, declared_schema("change_feed")
        )
        self.target.follow(
            stream_df, str(self.folder / checkpoint), trigger_seconds=None
        )
        return to_multiset(read_rows(self.spark, self.target.table.path))


def test_late_insert_does_not_undo_delete_from_previous_run(spark, tmp_path):
    consumer = Consumer(spark, tmp_path, folds.replica_aggregation(ORIGIN_KEY))
    consumer.send(("a", 1, "delete", 5), ("b", 1, "delete", 5))
    assert not consumer.run()
    consumer.send(("a", 1, "insert", 1), ("b", 2, "insert", 5))
    assert consumer.run() == to_multiset([("b", 2, 5)])


def test_totals_count_each_batch_exactly_once_after_interruption(spark, tmp_path):
    consumer = Consumer(spark, tmp_path, folds.totals_aggregation(ORIGIN_KEY, "amount"))
    for _ in range(3):
        consumer.send(("a", 2**63 - 1, "insert", 1))
    with stopped_before_switch(consumer.target.table, after=2):
        consumer.run()
    assert not spark.streams.active
    assert to_multiset(consumer.target.read()) == to_multiset([("a", 1, 2**63 - 1)])
    assert consumer.run() == consumer.run() == to_multiset([("a", 3, 3 * (2**63 - 1))])


def test_mismatched_checkpoint_is_rejected_and_dropped_table_is_rebuilt(
    spark, tmp_path
):
    consumer = Consumer(spark, tmp_path, folds.totals_aggregation(ORIGIN_KEY, "amount"))
    consumer.send(("a", 5, "insert", 1))
    consumer.run()
    with pytest.raises(CheckpointMismatchError):
        consumer.run(checkpoint="other")
    consumer.target.table.drop()
    assert consumer.run() == to_multiset([("a", 1, 5)])


def test_unmatched_postimage_survives_restart(spark, tmp_path):
    consumer = Consumer(
        spark, tmp_path, folds.update_pairs_aggregation(ORIGIN_KEY, ["amount"])
    )
    consumer.send(("a", 2, POST, 3))
    assert consumer.run() == to_multiset([("a", 3, None, 2, "after_only")])
    consumer.send(("a", None, PRE, 3), ("a", 2, POST, 3))
    assert consumer.run() == to_multiset([("a", 3, None, 2, "both")])


def test_large_table_merge_applies_changes_and_rewrites_only_affected_partitions(
    spark, tmp_path, configure
):
    configure({"spark.cdcflow.merge.partitionBytes": 2000})
    consumer = Consumer(spark, tmp_path, folds.replica_aggregation(ORIGIN_KEY))
    table = consumer.target.table
    consumer.send(
        *((f"key {n}", n, "delete" if n % 2 else "insert", 2) for n in range(1000))
    )
    consumer.send(("key 0", 7, POST, 3), ("key 2", 2, "delete", 3))
    consumer.run()
    parts_before = set(table.current().parts)

    consumer.send(("key 1", 1, "insert", 1), ("key 4", 4, "delete", 4))
    assert consumer.run() == to_multiset(
        [("key 0", 7, 3), *((f"key {n}", n, 2) for n in range(6, 1000, 2))]
    )
    assert table.read().columns == ["origin", "amount", "latest_version"]
    assert (
        len(parts_before) >= 4 and len(parts_before - set(table.current().parts)) <= 2
    )


def test_no_batch_is_lost_with_high_batch_ids_or_clock_rollback(spark, tmp_path):
    consumer = Consumer(spark, tmp_path, folds.totals_aggregation(ORIGIN_KEY, "amount"))
    consumer.send(("a", 1, "insert", 1))
    consumer.run()
    (checkpoint_dir,) = (tmp_path / "check points").iterdir()
    fast_forward_checkpoint(
        checkpoint_dir / "progress",
        checkpoint_dir / "journal",
        300,
        started_at_ms=4_102_444_800_000,
    )
    consumer.send(("a", 2, "insert", 2))
    assert consumer.run() == consumer.run() == to_multiset([("a", 2, 3)])
    assert consumer.target.table.note("position")[0] == 301


def test_batches_are_applied_after_file_sink_log_compaction_and_cleanup(
    spark, tmp_path, configure
):
    configure({"spark.sql.streaming.fileSink.log.compactInterval": 3})
    consumer = Consumer(spark, tmp_path, folds.totals_aggregation(ORIGIN_KEY, "amount"))
    consumer.send(("a", 1, "insert", 1))
    consumer.run()
    for amount in (10, 100, 1000):
        consumer.send(("a", amount, "insert", 1))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("cdcflow.streaming.journal.finished_batches", lambda *_: [])
        consumer.run()
    for log_file in tmp_path.glob("check points/*/journal/_spark_metadata/[01]"):
        os.remove(log_file)
    assert consumer.run() == to_multiset([("a", 4, 1111)])


@pytest.mark.parametrize("max_listed", [dedupe.MAX_LISTED_COMMITS, 1])
def test_redelivered_rows_are_deduplicated_after_interruption(
    spark, awkward_data, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(dedupe, "MAX_LISTED_COMMITS", max_listed)
    feed_df = read_table(spark, awkward_data, "route_feed")
    logs = open_partitioned_table(spark, f"{tmp_path}/logs")

    def run_stream():
        stream_df = stream_parquet(spark, str(tmp_path / "inbox"), feed_df.schema)
        dedupe.deduplicate_into_logs(
            stream_df, logs, ROUTE_KEY, f"{tmp_path}/checkpoints", None
        )

    deliver(tmp_path / "inbox", "recent", feed_df.filter("_commit_version > 40"))
    deliver(tmp_path / "inbox", "everything", feed_df)
    with stopped_before_switch(logs, after=2):
        run_stream()
    run_stream()
    assert (
        logs.read().count()
        == feed_df.distinct().count()
        == logs.read().intersect(feed_df).count()
    )
    assert to_multiset(
        logs.read_partitions(logs.current(), [2]).select("table_id").distinct()
    ) == {(2,): 1}
