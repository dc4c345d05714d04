"""Sender-side streaming and batch ingestion tests on real files. Malformed lines are synthetic."""

import os
import threading
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from cdcflow.errors import CheckpointMismatchError, HiddenUploadWarning
from cdcflow.plans import sender
from cdcflow.queries.landing import (
    REPLICA_FROM_FILES_SQL,
    VERSIONED_FEED_SQL,
    live_publish_and_poll,
)
from cdcflow.schema import ORIGIN_KEY, TRAFFIC_SCHEMA
from cdcflow.session import run_concurrently
from cdcflow.sources.datasets import read_table
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.files import FileSystem, plain_path
from cdcflow.sources.landing import parse_lines, read_csv, read_lines
from cdcflow.sources.publication import Publication
from cdcflow.sources.replay import replay_landing
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming.ingest import IngestStream, start_folder_streams
from tests.comparison import assert_matches_sql, connect
from tests.helpers import (
    POST,
    PRE,
    to_multiset,
    executed_plan,
    write_landing_file,
    read_records,
    fast_forward_checkpoint,
    stopped_before_switch,
)

CSV_LINE_CASES = {
    '"Pine, Upper",12': ("Pine, Upper", 12, "ok"),
    r'"The \"B\" Field","+3"': ('The "B" Field', 3, "ok"),
    " padded ,-9223372036854775808": (" padded ", -(2**63), "ok"),
    '"",': (None, None, "ok"),
    "lonely": ("lonely", None, "field_count"),
    "wide,1,": ("wide", 1, "field_count"),
    "spaced, 12": ("spaced", None, "bad_amount"),
    "huge,9223372036854775808": ("huge", None, "bad_amount"),
    "other digits,١٢": ("other digits", None, "bad_amount"),
    "origin,amount": ("origin", None, "bad_amount"),
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "source table"))


@pytest.fixture
def feed(spark, tmp_path):
    return StoredFeed(spark, str(tmp_path / "feed"))


@pytest.fixture
def ingest(landing, table, tmp_path):
    return IngestStream(
        str(landing), table, str(tmp_path / "checkpoints"), trigger_seconds=None
    )


def wait_until(condition, timeout_seconds=60):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_read_csv_and_parse_lines_return_same_rows(spark, landing):
    write_landing_file(landing, "1.csv", ["", *CSV_LINE_CASES, "   "])
    expected = list(CSV_LINE_CASES.values())
    assert to_multiset(read_csv(spark, str(landing), TRAFFIC_SCHEMA)) == to_multiset(
        row[:2] for row in expected
    )
    parsed = parse_lines(read_lines(spark, str(landing)), TRAFFIC_SCHEMA)
    assert to_multiset(
        parsed.select("line_no", "origin", "amount", "verdict")
    ) == to_multiset((line_no, *row) for line_no, row in enumerate(expected, 3))


def test_stream_matches_backfill_on_edge_case_files(
    spark, ingest, landing, table, feed, tmp_path
):
    contents = {
        "blank first line.csv": "\nA,1\nB,2\n",
        "zero bytes.csv": "",
        "tab.csv": "origin,amount\r\n\t\r\n",
        "wide.csv": 'origin,amount\n"C, \\"c\\"",3' + ",x" * 21_000,
        "_x.csv": "origin,amount\nD,4",
    }
    for i, (name, text) in enumerate(contents.items()):
        (landing / name).write_bytes(text.encode())
        os.utime(landing / name, (1_704_067_200 + i,) * 2)
    expected_changes = [("A", 1, 1), ("B", 2, 1), ("\t", None, 3), ('C, "c"', 3, 4)]

    with pytest.warns(HiddenUploadWarning, match="_x.csv"):
        ingest.run_with_feed(feed)
    assert to_multiset(feed.read().drop("_change_type")) == to_multiset(
        expected_changes
    )
    with pytest.warns(HiddenUploadWarning, match="_x.csv"):
        lines = read_lines(spark, str(landing))
    targets = (
        StoredTable(spark, str(tmp_path / name)) for name in ("loaded", "quarantine")
    )
    parsed = sender.backfill(lines, *targets, "all")
    assert (
        to_multiset(parsed.select("origin", "amount"))
        == to_multiset(table)
        == to_multiset(c[:2] for c in expected_changes)
    )
    assert "from_csv" not in executed_plan(parsed)

    (landing / "_x.csv").rename(landing / "x.csv")
    ingest.run_with_feed(feed)
    assert to_multiset(feed.read(5)) == to_multiset([("D", 4, "insert", 5)])


def test_read_csv_skips_only_headers_when_files_are_split_and_share_partitions(
    spark, landing, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    row_counts = {"a": 400, "b": 6, "c": 0, "d": 13}
    for name, count in row_counts.items():
        write_landing_file(
            landing, f"{name}.csv", [f"{name},{i}" for i in range(count)]
        )
    expected = to_multiset(
        (name, i) for name, count in row_counts.items() for i in range(count)
    )
    assert to_multiset(read_csv(spark, str(landing), TRAFFIC_SCHEMA)) == expected


def test_replay_preserves_lines(spark, awkward_data):
    landing_dir = replay_landing(
        read_table(spark, awkward_data, "landing_lines")
    ).all_at_once()
    archived = to_multiset(
        (r["line_no"], r["line_text"])
        for r in read_records(awkward_data, "landing_lines")
    )
    restored = to_multiset(
        read_lines(spark, landing_dir).select("line_no", "line_text")
    )
    assert restored == archived + to_multiset([(1, "")])


def test_trigger_remains_incremental_after_thousands_of_commits(
    spark, ingest, landing, feed, tmp_path
):
    write_landing_file(landing, "first.csv", ["a,1"])
    ingest.run_with_feed(feed)
    (sink,), (checkpoint,) = tmp_path.glob("*/data/stream-*"), tmp_path.glob(
        "checkpoints/*"
    )
    old_files = [f"{sink.as_uri()}/part-old-{n}.parquet" for n in range(3000)]
    fast_forward_checkpoint(checkpoint, sink, 3000, earlier_files=old_files)
    *_, pointer_file = sorted((tmp_path / "feed/_generations").glob("*.json"))
    for generation in range(int(pointer_file.stem) + 1, 3000):
        pointer_file.with_stem(f"{generation:012d}").write_text(
            pointer_file.read_text()
        )
    feed = StoredFeed(spark, feed.path)
    assert feed.head() == 1

    for i in range(20):
        write_landing_file(landing, f"header only {i}.csv", [], day=1)
    write_landing_file(landing, "last.csv", ["b,2"], day=2)
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    with (
        mock.patch(
            "cdcflow.streaming.sinks.plain_path", side_effect=plain_path
        ) as plain_path_spy,
        mock.patch.object(
            FileSystem, "_matches", autospec=True, side_effect=FileSystem._matches
        ) as glob_spy,
    ):
        replace(ingest, files_per_batch=100).run_with_feed(feed)
    assert len(set(tracker.getJobIdsForGroup()) - jobs_before) < 20
    assert not any("part-old" in call.args[0] for call in plain_path_spy.call_args_list)
    assert not any(
        Path(call.args[1]).match("feed/_generations")
        for call in glob_spy.call_args_list
    )
    assert to_multiset(feed.read(2)) == to_multiset([("b", 2, "insert", 22)])


def test_line_numbers_are_preserved_across_file_splits(spark, landing, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    for name in ("1.csv", "2.csv"):
        write_landing_file(landing, name, [str(line_no) for line_no in range(2, 900)])
    lines = read_lines(spark, str(landing)).filter("line_no > 1").collect()
    assert len(lines) == 2 * 898 and all(
        row.line_text == str(row.line_no) for row in lines
    )


def test_ingest_defaults_to_one_file_every_thirty_seconds(table):
    ingest = IngestStream("landing", table, "checkpoints")
    assert (ingest.files_per_batch, ingest.trigger_seconds) == (1, 30)


def test_ingests_one_file_per_batch_and_only_new_files_on_restart(
    ingest, landing, table
):
    write_landing_file(landing, "1.csv", ["a,1", "a,1"], day=20)
    write_landing_file(landing, "2.csv", ["b,2"], day=21)
    query = ingest.start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        1 + 2,
        1 + 1,
    ]

    write_landing_file(landing, "three weeks late.csv", ["c,3"], day=0)
    for _ in range(2):
        ingest.start().awaitTermination()
    assert to_multiset(table) == to_multiset([("a", 1), ("a", 1), ("b", 2), ("c", 3)])


def test_batch_retry_is_idempotent(ingest, landing, table, feed, tmp_path):
    write_landing_file(landing, "1.csv", ["a,1"])
    ingest.run_with_feed(feed)
    for commit_marker in tmp_path.glob("checkpoints/*/commits/*0*"):
        commit_marker.unlink()
    ingest.run_with_feed(feed)
    assert to_multiset(table) == to_multiset([("a", 1)]) and to_multiset(
        feed
    ) == to_multiset([("a", 1, "insert", 1)])


def test_rejects_checkpoint_that_does_not_match_table(ingest, landing, tmp_path):
    write_landing_file(landing, "1.csv", ["a,1"])
    ingest.start().awaitTermination()
    with pytest.raises(CheckpointMismatchError):
        replace(ingest, checkpoint=str(tmp_path / "other")).start()
    (tmp_path / "checkpoints").rename(tmp_path / "mislaid")
    with pytest.raises(CheckpointMismatchError):
        ingest.start()


def test_rejects_stream_restart_after_table_overwrite(ingest, landing, table):
    write_landing_file(landing, "1.csv", ["a,1"])
    ingest.start().awaitTermination()
    table.overwrite(table.read())
    with pytest.raises(CheckpointMismatchError, match="overwritten"):
        ingest.start()


def test_reset_unpublishes_table_and_reingests_all_files(
    spark, ingest, landing, table, feed, tmp_path
):
    write_landing_file(landing, "1.csv", ["a,1"])
    ingest.run_with_feed(feed)
    publication = Publication(spark, str(tmp_path / "share"))
    publication.publish(table.read(), 1, feed)

    sender.reset_source(table, publication, feed)
    assert not publication.exists() and not feed.exists() and not to_multiset(table)
    ingest.run_with_feed(feed)
    assert to_multiset(table) == to_multiset([("a", 1)]) and to_multiset(
        feed
    ) == to_multiset([("a", 1, "insert", 1)])


def test_commit_versions_are_stable_with_restarts_mtime_ties_and_empty_or_late_files(
    ingest, landing, feed
):
    write_landing_file(landing, "b.csv", ["b,1"], day=5)
    write_landing_file(landing, "a.csv", ["a,1"], day=5)
    write_landing_file(landing, "header only.csv", [], day=6)
    with stopped_before_switch(feed, after=1):
        ingest.run_with_feed(feed)
    assert feed.head() is None

    write_landing_file(landing, "0 late.csv", ["late,1"], day=1)
    ingest.run_with_feed(feed)
    assert sorted(map(tuple, feed.read().collect())) == [
        ("a", 1, "insert", 1, datetime(2024, 1, 6)),
        ("b", 1, "insert", 2, datetime(2024, 1, 6)),
        ("late", 1, "insert", 4, datetime(2024, 1, 7)),
    ]


def test_multipart_upload_produces_one_commit(
    spark, awkward_data, table, feed, tmp_path
):
    replay = replay_landing(
        read_table(spark, awkward_data, "landing_lines"), lines_per_part=12
    )
    assert replay.file_count > len(replay.moves)
    checkpoint = str(tmp_path / "checkpoints")
    ingest = IngestStream(
        replay.all_at_once(), table, checkpoint, TRAFFIC_SCHEMA, 4, None
    )
    ingest.run_with_feed(feed)
    assert_matches_sql(feed.read(), awkward_data, VERSIONED_FEED_SQL)


def test_running_stream_publishes_files_on_arrival(spark, ingest, landing, feed):
    stop_event = threading.Event()

    def upload_files():
        try:
            for version in (1, 2):
                write_landing_file(
                    landing, f"{version}.csv", [f"a,{version}"], day=version
                )
                wait_until(
                    lambda expected=version: feed.exists() and feed.head() == expected
                )
        finally:
            stop_event.set()

    stream = replace(ingest, trigger_seconds=0.2)
    run_concurrently(
        spark, lambda: stream.run_with_feed(feed, stop_event), upload_files
    )
    assert to_multiset(feed) == to_multiset(
        [("a", 1, "insert", 1), ("a", 2, "insert", 2)]
    )
    assert not spark.streams.active


def test_folder_streams_stop_and_restart_independently(landing, table, tmp_path):
    folders = {name: str(landing / name) for name in ("east", "west")}
    for name in folders:
        write_landing_file(landing / name, "1.csv", ["a,1"])
    checkpoint = str(tmp_path / "checkpoints")
    streams = start_folder_streams(folders, table, checkpoint, trigger_seconds=0.2)
    try:
        streams["east"].processAllAvailable()
        streams["east"].stop()
        for name in folders:
            write_landing_file(landing / name, "2.csv", ["b,2"], day=1)
        wait_until(lambda: table.read().count() == 3)
        assert ("east", "b", 2) not in to_multiset(table)

        east = {"east": folders["east"]}
        start_folder_streams(east, table, checkpoint, trigger_seconds=None)[
            "east"
        ].awaitTermination()
        assert streams["west"].isActive
    finally:
        streams["west"].stop()
    assert to_multiset(table) == to_multiset(
        (name, *row) for name in folders for row in [("a", 1), ("b", 2)]
    )


def test_backfill_is_idempotent_after_interruption(spark, landing, table, tmp_path):
    write_landing_file(landing, "1.csv", ["a,1", "b,n/a"])
    lines = read_lines(spark, str(landing))
    quarantine = StoredTable(spark, str(tmp_path / "q"))
    with stopped_before_switch(table):
        sender.backfill(lines, table, quarantine, "january")
    for _ in range(2):
        sender.backfill(lines, table, quarantine, "january")
    assert to_multiset(table) == to_multiset([("a", 1)])
    ((path, *rest),) = quarantine.read().collect()
    assert path.endswith("/1.csv") and rest == [3, "b,n/a", "bad_amount"]


def test_upserts_skip_published_files_and_keep_one_row_per_key(landing, table, feed):
    write_landing_file(landing, "1.csv", ["a,1", "a,2", "b,1"], day=1)
    with stopped_before_switch(table, after=1):
        sender.publish_upserts(str(landing), table, feed, ORIGIN_KEY)
    write_landing_file(landing, "2.csv", ["a,", "b,1", "c,1"], day=2)
    for _ in range(2):
        sender.publish_upserts(str(landing), table, feed, ORIGIN_KEY)
    assert to_multiset(table) == to_multiset([("a", None), ("b", 1), ("c", 1)])
    assert to_multiset(feed.read(1, 1)) == to_multiset(
        [("a", 2, "insert", 1), ("b", 1, "insert", 1)]
    )
    assert to_multiset(feed.read(2)) == to_multiset(
        [("a", 2, PRE, 2), ("a", None, POST, 2), ("c", 1, "insert", 2)]
    )


def test_polling_recipients_catch_up_with_live_sender(spark, awkward_data):
    upload_count = len(
        {row["file_path"] for row in read_records(awkward_data, "landing_lines")}
    )
    with connect(awkward_data) as connection:
        origin_count = len(connection.sql(REPLICA_FROM_FILES_SQL).fetchall())
    polls = live_publish_and_poll(spark, awkward_data, 3).orderBy("poll_no").collect()
    for name in ("frequent_poller", "occasional_poller"):
        recipient_polls = [poll for poll in polls if poll.recipient_name == name]
        assert [poll.synced_version for poll in recipient_polls] == sorted(
            poll.synced_version for poll in recipient_polls
        )
        assert (
            recipient_polls[-1].synced_version,
            recipient_polls[-1].replica_rows,
        ) == (upload_count, origin_count)
    for poll in polls:
        assert (
            0
            <= poll.commits_behind
            <= poll.uploads_behind
            == upload_count - poll.synced_version
        )
        assert (poll.stale_seconds > 0) == (poll.uploads_behind > 0)


def test_live_run_without_files_polls_once_per_recipient(spark, empty_data):
    polls = live_publish_and_poll(spark, empty_data, 3)
    assert to_multiset(polls.select("poll_no", "uploads_behind", "replica_rows")) == {
        (1, 0, 0): 2
    }
