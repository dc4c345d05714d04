"""Tests for change feed capture, publication and maintenance."""

from unittest import mock

import pytest

from cdcflow.errors import CdcFlowError, RebuildRequiredError
from cdcflow.operators.multiset import replay_without_key
from cdcflow.plans import maintenance, recipient, sender
from cdcflow.queries.maintenance import compact_streamed_files
from cdcflow.schema import ORIGIN_KEY
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.publication import Publication
from cdcflow.sources.tables import PartitionedTable, StoredTable
from tests.helpers import (
    POST,
    PRE,
    to_multiset,
    commit,
    read_records,
    make_snapshots_df,
    create_stored_feed,
    make_table_df,
    commit_time_for,
)

INSERTS = [(f"key {version}", version, "insert", version) for version in range(1, 7)]


@pytest.fixture
def feed(spark, tmp_path):
    return create_stored_feed(spark, tmp_path / "feed", INSERTS, versions_per_folder=1)


def test_snapshot_capture_is_idempotent_across_runs(spark, tmp_path):
    commits_df = create_local_df(
        spark,
        [(2, commit_time_for(2))],
        "commit_version long, commit_timestamp timestamp_ntz",
    )
    feed = StoredFeed(spark, str(tmp_path / "captured"))

    def capture(rows):
        return sender.capture_snapshots(
            make_snapshots_df(spark, rows), commits_df, feed, ORIGIN_KEY
        )

    unchanged_rows = [("a", 1, 4), ("b", 1, 4)]
    assert capture([("a", 1, 2), ("b", 1, 2), *unchanged_rows]) == [2, 4]
    assert capture(unchanged_rows) == []
    with pytest.raises(ValueError, match="snapshot 4"):
        capture([("a", None, 7)])
    assert capture([*unchanged_rows, ("a", None, 7)]) == [7]
    assert to_multiset(feed.read(3)) == to_multiset(
        [("a", 1, PRE, 7), ("a", None, POST, 7), ("b", 1, "delete", 7)]
    )


def test_incremental_publish_reuses_existing_files(spark, feed, tmp_path):
    publication = Publication(spark, str(tmp_path / "share"))
    publication.publish(make_table_df(spark, []), 0, feed)
    files_before = set(publication.feed().read().inputFiles())
    assert not sender.publish_new_commits(feed, publication)

    commit(feed, [("new", 7, "insert", 7)])
    assert sender.publish_new_commits(feed, publication)
    assert to_multiset(publication.feed()) == to_multiset(feed)
    assert files_before < set(publication.feed().read().inputFiles())


def test_compaction_preserves_concurrent_commit_and_open_readers(spark, feed):
    original_df = feed.read()
    concurrent_row = ("late", 7, "insert", 7)
    original_pack = feed.pack

    def commit_then_pack(*args):
        commit(StoredFeed(spark, feed.path), [concurrent_row])
        original_pack(*args)

    with mock.patch.object(feed, "pack", commit_then_pack):
        assert maintenance.compact_files(feed) == 6
    assert to_multiset(original_df) == to_multiset(INSERTS) and to_multiset(
        feed
    ) == to_multiset([*INSERTS, concurrent_row])
    assert (
        len(feed.read().inputFiles()),
        len(feed.read(7).inputFiles()),
        feed.head(),
    ) == (2, 1, 7)


def test_compaction_skips_well_sized_files(feed):
    assert maintenance.compact_files(feed, target_bytes=2000) == 0
    assert maintenance.compact_files(feed) == 6
    assert maintenance.compact_files(feed) == 0 and feed.head() == 6


def test_compacts_unpartitioned_and_partitioned_tables(spark, tmp_path):
    df = make_table_df(
        spark, [(origin, n) for origin in "ab" for n in range(6)]
    ).repartition(3)
    unpartitioned = StoredTable(spark, str(tmp_path / "plain"))
    partitioned = PartitionedTable(
        spark, str(tmp_path / "partitioned"), ["origin"], gather=False
    )
    for table, expected_file_count in ((unpartitioned, 1), (partitioned, 2)):
        table.overwrite(df)
        assert maintenance.compact_files(table) >= 3
        assert len(table.read().inputFiles()) == expected_file_count and to_multiset(
            table
        ) == to_multiset(df)
    assert partitioned.read_partitions(partitioned.current(), ["a"]).count() == 6


def test_compacting_dataset_feed_preserves_all_rows(spark, awkward_data):
    stages = {
        row.stage: row for row in compact_streamed_files(spark, awkward_data).collect()
    }
    versions = [
        row["_commit_version"] for row in read_records(awkward_data, "change_feed")
    ]
    assert (stages["before"].files, stages["after"].files) == (
        len(set(versions)) - 1,
        1,
    )
    assert stages["meanwhile"].feed_rows == versions.count(max(versions))
    assert stages["after"].feed_rows + stages["meanwhile"].feed_rows == len(versions)
    assert stages["before"][2:] == stages["after"][2:]


def test_retention_rewrites_only_old_folders_and_cutoff_is_published(
    spark, feed, tmp_path
):
    recent_files = set(feed.read(4).inputFiles())
    maintenance.apply_retention(feed, ORIGIN_KEY, 3)
    assert recent_files < set(feed.read().inputFiles()) and to_multiset(
        feed
    ) == to_multiset(INSERTS)

    publication = Publication(spark, str(tmp_path / "share"))
    publication.publish(make_table_df(spark, []), 0, feed)
    assert publication.feed().note("rebuild_below") == 3
    with pytest.raises(RebuildRequiredError):
        maintenance.restore_version(feed, 2)


def test_purging_latest_commit_preserves_head_version(feed):
    feed.append(
        feed.read(6).replace("insert", "delete").replace(6, 7, ["_commit_version"])
    )
    maintenance.purge_deleted(feed, ORIGIN_KEY, 7)
    assert to_multiset(feed) == to_multiset(INSERTS[:5]) and feed.head() == 7


def test_restore_appends_one_commit_without_rewriting_history(feed):
    files_before = set(feed.read().inputFiles())
    assert maintenance.restore_version(feed, 4) == 7
    assert to_multiset(feed.read(7)) == to_multiset(
        [("key 5", 5, "delete", 7), ("key 6", 6, "delete", 7)]
    )
    assert files_before < set(feed.read().inputFiles())
    assert not to_multiset(feed.read(maintenance.restore_version(feed, 4)))


def test_correction_fixes_replay_without_affecting_keyed_replica(spark, feed, tmp_path):
    snapshot_rows = [("key 1", 1), ("key 6", 0), ("lost", None), ("lost", None)]
    corrections, replica = (
        StoredTable(spark, str(tmp_path / name)) for name in ("c", "r")
    )
    for _ in range(2):
        maintenance.correct_from_snapshot(
            feed, make_table_df(spark, snapshot_rows), 2, corrections
        )
    replayed_df = replay_without_key(feed.read().union(corrections.read()))
    assert to_multiset(replayed_df) == to_multiset(
        snapshot_rows + [row[:2] for row in INSERTS[2:]]
    )

    recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset(
        (key, amount, version) for key, amount, _, version in INSERTS
    )
    with pytest.raises(CdcFlowError, match="snapshot 7 is beyond"):
        maintenance.correct_from_snapshot(
            feed, make_table_df(spark, []), 7, corrections
        )


def test_compacting_empty_feed_reports_zero_counts_for_each_stage(spark, empty_data):
    stages_df = compact_streamed_files(spark, empty_data)
    assert to_multiset(stages_df.select("files", "feed_rows")) == {(0, 0): 3}
