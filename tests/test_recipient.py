"""Tests for recipient jobs across repeated runs, interruptions and resets."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cdcflow.audits.replicas import compute_range_checksums
from cdcflow.errors import ConcurrentChangeError, RebuildRequiredError
from cdcflow.operators.merge import merge_changes, merge_inserts
from cdcflow.plans import maintenance, recipient, sender
from cdcflow.plans.catch_up import catch_up
from cdcflow.plans.merges import merge_and_relay, merge_batch, merge_rejecting_ambiguous
from cdcflow.schema import ORIGIN_KEY, TRAFFIC_SCHEMA, Key, feed_schema
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.publication import Publication
from cdcflow.sources.tables import PartitionedTable, StoredTable
from tests.helpers import (
    POST,
    PRE,
    to_multiset,
    make_changes_df,
    commit,
    find_parquet_files,
    make_feed_df,
    make_replica_df,
    stopped_before_switch,
    create_stored_table,
    create_stored_feed,
    make_table_df,
)


@pytest.fixture
def feed(spark, tmp_path):
    rows = [
        ("a", 1, "insert", 1),
        (None, 2, "insert", 1),
        ("a", 1, PRE, 2),
        ("a", 3, POST, 2),
    ]
    return create_stored_feed(spark, tmp_path / "feed", rows)


@pytest.fixture
def replica(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "replica"))


def test_sync_creates_replica_and_resumes_from_high_water_mark(spark, feed, replica):
    assert recipient.incremental_sync(
        feed, replica, ORIGIN_KEY
    ) == recipient.SyncReport(0, 2)
    commit(feed, [("a", 3, "delete", 3), ("a", 4, "insert", 4), ("b", 5, "insert", 4)])

    reopened_replica = StoredTable(spark, replica.path)
    assert recipient.incremental_sync(
        feed, reopened_replica, ORIGIN_KEY
    ) == recipient.SyncReport(2, 4)
    assert to_multiset(spark.sql("SELECT origin FROM replica_changes")) == to_multiset(
        [("a",), ("b",)]
    )
    recipient.incremental_sync(feed, reopened_replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("a", 4, 4), ("b", 5, 4), (None, 2, 1)])


def test_sync_completes_partially_applied_commit(spark, feed, replica):
    commit(feed, [("b", 5, "insert", 3), ("c", 6, "insert", 3)])
    replica.overwrite(make_replica_df(spark, [("b", 5, 3)]))
    recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("b", 5, 3), ("c", 6, 3)])


def test_interrupted_sync_leaves_replica_unchanged_and_can_be_retried(
    spark, feed, replica
):
    replica.overwrite(make_replica_df(spark, [("a", 1, 1)]))
    with stopped_before_switch(replica):
        recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("a", 1, 1)])
    recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("a", 3, 2), (None, 2, 1)])


def test_high_water_mark_ahead_of_feed_is_reported_and_fixed_by_rebuild(
    spark, feed, replica, tmp_path, caplog
):
    replica.overwrite(make_replica_df(spark, [("old", 1, 50)]))
    assert recipient.incremental_sync(feed, replica, ORIGIN_KEY).mark_beyond_head
    assert "beyond its feed" in caplog.text and to_multiset(replica) == to_multiset(
        [("old", 1, 50)]
    )

    staging = StoredTable(spark, str(tmp_path / "staging"))
    assert recipient.rebuild_replica(feed, staging, replica, ORIGIN_KEY).mark == 0
    assert to_multiset(staging) == to_multiset(
        [("a", 3, "update", 2), (None, 2, "insert", 1)]
    )
    assert to_multiset(replica) == to_multiset([("a", 3, 2), (None, 2, 1)])


def test_feed_reset_is_detected_even_after_feed_passes_high_water_mark(
    spark, replica, tmp_path
):
    source = StoredFeed(spark, f"{tmp_path}/source")
    share = Publication(spark, f"{tmp_path}/share")

    def publish(rows):
        source.create(feed_schema(TRAFFIC_SCHEMA))
        commit(source, rows)
        share.publish(make_table_df(spark, []), None, source)
        return share.feed()

    for version in (1, 2):
        recipient.incremental_sync(
            publish([("old", 1, "insert", version)]), replica, ORIGIN_KEY
        )
    source.drop()
    recreated_feed = publish([("a", 1, "insert", 1), ("b", 1, "insert", 5)])
    with pytest.raises(RebuildRequiredError, match="started over"):
        recipient.incremental_sync(recreated_feed, replica, ORIGIN_KEY)

    recipient.rebuild_replica(
        recreated_feed, StoredTable(spark, f"{tmp_path}/s"), replica, ORIGIN_KEY
    )
    recipient.incremental_sync(recreated_feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("a", 1, 1), ("b", 1, 5)])


def test_interrupted_full_refresh_leaves_replica_unchanged(spark, replica):
    recipient.full_refresh(make_table_df(spark, [("a", 1), ("a", 1)]), replica)
    with stopped_before_switch(replica):
        recipient.full_refresh(make_table_df(spark, [("b", 2)]), replica)
    assert to_multiset(replica) == to_multiset([("a", 1), ("a", 1)])


def test_refresh_skips_ranges_with_matching_checksums(spark, tmp_path):
    partition_expr = F.coalesce(F.substring("origin", 1, 1), F.lit("none"))
    source, target = (
        PartitionedTable(
            spark, str(tmp_path / name), ["initial"], {"initial": partition_expr}
        )
        for name in ("source", "copy")
    )
    rows = [("a1", 1), ("b1", 1), ("b1", 1), (None, 2)]
    source.overwrite(make_table_df(spark, rows))
    target.overwrite(make_table_df(spark, [("a1", 1), ("b1", 1), ("c1", 1), (None, 1)]))
    checksums = compute_range_checksums(make_table_df(spark, rows), partition_expr)
    matching_part = target.current().parts[0]
    # Corrupt the matching range in the source so that any attempt to read it fails.
    for path in tmp_path.glob("source/data/*/for_initial=a/*.parquet"):
        path.write_text("unreadable")

    assert recipient.refresh_ranges(source, checksums, target) == ["b", "c", "none"]
    assert recipient.refresh_ranges(source, checksums, target) == []
    assert to_multiset(target) == to_multiset(rows) and target.parts_of(
        target.current(), ["a"]
    ) == [matching_part]


def test_reset_handles_missing_tables_and_drops_changes_view(
    spark, feed, replica, tmp_path
):
    snapshot_copy = StoredTable(spark, str(tmp_path / "copy"))
    recipient.reset_replicas(replica, snapshot_copy)
    recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    recipient.reset_replicas(replica, snapshot_copy)
    assert not spark.catalog.tableExists(recipient.CHANGES_VIEW)
    assert replica.read().columns == [
        "origin",
        "amount",
        "latest_version",
    ] and not to_multiset(replica)
    assert snapshot_copy.read().dtypes == [("origin", "string"), ("amount", "bigint")]


@pytest.mark.parametrize("partition_bytes", [500, 10**9])
def test_tombstone_advances_high_water_mark_and_is_cleared_by_newer_write(
    feed, replica, configure, partition_bytes
):
    configure({"spark.cdcflow.merge.partitionBytes": partition_bytes})
    recipient.soft_delete_sync(feed, replica, ORIGIN_KEY)
    commit(feed, [("a", 99, "delete", 3)])
    recipient.soft_delete_sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("a", 3, 3, True), (None, 2, 1, False)])

    commit(feed, [("a", None, "insert", 4)])
    assert recipient.soft_delete_sync(feed, replica, ORIGIN_KEY).mark == 3
    assert to_multiset(replica) == to_multiset(
        [("a", None, 4, False), (None, 2, 1, False)]
    )


def test_bootstrapped_replica_skips_commits_covered_by_snapshot(spark, feed, replica):
    recipient.bootstrap_replica(
        make_table_df(spark, [("b", 1), ("b", 2)]), 2, feed, replica, ORIGIN_KEY
    )
    commit(feed, [("c", 3, "insert", 3)])
    recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("b", 2, 2), ("c", 3, 3)])


@pytest.mark.parametrize(
    "shorten", [maintenance.apply_retention, maintenance.purge_deleted]
)
def test_only_replicas_behind_retention_cutoff_require_rebuild(
    spark, feed, replica, tmp_path, shorten
):
    stale_replica = create_stored_table(
        make_replica_df(spark, [("a", 1, 1), (None, 2, 1)]), tmp_path / "behind"
    )
    commit(feed, [("a", 3, "delete", 3)])
    recipient.incremental_sync(feed, replica, ORIGIN_KEY)
    shorten(feed, ORIGIN_KEY, 3)

    for job in (recipient.incremental_sync, catch_up):
        with pytest.raises(RebuildRequiredError):
            job(feed, stale_replica, ORIGIN_KEY)
    staging = StoredTable(spark, str(tmp_path / "staging"))
    recipient.rebuild_replica(feed, staging, stale_replica, ORIGIN_KEY)
    for table in (stale_replica, replica):
        assert recipient.incremental_sync(
            feed, table, ORIGIN_KEY
        ) == recipient.SyncReport(1, 3)
        assert to_multiset(table) == to_multiset([(None, 2, 1)])


def test_catch_up_resumes_after_delete_only_step(feed, replica):
    commit(
        feed, [("a", 3, "delete", 5), ("never", 0, "delete", 6), ("b", 7, "insert", 9)]
    )
    first_entry = (1, 1, 2, 2, 0, 0, 2, 2)
    assert to_multiset(
        catch_up(feed, replica, ORIGIN_KEY, commits_per_step=2, max_steps=1)
    ) == to_multiset([first_entry])
    with stopped_before_switch(replica, after=1):
        catch_up(feed, replica, ORIGIN_KEY, commits_per_step=2)
    assert to_multiset(replica) == to_multiset([(None, 2, 1)])

    step_log = catch_up(feed, replica, ORIGIN_KEY, commits_per_step=2)
    assert to_multiset(step_log) == to_multiset(
        [first_entry, (2, 5, 6, 0, 0, 1, 1, 1), (3, 9, 9, 1, 0, 0, 2, 9)]
    )
    assert to_multiset(replica) == to_multiset([(None, 2, 1), ("b", 7, 9)])


def test_removes_duplicates_from_stored_replica(spark, replica):
    replica.overwrite(
        make_replica_df(spark, [("a", 9, None), ("a", 1, 2), ("a", None, 2)])
    )
    assert to_multiset(recipient.remove_duplicates(replica, ORIGIN_KEY)) == to_multiset(
        [("a", 1, 2, 2)]
    )
    assert to_multiset(replica) == to_multiset([("a", 1, 2)])


def test_ambiguous_changes_are_written_to_reject_table(spark, replica, tmp_path):
    replica.overwrite(make_replica_df(spark, [("a", 1, 1)]))
    rejects = StoredTable(spark, str(tmp_path / "rejects"))
    duplicates = [("a", 2, "update", 2)] * 2
    merge_rejecting_ambiguous(
        replica, make_changes_df(spark, duplicates), ORIGIN_KEY, rejects
    )
    assert to_multiset(replica) == to_multiset([("a", 1, 1)]) and to_multiset(
        rejects
    ) == to_multiset(duplicates)


def test_concurrent_inserts_of_same_key_reject_second_commit(spark, replica):
    replica.create(make_replica_df(spark, []).schema)
    batch_df = make_changes_df(spark, [("a", 1, "insert", 1)])

    def merge_with_concurrent_write(replica_df, changes_df, key):
        merge_batch(StoredTable(spark, replica.path), batch_df, key)
        return merge_changes(replica_df, changes_df, key)

    with pytest.raises(ConcurrentChangeError):
        merge_batch(replica, batch_df, ORIGIN_KEY, merge_with_concurrent_write)
    assert to_multiset(replica) == to_multiset([("a", 1, 1)])


def test_relay_publishes_batch_exactly_once_despite_interruption(
    spark, replica, tmp_path
):
    replica.overwrite(
        make_replica_df(spark, [("a", 1, 1), ("a", 2, 9), ("b", 1, None)])
    )
    relay_feed = StoredFeed(spark, str(tmp_path / "relay"))
    batch_df = make_changes_df(spark, [("a", 5, "update", 5), ("b", 0, "delete", 5)])
    with stopped_before_switch(replica):
        merge_and_relay(replica, batch_df, ORIGIN_KEY, relay_feed)

    assert merge_and_relay(replica, batch_df, ORIGIN_KEY, relay_feed) is None
    assert to_multiset(replica) == to_multiset([("a", 5, 5), ("a", 2, 9)])
    assert to_multiset(relay_feed) == to_multiset(
        [("a", 1, 1, PRE, 1), ("a", 5, 5, POST, 1), ("b", 1, None, "delete", 1)]
    )

    next_batch_df = make_changes_df(spark, [("c", 1, "insert", 7)])
    assert merge_and_relay(replica, next_batch_df, ORIGIN_KEY, relay_feed) == 2
    downstream = StoredTable(spark, str(tmp_path / "downstream"))
    recipient.incremental_sync(relay_feed, downstream, ORIGIN_KEY)
    assert to_multiset(downstream) == to_multiset([("a", 5, 1), ("c", 1, 2)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, configure):
    rows = [(f"key {n}", n, 1) for n in range(2000)]
    replica = create_stored_table(
        make_replica_df(spark, rows).repartition(40), tmp_path / "a b"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_subdirs = set(checkpoint_dir.iterdir())

    def merge_and_count_rewrites(*change):
        parts_before = set(replica.current().parts)
        merge_batch(replica, make_changes_df(spark, [change]), ORIGIN_KEY)
        return len(parts_before - set(replica.current().parts))

    configure(
        {"spark.cdcflow.merge.partitionBytes": replica.files.size(replica.path) // 3}
    )
    assert (
        merge_and_count_rewrites("new", 1, "insert", 2) == 1
        and len(replica.current().parts) == 4
    )
    assert (
        merge_and_count_rewrites("key 0", 0, "delete", 3) == 1
        and len(replica.current().parts) == 4
    )
    configure({"spark.cdcflow.merge.partitionBytes": 3000})
    assert (
        merge_and_count_rewrites("key 1", 9, "update", 4) == 1
        and len(replica.current().parts) > 4
    )
    assert merge_and_count_rewrites("key 1", 8, "update", 5) == 1
    assert merge_and_count_rewrites("new", 2, "update", 5) == 1
    assert to_multiset(replica) == to_multiset(
        [*rows[2:], ("key 1", 8, 5), ("new", 2, 5)]
    )
    assert len(replica.read().inputFiles()) == len(replica.current().parts)
    assert set(checkpoint_dir.iterdir()) == initial_subdirs


def test_merge_on_different_key_scans_all_partitions(spark, tmp_path, configure):
    configure({"spark.cdcflow.merge.partitionBytes": 500})
    replica = create_stored_table(
        make_replica_df(spark, [(key, 1, 1) for key in "abcdef"]).coalesce(1), tmp_path
    )
    merge_batch(replica, make_changes_df(spark, [("g", 2, "insert", 2)]), ORIGIN_KEY)
    merge_batch(
        replica, make_changes_df(spark, [("any", 1, "delete", 3)]), Key(("amount",))
    )
    assert to_multiset(replica) == to_multiset([("g", 2, 2)])


def test_insert_only_merge_appends_without_rewriting(spark, tmp_path):
    replica = create_stored_table(make_replica_df(spark, [("a", 1, 1)]), tmp_path)
    (existing_part,) = replica.current().parts
    batch_df = make_changes_df(spark, [("a", 2, "insert", 2), ("b", 2, "insert", 2)])
    merge_batch(replica, batch_df, ORIGIN_KEY, merge_inserts)
    assert existing_part in replica.current().parts and to_multiset(
        replica
    ) == to_multiset([("a", 1, 1), ("b", 2, 2)])


@pytest.mark.parametrize("sync", [recipient.incremental_sync, recipient.unguarded_sync])
def test_sync_without_new_changes_writes_nothing(spark, feed, replica, tmp_path, sync):
    sync(feed, replica, ORIGIN_KEY)
    files_before = find_parquet_files(tmp_path)
    sync(feed, replica, ORIGIN_KEY)
    assert find_parquet_files(tmp_path) == files_before

    feed.append(make_feed_df(spark, [("late", 4, "insert", 2)]))
    sync(feed, replica, ORIGIN_KEY)
    replica.overwrite(replica.read().filter("origin = 'late'"))
    sync(feed, replica, ORIGIN_KEY)
    assert to_multiset(replica) == to_multiset([("a", 3, 2), ("late", 4, 2)])


def test_staged_replication_applies_updates_deletes_and_reinserts(
    spark, replica, tmp_path
):
    inserts = [(f"o{key}", key, "insert", 1 + key % 2) for key in (1, 3, 5, 10)]
    later_changes = [("o3", 3, PRE, 3), ("o3", 103, POST, 3), ("o5", 5, "delete", 4)]
    later_changes += [("o10", 10, "delete", 4), ("o10", 7, "insert", 5)]
    feed = StoredFeed(spark, str(tmp_path / "orders"))
    sender.replicate_in_stages(
        make_feed_df(spark, inserts + later_changes), [3, 5], feed, replica, ORIGIN_KEY
    )
    assert to_multiset(feed) == to_multiset(inserts + later_changes)
    assert to_multiset(replica) == to_multiset(
        [("o1", 1, 2), ("o3", 103, 3), ("o10", 7, 5)]
    )


def test_conflict_check_uses_only_next_commit_per_key(spark, replica, tmp_path):
    replica_rows = [
        ("edited", 9, 2),
        ("twice", 1, 1),
        ("fine", None, 1),
        ("ahead", 5, 2),
    ]
    replica.overwrite(make_replica_df(spark, replica_rows))
    changes = [("edited", 1, PRE, 3), ("edited", 2, POST, 3), ("twice", 1, "insert", 2)]
    changes += [
        ("lost", 1, POST, 2),
        ("fine", None, "delete", 2),
        ("fine", 8, "delete", 3),
    ]
    feed = create_stored_feed(
        spark, tmp_path / "own", [*changes, ("ahead", 4, "delete", 2)]
    )
    conflicts = StoredTable(spark, str(tmp_path / "conflicts"))
    recipient.check_conflicts(feed, replica, ORIGIN_KEY, conflicts)
    assert to_multiset(replica) == to_multiset(replica_rows) and to_multiset(
        conflicts
    ) == to_multiset(
        [
            ("edited", "amount_differs", 3, 9, 1),
            ("twice", "insert_exists", 2, 1, None),
            ("lost", "update_missing", 2, None, None),
        ]
    )
