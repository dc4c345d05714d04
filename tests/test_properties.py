"""Property-based tests for invariants that hold for any change feed."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cdcflow.operators.compaction import compact_changes, get_live_rows
from cdcflow.operators.feed import changes_between, get_high_water_mark
from cdcflow.operators.merge import merge_changes
from cdcflow.operators.multiset import replay_without_key, compute_rollback_changes
from cdcflow.operators.retention import collapse_history, purge_deleted_keys
from cdcflow.operators.snapshots import diff_snapshots
from cdcflow.schema import ORIGIN_KEY
from tests.helpers import (
    POST,
    PRE,
    to_multiset,
    make_feed_df,
    make_replica_df,
    make_table_df,
)

origins = st.sampled_from([None, "", "a", "A", "b"])
amounts = st.sampled_from([None, -1, 0, 1, 2**63 - 1])
versions = st.integers(1, 5)
types = st.sampled_from(["insert", "delete", PRE, POST, None])
feeds = st.lists(st.tuples(origins, amounts, types, versions), min_size=6, max_size=30)
tables = st.dictionaries(origins, amounts)

few = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def replay_feed(feed: list[tuple]) -> list[tuple]:
    """Apply the feed's changes by key in version order and return the resulting rows."""
    changes = [row for row in feed if row[2] not in (None, PRE)]
    changes.sort(
        key=lambda row: (row[3], row[2] != "delete", row[1] is not None, row[1] or 0)
    )
    rows_by_key = {}
    for origin, amount, change_type, version in changes:
        rows_by_key[origin] = (
            None if change_type == "delete" else (origin, amount, version)
        )
    return [row for row in rows_by_key.values() if row]


@few
@given(feed=feeds, pause=versions)
def test_two_step_sync_matches_full_replay(spark, feed, pause):
    feed_df = make_feed_df(spark, feed)
    replica_df = make_replica_df(spark, [])
    for end_version in (pause, None):
        backlog_df = changes_between(
            feed_df, get_high_water_mark(replica_df), end_version
        )
        merged_df = merge_changes(
            replica_df, compact_changes(backlog_df, ORIGIN_KEY), ORIGIN_KEY
        )
        replica_df = make_replica_df(spark, merged_df.collect())
    assert to_multiset(replica_df) == to_multiset(replay_feed(feed))


@few
@given(old=tables, new=tables)
def test_applying_snapshot_diff_reproduces_new_snapshot(spark, old, new):
    diff_df = diff_snapshots(
        make_table_df(spark, old.items()), make_table_df(spark, new.items()), ORIGIN_KEY
    )
    cdc_rows = [(*row, 2) for row in diff_df.collect()]
    feed = [(*row, "insert", 1) for row in old.items()] + cdc_rows
    assert to_multiset(row[:2] for row in replay_feed(feed)) == to_multiset(new.items())
    assert to_multiset(replay_without_key(make_feed_df(spark, feed))) == to_multiset(
        new.items()
    )
    assert {row[0] for row in cdc_rows} == {row[0] for row in old.items() ^ new.items()}


@few
@given(feed=feeds, cutoff=versions)
def test_feed_retention_preserves_rebuilt_replica(spark, feed, cutoff):
    for prune_feed in (collapse_history, purge_deleted_keys):
        pruned_df = prune_feed(make_feed_df(spark, feed), ORIGIN_KEY, cutoff)
        assert to_multiset(get_live_rows(pruned_df, ORIGIN_KEY)) == to_multiset(
            replay_feed(feed)
        )


@few
@given(feed=feeds, version=versions)
def test_compensating_commit_restores_target_version(spark, feed, version):
    feed_df = make_feed_df(spark, feed)
    rollback_rows = [
        (*row, 6)
        for row in compute_rollback_changes(
            changes_between(feed_df, version + 1)
        ).collect()
    ]
    restored_df = replay_without_key(make_feed_df(spark, feed + rollback_rows))
    assert to_multiset(restored_df) == to_multiset(
        replay_without_key(changes_between(feed_df, end=version))
    )
