"""End-to-end snapshot capture and replication tests for schemas other than the traffic schema."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cdcflow.operators.history import compute_net_changes
from cdcflow.plans.derived import Scd2History
from cdcflow.plans.recipient import incremental_sync
from cdcflow.plans.sender import capture_snapshots
from cdcflow.schema import Key
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.tables import StoredTable
from tests.helpers import commit_time_for

DAY = date(2024, 1, 1)
# Each case holds the schema DDL, the key, two snapshots, and the number of changed keys.
LAYOUTS = {
    "only a key": ("id int", Key(("id",)), [(1,), (None,)], [(None,), (2,)], 2),
    "names with spaces": (
        "`unit price` decimal(5,2), `sold on` date, open boolean",
        Key(("sold on", "open")),
        [(Decimal("1.50"), DAY, True), (None, DAY, None), (None, None, False)],
        [(None, DAY, True), (None, DAY, None)],
        2,
    ),
    "nested key and map payload": (
        "spot struct<x:int,y:int>, tags map<string,double>, raw binary",
        Key(("spot",)),
        [({"x": 1, "y": None}, [("a", 1.0), ("b", 2.0)], b""), (None, [], b"1")],
        [
            ({"x": 1, "y": None}, [("a", 1.0), ("b", 2.0)], b""),
            (None, None, b"1"),
            ({}, [], None),
        ],
        2,
    ),
}


def collect_sorted_reprs(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("large", [False, True], ids=["small", "large"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_incremental_sync_matches_full_refresh(
    spark, tmp_path, configure, layout, large
):
    if large:
        configure({"spark.cdcflow.merge.partitionBytes": 500})
        configure({"spark.cdcflow.skew.checkFromBytes": 0})
    schema, key, *snapshot_rows, changed_key_count = LAYOUTS[layout]
    commit_rows = [(version, commit_time_for(version)) for version in (1, 2)]
    commits = create_local_df(
        spark, commit_rows, "commit_version long, commit_timestamp timestamp_ntz"
    )
    versioned_rows = [
        (*row, version) for version, rows in enumerate(snapshot_rows, 1) for row in rows
    ]
    snapshots = create_local_df(
        spark, versioned_rows, f"{schema}, snapshot_version long"
    )
    feed = StoredFeed(spark, f"{tmp_path}/feed")
    replica = StoredTable(spark, f"{tmp_path}/replica")
    history = Scd2History(spark, f"{tmp_path}/history", key)

    for version in (1, 2):
        capture_snapshots(
            snapshots.filter(F.col("snapshot_version") <= version), commits, feed, key
        )
        incremental_sync(feed, replica, key)
        history.load(feed)

    expected = create_local_df(spark, snapshot_rows[-1], schema)
    for actual in (replica.read(), history.read().filter("is_current")):
        assert collect_sorted_reprs(
            actual.select(*expected.columns)
        ) == collect_sorted_reprs(expected)
    assert compute_net_changes(feed.read(), key, 1, 2).count() == changed_key_count
