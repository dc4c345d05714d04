"""Operator tests for inputs the traffic dataset lacks: maps, long chains and many duplicates."""

import random

import pytest
from pyspark.sql import functions as F

from cdcflow.audits.feeds import changed_columns, find_snapshot_mismatches
from cdcflow.operators.joins import as_of_join, broadcast_if_small
from cdcflow.operators.lineage import trace_rename_lineage
from cdcflow.operators.multiset import repeat_rows
from cdcflow.operators.snapshots import diff_snapshots
from cdcflow.schema import Key
from cdcflow.sources.datasets import read_table
from cdcflow.sources.frames import create_local_df
from tests.helpers import POST, PRE, to_multiset, executed_plan, make_feed_df


def test_maps_compare_by_content_at_any_depth(spark):
    schema = "id int, tags array<struct<counts:map<string,int>>>"

    def make_snapshot_df(*maps):
        return create_local_df(
            spark, [(n, [item]) for n, item in enumerate(maps)], schema
        )

    old_df = make_snapshot_df(
        {"counts": [("a", 1), ("b", 2)]}, {"counts": [("a", 1)]}, {"counts": []}, None
    )
    null_map = {"counts": None}
    new_df = make_snapshot_df(
        {"counts": [("b", 2), ("a", 1)]}, {"counts": [("a", None)]}, null_map, null_map
    )
    diff_df = diff_snapshots(old_df, new_df, Key(("id",)))
    assert to_multiset(diff_df.select("id", "_change_type")) == to_multiset(
        (row_id, change_type) for row_id in (1, 2, 3) for change_type in (PRE, POST)
    )
    audit_df = changed_columns(
        diff_df.withColumn("_commit_version", F.lit(1)), Key(("id",))
    )
    assert [row.changed_columns for row in audit_df.collect()] == [["tags"]] * 3


def test_repeat_rows_expands_large_counts_in_chunks(spark):
    counts = {
        "none": 0,
        "negative": -3,
        "unknown": None,
        "few": 3,
        "exact": 8,
        "many": 41,
    }
    counts_df = create_local_df(spark, counts.items(), "name string, _copies long")
    repeated_df = repeat_rows(counts_df, chunk=4)
    assert to_multiset(repeated_df) == {("few",): 3, ("exact",): 8, ("many",): 41}
    name_partitions = (
        repeated_df.select("name", F.spark_partition_id()).distinct().collect()
    )
    assert sum(row.name == "many" for row in name_partitions) > 1


@pytest.mark.parametrize("period_length", [None, 1, 4])
def test_as_of_join_matches_brute_force_lookup(spark, period_length):
    rng = random.Random(3)
    key_times = [(key, ts) for key in (None, "a", "b") for ts in range(30)]
    timeline = [
        (*key_time, rng.choice([None, 1, 2, 3]))
        for key_time in rng.sample(key_times, 20)
    ]
    probes = [*rng.choices(key_times, k=200), ("unknown", 5)]

    def get_value_as_of(key, ts):
        candidates = [entry for entry in timeline if entry[0] == key and entry[1] <= ts]
        return max(candidates, key=lambda entry: entry[1])[2] if candidates else None

    joined_df = as_of_join(
        create_local_df(spark, probes, "key string, at int"),
        create_local_df(spark, timeline, "key string, at int, value int"),
        ["key"],
        "at",
        F.floor(F.col("at") / period_length) if period_length else None,
    )
    assert to_multiset(joined_df) == to_multiset(
        (*probe, get_value_as_of(*probe)) for probe in probes
    )


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(100)
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = df.join(broadcast_if_small(spark.range(10), max_rows), "id")
        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_rename_chains_resolve_to_final_name(spark):
    names = [None, *(f"name {n}" for n in range(1, 40)), None]
    chain = [(n + 1, 5, names[n], names[n + 1]) for n in range(40)]
    branches = [
        (3, 9, "joiner", "name 20"),
        (21, 6, "name 20", "dead end"),
        (50, 1, "name 2", "late"),
    ]
    feed = [
        row
        for version, amount, old, new in chain + branches
        for row in [(old, amount, PRE, version), (new, amount, POST, version)] * 2
    ]
    non_renames = [("same", 70, PRE, 4), ("same", 71, POST, 4), ("lone", 70, POST, 4)]
    ambiguous = [("x", 80, PRE, 4), ("y", 80, PRE, 4), ("z", 80, POST, 4)]
    lineage_df = trace_rename_lineage(
        make_feed_df(spark, feed + non_renames + ambiguous), "origin", "amount"
    )
    assert to_multiset(lineage_df) == to_multiset(
        [
            *((*rename, None, 41 - rename[0]) for rename in chain),
            (*branches[0], None, 21),
            (*branches[1], "dead end", 1),
            (*branches[2], "late", 1),
        ]
    )


def test_multi_pass_snapshot_audit_matches_single_pass(spark, awkward_data):
    tables = [
        read_table(spark, awkward_data, name)
        for name in ("change_feed", "source_snapshots")
    ]
    expected = to_multiset(find_snapshot_mismatches(*tables))
    assert (
        expected
        and to_multiset(find_snapshot_mismatches(*tables, snapshots_per_pass=2))
        == expected
    )
