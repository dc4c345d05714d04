"""Tests for each merge strategy across combinations of replica row and incoming change."""

import pytest
from pyspark.sql import functions as F

from cdcflow.operators import merge
from cdcflow.operators.compaction import get_latest_change_per_key
from cdcflow.schema import ORIGIN_KEY, Key
from cdcflow.sources.frames import create_local_df
from tests.helpers import to_multiset, make_changes_df, make_replica_df

KEPT, GONE = (10, 5), None
# Except in the "absent" cases, the replica row has amount 10 at version 5. Changes have amount 20.
# Each entry lists the change, then the expected guarded, unguarded and literal merge results.
TRUTH_TABLE = {
    "newer update": (("update", 6), (20, 6), (20, 6), (20, 6)),
    "equal update": (("update", 5), KEPT, (20, 5), KEPT),
    "older update": (("update", 4), KEPT, (20, 4), KEPT),
    "newer delete": (("delete", 6), GONE, GONE, GONE),
    "older delete": (("delete", 4), KEPT, GONE, KEPT),
    "newer insert": (("insert", 6), (20, 6), (20, 6), KEPT),
    "older insert": (("insert", 4), KEPT, (20, 4), KEPT),
    "newer unknown": (("UPDATE", 6), (20, 6), KEPT, KEPT),
    "absent insert": (("insert", 1), (20, 1), (20, 1), (20, 1)),
    "absent update": (("update", 1), (20, 1), (20, 1), (20, 1)),
    "absent delete": (("delete", 1), GONE, GONE, GONE),
    "absent unknown": (("UPDATE", 1), (20, 1), GONE, (20, 1)),
    "no change": (None, KEPT, KEPT, KEPT),
}


@pytest.fixture
def replica(spark):
    return make_replica_df(
        spark, [(case, *KEPT) for case in TRUTH_TABLE if "absent" not in case]
    )


@pytest.fixture
def changes(spark):
    cases = TRUTH_TABLE.items()
    return make_changes_df(
        spark, [(case, 20, *change) for case, (change, *_) in cases if change]
    )


@pytest.mark.parametrize(
    ("column", "how"),
    [(1, merge.merge_changes), (2, merge.merge_unguarded), (3, merge.merge_literally)],
)
def test_merge_matches_truth_table_and_is_idempotent(replica, changes, column, how):
    expected = to_multiset(
        (case, *row[column]) for case, row in TRUTH_TABLE.items() if row[column]
    )
    merged_df = how(replica, changes, ORIGIN_KEY)
    assert to_multiset(merged_df) == expected
    assert to_multiset(how(merged_df, changes, ORIGIN_KEY)) == expected


def test_outcomes_and_resulting_changes_match_guarded_merge(replica, changes):
    merged_rows = to_multiset(merge.merge_changes(replica, changes, ORIGIN_KEY))
    assert (
        to_multiset(
            merge.apply_outcomes(
                merge.compute_merge_outcomes(replica, changes, ORIGIN_KEY)
            )
        )
        == merged_rows
    )

    cdc_rows = merge.resulting_changes(replica, changes, ORIGIN_KEY).collect()
    removed = to_multiset(
        row[:3] for row in cdc_rows if row[3] in ("delete", "update_preimage")
    )
    added = to_multiset(
        row[:3] for row in cdc_rows if row[3] in ("insert", "update_postimage")
    )
    assert to_multiset(replica) - removed + added == merged_rows


def test_merge_matches_null_keys_and_evaluates_duplicates_independently(spark):
    replica_df = make_replica_df(
        spark, [(None, 1, None), (None, 2, 3), (None, 2, 3), (None, 3, 9)]
    )
    changes_df = make_changes_df(spark, [(None, None, "update", 4)])
    merged_df = merge.merge_changes(replica_df, changes_df, ORIGIN_KEY)
    assert to_multiset(merged_df) == to_multiset([(None, None, 4)] * 3 + [(None, 3, 9)])


def test_upsert_takes_precedence_over_delete_in_same_commit(spark):
    batch = [("a", 99, "delete", 2), ("a", None, "insert", 2), ("a", 100, "update", 1)]
    latest_df = get_latest_change_per_key(
        make_changes_df(spark, [*batch, ("a", 5, None, 3)]), ORIGIN_KEY
    )
    assert to_multiset(latest_df) == to_multiset([("a", None, "insert", 2)])


def test_changes_matching_same_replica_row_are_ambiguous(spark):
    replica_df = make_replica_df(
        spark, [("a", 1, 1), ("a", 1, 1), ("b", 1, 1), (None, 1, 1)]
    )
    ambiguous = [("a", 2, "update", 2), ("a", 2, "update", 2), ("a", 3, None, 3)]
    unambiguous = [
        ("b", 2, "update", 2),
        *[("new", 2, "insert", 2), (None, 2, "insert", 2)] * 2,
    ]
    batch_df = make_changes_df(spark, ambiguous + unambiguous)
    assert to_multiset(
        merge.find_ambiguous_changes(replica_df, batch_df, ORIGIN_KEY)
    ) == to_multiset(ambiguous)


def test_custom_clauses_can_reference_replica_columns(spark):
    replica_df = make_replica_df(
        spark, [("small", 1, 1), ("large", 100, 1), ("other", 100, 1)]
    )
    changes_df = make_changes_df(
        spark, [("small", 2, "update", 2), ("large", 2, "update", 2)]
    )
    merged_df = merge.merge(
        replica_df,
        changes_df,
        ORIGIN_KEY,
        delete=F.col("amount") > 50,
        update=F.lit(True),
    )
    assert to_multiset(merged_df) == to_multiset([("small", 2, 2), ("other", 100, 1)])


def test_merge_preserves_composite_keys_and_nested_payloads(spark):
    columns = "a int, tags map<string,int>, b string, spot struct<x:int>"
    rows = [(1, [("k", 1)], None, {"x": 1}, 1), (1, [("k", 1)], "", {"x": 1}, 1)]
    replica_df = create_local_df(spark, rows, f"{columns}, latest_version long")
    batch_df = create_local_df(
        spark,
        [
            (1, [], None, {"x": 2}, "update", 2),
            (1, [("n", None)], None, None, "update", 3),
        ],
        f"{columns}, change_type string, commit_version long",
    )
    key = Key(("a", "b"))
    merged_df = merge.merge_changes(
        replica_df, get_latest_change_per_key(batch_df, key), key
    )
    assert [tuple(row) for row in merged_df.orderBy("b").collect()] == [
        (1, {"n": None}, None, None, 3),
        (1, {"k": 1}, "", (1,), 1),
    ]
