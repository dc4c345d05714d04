"""Tests for the physical plans and fallback paths that keep jobs fast on large, skewed data."""

import pytest
from pyspark.sql import functions as F

from cdcflow.audits.feeds import find_integrity_violations
from cdcflow.functions.text import normalize_key_text
from cdcflow.operators import merge
from cdcflow.operators.compaction import (
    get_earliest_changes_per_key,
    get_latest_change_per_key,
    get_live_rows,
)
from cdcflow.operators.feed import normalize_changes
from cdcflow.operators.history import lookup_values_at_commit_time
from cdcflow.operators.retention import purge_deleted_keys
from cdcflow.operators.shares import filter_changes_from_marks
from cdcflow.plans.derived import MaterializedJoinView
from cdcflow.queries import (
    audits,
    estimates,
    feeds,
    history,
    landing,
    maintenance,
    merges,
    recipient,
    shares,
)
from cdcflow.schema import ORIGIN_KEY, Key
from cdcflow.sources.datasets import read_table
from tests.comparison import assert_matches_sql
from tests.helpers import to_multiset, executed_plan, make_table_df

NUM_ROWS = 60_000


@pytest.fixture(params=["varied rows", "identical copies", "copies in one file"])
def skewed_feed(spark, configure, request, tmp_path):
    """Build a feed with a third of its rows on one key, lowering thresholds to simulate scale.

    Adaptive query execution (AQE) must handle the skew in varied rows on its own. Duplicate rows
    compress too well for AQE to detect the skew, so they need the salting applied to large inputs.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    id_col = F.col("id")
    if request.param != "varied rows":
        configure(
            {
                "spark.cdcflow.skew.checkFromBytes": 0,
                "spark.cdcflow.skew.rowsPerTask": 1000,
            }
        )
        id_col = F.when(id_col % 3 == 0, 0).otherwise(id_col)
    feed_df = spark.range(0, NUM_ROWS, 1, 12).select(
        F.when(id_col % 3 == 0, "hot").otherwise(id_col.cast("string")).alias("origin"),
        F.xxhash64(id_col).alias("amount"),
        F.when(id_col % 10 == 1, "delete").otherwise("insert").alias("_change_type"),
        F.lit(1).cast("long").alias("_commit_version"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("_commit_timestamp"),
    )
    if request.param == "copies in one file":
        feed_df.repartition(12, "origin").write.parquet(str(tmp_path / "feed"))
        return spark.read.parquet(str(tmp_path / "feed"))
    return feed_df


def largest_task_share(df):
    """Return the largest fraction of output rows produced by a single task."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "how",
    [
        merge.merge_changes,
        merge.merge_updates,
        merge.merge_deletes,
        merge.merge_unguarded,
        merge.merge_literally,
        merge.delete_by_key,
        merge.resulting_changes,
    ],
)
def test_replica_hot_key_is_split_across_tasks(skewed_feed, how):
    replica_df = skewed_feed.select(
        "origin", "amount", F.lit(0).cast("long").alias("latest_version")
    )
    changes_df = get_latest_change_per_key(normalize_changes(skewed_feed), ORIGIN_KEY)
    assert largest_task_share(how(replica_df, changes_df, ORIGIN_KEY)) < 0.1


@pytest.mark.parametrize(
    "operator",
    [
        lambda feed_df: get_earliest_changes_per_key(
            normalize_changes(feed_df), ORIGIN_KEY
        ),
        lambda feed_df: purge_deleted_keys(feed_df, ORIGIN_KEY, 1),
        lambda feed_df: lookup_values_at_commit_time(
            normalize_changes(feed_df), feed_df, ORIGIN_KEY, ["amount"], "then_"
        ),
    ],
    ids=["earliest", "purge", "as_of"],
)
def test_feed_hot_key_is_split_across_tasks(skewed_feed, operator):
    assert largest_task_share(operator(skewed_feed)) < 0.1


def test_join_view_hot_key_is_split_across_tasks(spark, skewed_feed, tmp_path):
    view = MaterializedJoinView(
        spark, str(tmp_path / "view"), Key(("route",)), ORIGIN_KEY, ["origin"]
    )
    facts_df = skewed_feed.withColumn("route", F.col("amount"))
    view.refresh(facts_df.limit(0), skewed_feed)
    assert largest_task_share(view.joined(normalize_changes(facts_df))) < 0.1


def test_hot_key_with_distinct_timestamps_is_aggregated_before_integrity_window(spark):
    unique_timestamp = F.expr("TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND")
    feed_df = spark.range(NUM_ROWS).select(
        F.lit("hot").alias("origin"),
        F.lit("delete").alias("_change_type"),
        (F.col("id") % 3).alias("_commit_version"),
        unique_timestamp.alias("_commit_timestamp"),
    )
    violations_df = find_integrity_violations(feed_df, ORIGIN_KEY)
    window_subplan = executed_plan(violations_df).partition("Window")[2]
    assert (
        "_commit_timestamp"
        not in window_subplan.partition("HashAggregate")[2].splitlines()[0]
    )
    assert to_multiset(violations_df) == to_multiset(
        ("hot", v, "unknown_before", NUM_ROWS // 3) for v in range(3)
    )


def test_merge_scans_replica_once(spark, small_data):
    replica_df = read_table(spark, small_data, "sync_replica")
    changes_df = get_latest_change_per_key(
        read_table(spark, small_data, "staged_changes"), ORIGIN_KEY
    )
    assert (
        executed_plan(merge.merge_changes(replica_df, changes_df, ORIGIN_KEY)).count(
            "FileScan"
        )
        == 2
    )


def test_only_non_ascii_keys_are_passed_to_python_udf(spark):
    keys_df = make_table_df(
        spark, [("  Pine   UPPER ", 1), ("E\u0301  A", 2), (None, 3)]
    ).repartition(1)
    normalized_df = keys_df.select(normalize_key_text(F.col("origin")))
    assert to_multiset(normalized_df) == to_multiset(
        [("pine upper",), ("\xe9 a",), (None,)]
    )
    assert "fold_batch(CASE WHEN NOT (length(origin" in executed_plan(normalized_df)


def test_compaction_pushes_down_filters_and_preaggregates_before_single_shuffle(
    spark, small_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(feeds.compact_changes(spark, small_data))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )
    assert "GreaterThanOrEqual(_commit_version,80)" in plan
    assert "Not(EqualTo(_change_type,update_preimage))" in plan


def test_scans_prune_columns_and_push_down_version_filters(
    spark, small_data, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    feed_df, routes_df = (
        read_table(spark, small_data, name) for name in ("change_feed", "route_feed")
    )
    assert "_commit_timestamp" not in executed_plan(get_live_rows(feed_df, ORIGIN_KEY))
    assert (
        "And(EqualTo(table_id,2),GreaterThanOrEqual(_commit_version,30))"
        in executed_plan(filter_changes_from_marks(routes_df, {1: 41, 2: 30}))
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (feeds.change_feed_read, 0),
        (feeds.change_feed_preview, 0),
        (feeds.changes_normalized, 0),
        (history.net_changes_between_versions, 1),
        (audits.column_change_audit, 1),
        (audits.feed_snapshot_audit, 1),
        (audits.source_key_check, 2),
        (audits.feed_integrity_check, 4),
        (landing.landing_file_audit, 2),
        (estimates.approx_hot_origins, 2),
        (estimates.approx_snapshot_profile, 1),
        (estimates.approx_sync_backlog, 2),
    ],
)
def test_reports_scan_once_and_stay_in_the_jvm(spark, small_data, query, shuffles):
    plan = executed_plan(query(spark, small_data))
    assert plan.count("Exchange") == shuffles
    assert plan.count("FileScan") == 1 + (query is audits.feed_snapshot_audit)
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (recipient.incremental_sync, recipient.SYNCED_REPLICA_SQL),
        (recipient.incremental_sync_unguarded, recipient.UNGUARDED_REPLICA_SQL),
        (recipient.catch_up_in_rounds, recipient.CATCH_UP_LOG_SQL),
        (merges.merge_changes, merges.GUARDED_MERGE_SQL),
        (merges.merge_update_only, merges.UPDATE_ONLY_SQL),
        (merges.merge_delete_only, merges.DELETE_ONLY_SQL),
        (merges.merge_insert_only, merges.INSERT_ONLY_SQL),
        (merges.merge_changes_literal, merges.LITERAL_MERGE_SQL),
        (merges.merge_relay_feed, merges.RELAYED_CHANGES_SQL),
        (merges.delete_by_key, merges.DELETE_BY_KEY_SQL),
        (feeds.earliest_change_per_key, feeds.EARLIEST_CHANGES_SQL),
        (history.point_in_time_join, history.ROUTES_AS_OF_JOIN_SQL),
        (history.rename_lineage, history.RENAME_CHAINS_SQL),
        (maintenance.purge_deleted_origins, maintenance.PURGED_FEED_SQL),
        (shares.sync_with_added_column, shares.WIDENED_REPLICAS_SQL),
        (shares.joined_view_refresh, shares.ENRICHED_ROUTES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_large_input_code_paths_match_reference_sql(
    spark, awkward_data, configure, query, sql
):
    configure(
        {
            "spark.cdcflow.merge.partitionBytes": 1000,
            "spark.cdcflow.skew.checkFromBytes": 0,
            "spark.cdcflow.skew.rowsPerTask": 2,
        }
    )
    assert_matches_sql(query(spark, awkward_data), awkward_data, sql)
