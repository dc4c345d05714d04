"""Tests comparing each query with its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from cdcflow.queries import (
    audits,
    estimates,
    feeds,
    history,
    landing,
    maintenance,
    merges,
    publishing,
    recipient,
    shares,
    streams,
)
from tests.comparison import assert_matches_sql

CASES = [
    (landing.csv_typed_scan, landing.INGESTED_ROWS_SQL),
    (landing.publish_csv_stream, landing.INGESTED_ROWS_SQL),
    (landing.publish_versioned_feed, landing.VERSIONED_FEED_SQL),
    (landing.publish_files_as_upserts, landing.UPSERT_FEED_SQL),
    (landing.sender_reset_reingest, landing.INGESTED_ROWS_SQL),
    (landing.stream_multi_folder_ingest, landing.ROWS_BY_FOLDER_SQL),
    (landing.files_to_replica, landing.REPLICA_FROM_FILES_SQL),
    (landing.catalog_publish_and_refresh, landing.COPY_AFTER_EACH_RUN_SQL),
    (landing.csv_backfill_quarantine, landing.LINE_VALIDATION_SQL),
    (landing.landing_file_audit, landing.FILE_AUDIT_SQL),
    (publishing.snapshot_scan, publishing.CURRENT_SNAPSHOT_SQL),
    (publishing.publish_shared_table, publishing.PUBLISHED_ROWS_SQL),
    (publishing.change_capture, publishing.CAPTURED_FEED_SQL),
    (publishing.filtered_share_feed, publishing.FILTERED_FEED_SQL),
    (feeds.change_feed_read, feeds.FEED_FROM_VERSION_SQL),
    (feeds.change_feed_preview, feeds.FEED_PREVIEW_SQL),
    (feeds.rename_change_columns, feeds.RENAMED_FEED_SQL),
    (feeds.drop_preimages, feeds.WITHOUT_PREIMAGES_SQL),
    (feeds.changes_normalized, feeds.NORMALIZED_CHANGES_SQL),
    (feeds.earliest_change_per_key, feeds.EARLIEST_CHANGES_SQL),
    (feeds.latest_change_per_key, feeds.LATEST_STAGED_CHANGES_SQL),
    (feeds.stage_latest_changes, feeds.LATEST_CHANGES_SQL),
    (feeds.high_water_mark, feeds.HIGH_WATER_MARK_SQL),
    (feeds.compact_changes, feeds.PENDING_CHANGES_SQL),
    (recipient.full_refresh, publishing.CURRENT_SNAPSHOT_SQL),
    (recipient.refresh_changed_ranges, publishing.CURRENT_SNAPSHOT_SQL),
    (recipient.incremental_sync, recipient.SYNCED_REPLICA_SQL),
    (recipient.incremental_sync_unguarded, recipient.UNGUARDED_REPLICA_SQL),
    (recipient.incremental_sync_oldest_first, recipient.OLDEST_FIRST_REPLICA_SQL),
    (recipient.catalog_sync_and_query, recipient.REPLICA_AFTER_EACH_STAGE_SQL),
    (recipient.sync_conflict_check, recipient.SYNC_CONFLICTS_SQL),
    (recipient.soft_delete_sync, recipient.REPLICA_WITH_TOMBSTONES_SQL),
    (recipient.replica_rebuild, recipient.REBUILT_REPLICA_SQL),
    (recipient.recipient_setup_reset, recipient.REPLICA_STAGES_SQL),
    (recipient.bootstrap_from_snapshot, recipient.BOOTSTRAPPED_REPLICA_SQL),
    (recipient.sync_with_key_changes, recipient.REPLICA_WITH_KEY_CHANGES_SQL),
    (recipient.keyless_table_replay, recipient.KEYLESS_TABLE_SQL),
    (recipient.catch_up_in_rounds, recipient.CATCH_UP_LOG_SQL),
    (recipient.replica_dedupe, recipient.DEDUPED_REPLICA_SQL),
    (merges.merge_changes, merges.GUARDED_MERGE_SQL),
    (merges.merge_changes_literal, merges.LITERAL_MERGE_SQL),
    (merges.merge_update_only, merges.UPDATE_ONLY_SQL),
    (merges.merge_delete_only, merges.DELETE_ONLY_SQL),
    (merges.merge_insert_only, merges.INSERT_ONLY_SQL),
    (merges.upsert_changes, merges.UPSERT_SQL),
    (merges.delete_by_key, merges.DELETE_BY_KEY_SQL),
    (merges.merge_dry_run, merges.MERGE_OUTCOME_COUNTS_SQL),
    (merges.merge_relay_feed, merges.RELAYED_CHANGES_SQL),
    (history.snapshot_as_of, history.TABLE_AS_OF_SQL),
    (history.net_changes_between_versions, history.NET_CHANGES_SQL),
    (history.origin_history, history.VALIDITY_PERIODS_SQL),
    (history.daily_closing_totals, history.DAILY_TOTALS_SQL),
    (history.point_in_time_join, history.ROUTES_AS_OF_JOIN_SQL),
    (history.rename_lineage, history.RENAME_CHAINS_SQL),
    (maintenance.feed_retention_compact, maintenance.RETAINED_FEED_SQL),
    (maintenance.purge_deleted_origins, maintenance.PURGED_FEED_SQL),
    (maintenance.restore_to_version, maintenance.COMPENSATING_COMMIT_SQL),
    (maintenance.feed_correcting_commit, maintenance.CORRECTING_COMMIT_SQL),
    (shares.share_sync_all_tables, shares.RECIPIENT_REPLICAS_SQL),
    (shares.sync_with_added_column, shares.WIDENED_REPLICAS_SQL),
    (shares.share_sync_lag, shares.SYNC_LAG_SQL),
    (shares.share_table_listing, shares.TABLE_LISTING_SQL),
    (shares.source_reset_recovery, shares.REBUILT_TABLES_SQL),
    (shares.replica_repair_changes, shares.REPAIR_SET_SQL),
    (shares.recipient_fanout, shares.DELIVERED_ROWS_SQL),
    (shares.joined_view_refresh, shares.ENRICHED_ROUTES_SQL),
    (audits.source_key_check, audits.KEY_VIOLATIONS_SQL),
    (audits.feed_integrity_check, audits.FEED_PROBLEMS_SQL),
    (audits.commit_metrics, audits.COMMIT_METRICS_SQL),
    (audits.feed_snapshot_audit, audits.SNAPSHOT_MISMATCHES_SQL),
    (audits.column_change_audit, audits.CHANGED_COLUMNS_SQL),
    (audits.replica_reconcile, audits.REPLICA_FINDINGS_SQL),
    (estimates.update_outlier_model, estimates.UPDATE_OUTLIERS_SQL),
    (streams.stream_feed_apply, streams.LIVE_ORIGINS_SQL),
    (streams.stream_origin_totals, streams.ORIGIN_TOTALS_SQL),
    (streams.stream_change_rates, streams.HOURLY_RATES_SQL),
    (streams.stream_update_pairs, streams.UPDATE_PAIRS_SQL),
    (streams.stream_events_upsert, streams.LATEST_EVENTS_SQL),
    (streams.stream_redelivery_dedupe, streams.DISTINCT_ROUTE_CHANGES_SQL),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected case, run concurrently as queries this small mostly wait."""

    def compare(data_dir, query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected_items:
        case = item.callspec.params
        arguments = request.getfixturevalue(case["dataset"]), case["query"], case["sql"]
        futures[item] = pool.submit(
            inheritable_thread_target(spark)(compare), *arguments
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(comparisons, request, dataset, query, sql):
    comparisons[request.node].result()
