"""Streaming change feed consumers.

Each table is split into deliveries without regard to commit boundaries, so changes arrive late and
out of order. The stream stops partway through and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cdcflow.plans.shares import open_partitioned_table
from cdcflow.queries.sql import SIGNED_FEED, live_origins
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY, ROUTE_KEY, Key
from cdcflow.sources.landing import stream_parquet
from cdcflow.sources.replay import replay_deliveries
from cdcflow.streaming import folds
from cdcflow.streaming.dedupe import deduplicate_into_logs

NUM_DELIVERIES = 3

USER_KEY = Key(
    ("user_id",), tiebreak=("ts", "event_id", "event_type", "value", "props")
)

LIVE_ORIGINS_SQL = f"SELECT * FROM {live_origins()}"


def stream_feed_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a replica, handling out-of-order changes."""
    return _run_stream_aggregation(
        Workspace(spark, data_dir), "change_feed", folds.replica_aggregation(ORIGIN_KEY)
    )


ORIGIN_TOTALS_SQL = f"""
SELECT origin, CAST(sum(sign) AS BIGINT) AS row_count,
       CAST(coalesce(sum(sign * CAST(amount AS HUGEINT)), 0) AS DECIMAL(38, 0)) AS total_amount
FROM {SIGNED_FEED} GROUP BY origin"""


def stream_origin_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the source's row count and total amount per origin using only the feed."""
    aggregation = folds.totals_aggregation(ORIGIN_KEY, "amount")
    return _run_stream_aggregation(
        Workspace(spark, data_dir), "change_feed", aggregation
    )


HOURLY_RATES_SQL = """
SELECT date_trunc('hour', _commit_timestamp) AS window_start, _change_type AS change_type,
       count(*) AS change_rows, min(_commit_version) AS first_version,
       max(_commit_version) AS last_version
FROM change_feed GROUP BY ALL"""


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by commit hour and change type; late rows count toward their commit hour."""
    return _run_stream_aggregation(
        Workspace(spark, data_dir), "change_feed", folds.hourly_rates_aggregation()
    )


UPDATE_PAIRS_SQL = """
SELECT table_id, origin, destination, _commit_version AS commit_version,
       any_value(amount) FILTER (is_old) AS old_amount,
       any_value(amount) FILTER (NOT is_old) AS new_amount,
       any_value(fare) FILTER (is_old) AS old_fare,
       any_value(fare) FILTER (NOT is_old) AS new_fare,
       CASE WHEN bool_and(is_old) THEN 'before_only' WHEN bool_or(is_old) THEN 'both'
            ELSE 'after_only' END AS pairing
FROM (SELECT *, _change_type = 'update_preimage' AS is_old FROM route_feed
      WHERE _change_type IN ('update_preimage', 'update_postimage'))
GROUP BY ALL"""


def stream_update_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each route update's preimage and postimage in one row, regardless of arrival time."""
    aggregation = folds.update_pairs_aggregation(ROUTE_KEY, ["amount", "fare"])
    return _run_stream_aggregation(
        Workspace(spark, data_dir), "route_feed", aggregation
    )


LATEST_EVENTS_SQL = """
SELECT user_id, event_id, ts, event_type, value, props FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC NULLS LAST, event_id DESC, event_type DESC NULLS LAST,
             value DESC NULLS LAST, props DESC NULLS LAST) = 1"""


def stream_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest event by event time, as the stream has no commit versions."""
    return _run_stream_aggregation(
        Workspace(spark, data_dir), "events", folds.latest_row_aggregation(USER_KEY)
    )


DISTINCT_ROUTE_CHANGES_SQL = "SELECT DISTINCT * FROM route_feed"


def stream_redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the route feed into per-table logs, deduplicating redelivered changes."""
    workspace = Workspace(spark, data_dir)
    logs = open_partitioned_table(spark, workspace.path("logs"))
    for stream_df in _iter_stream_runs(workspace.read("route_feed")):
        deduplicate_into_logs(
            stream_df,
            logs,
            ROUTE_KEY,
            workspace.path("checkpoints"),
            trigger_seconds=None,
        )
    return logs.read()


def _run_stream_aggregation(
    workspace: Workspace, source: str, aggregation: folds.StreamAggregation
) -> DataFrame:
    target = folds.AggregateTable(workspace.new_table("target"), aggregation)
    for stream_df in _iter_stream_runs(workspace.read(source)):
        target.follow(stream_df, workspace.path("checkpoints"), trigger_seconds=None)
    return target.read()


def _iter_stream_runs(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a stream of ``df`` for each of two runs, releasing more input files before each."""
    replay = replay_deliveries(df, NUM_DELIVERIES)
    files_per_batch = replay.files_per_batch(NUM_DELIVERIES)
    for _ in replay.waves(2):
        yield stream_parquet(df.sparkSession, replay.inbox, df.schema, files_per_batch)
