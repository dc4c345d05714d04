"""Queries that scan, stream, version and replicate the sender's landing files.

The dataset stores these files as ``landing_lines``, so they are first written out as CSV files.
The streaming queries deliver them in two groups and restart from the checkpoint in between.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cdcflow.audits.landing import audit_files
from cdcflow.operators.snapshots import get_latest_snapshot
from cdcflow.plans.recipient import incremental_sync
from cdcflow.plans.sender import backfill, publish_upserts, reset_source
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import FEED_TIMESTAMP_COL, ORIGIN_KEY, TRAFFIC_SCHEMA
from cdcflow.sources.datasets import TRAFFIC_DDL, read_table
from cdcflow.sources.landing import read_csv
from cdcflow.sources.publication import Publication
from cdcflow.sources.replay import StagedFiles, replay_landing
from cdcflow.streaming.ingest import (
    IngestStream,
    ingest_and_refresh,
    start_folder_streams,
)
from cdcflow.streaming.live import LiveRun, Poller
from cdcflow.streaming.sinks import TRIGGER_SECONDS

NUM_BATCHES = 4

_CSV_FIELD_PATTERN = r"""(?:"((?:[^"\\]|\\.)*)"|([^,]*))"""
_PARSED_LINES = rf"""(
    SELECT file_path, line_no, nullif(first_field, '') AS origin, second_field,
           CASE WHEN regexp_full_match(second_field, '[+-]?[0-9]+')
                THEN TRY_CAST(second_field AS BIGINT) END AS amount,
           f.comma <> '' AND f.rest = '' AS has_two_fields
    FROM (
        SELECT *, replace(f.quoted1, '\"', '"') || f.bare1 AS first_field,
                  f.quoted2 || f.bare2 AS second_field
        FROM (
            SELECT *, regexp_extract(line_text, '^{_CSV_FIELD_PATTERN}(?:(,){_CSV_FIELD_PATTERN})?(,.*)?$',
                      ['quoted1', 'bare1', 'comma', 'quoted2', 'bare2', 'rest']) AS f
            FROM landing_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> '')))"""
_VERSIONED_ROWS = f"""(
    SELECT origin, amount, version, landed_at FROM {_PARSED_LINES} JOIN (
        SELECT file_path, max(modified_at) AS landed_at,
               row_number() OVER (ORDER BY max(modified_at), file_path) AS version
        FROM landing_lines GROUP BY file_path) USING (file_path))"""

INGESTED_ROWS_SQL = f"SELECT origin, amount FROM {_PARSED_LINES}"


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read all landing files as CSV with a header and an explicit schema."""
    staged_files = replay_landing(read_table(spark, data_dir, "landing_lines"))
    return read_csv(spark, staged_files.all_at_once(), TRAFFIC_SCHEMA)


def publish_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landing file into the source table exactly once and return the table."""
    staged_files, ingest = _ingest(Workspace(spark, data_dir))
    for _ in staged_files.waves(2):
        ingest.start().awaitTermination()
    return ingest.table.read()


def sender_reset_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reset and reload a shared source table, leaving only the landing files' rows."""
    workspace = Workspace(spark, data_dir)
    staged_files, ingest = _ingest(workspace, batches=1)
    table = ingest.table
    publication = Publication(spark, workspace.path("share"))
    table.overwrite(get_latest_snapshot(workspace.read("source_snapshots")))
    publication.publish(table.read(), version=None)
    staged_files.all_at_once()
    ingest.start().awaitTermination()
    reset_source(table, publication)
    ingest.start().awaitTermination()
    return table.read()


SECOND_RUN_START = datetime(2024, 1, 16)

COPY_AFTER_EACH_RUN_SQL = f"""
SELECT 1 AS run_no, origin, amount FROM {_VERSIONED_ROWS} WHERE landed_at < '{SECOND_RUN_START}'
UNION ALL SELECT 2, origin, amount FROM {_PARSED_LINES}"""


def catalog_publish_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a catalog table's replica with SQL after each of two ingest-and-refresh runs."""
    workspace = Workspace(spark, data_dir)
    staged_files, ingest = _ingest(workspace)
    source = workspace.new_catalog_table("source")
    replica = workspace.new_catalog_table("copy")
    run_dfs = []
    for run_no, _ in enumerate(staged_files.waves_around(SECOND_RUN_START), 1):
        ingest_and_refresh(replace(ingest, table=source), replica)
        run_dfs.append(spark.sql(f"SELECT {run_no} AS run_no, * FROM {replica.name}"))
    return run_dfs[0].union(run_dfs[1])


ROWS_BY_FOLDER_SQL = f"""
SELECT split_part(file_path, '/', 1) AS folder, origin, amount FROM {_PARSED_LINES}"""


def stream_multi_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into one table using a separate stream and checkpoint per landing folder."""
    workspace = Workspace(spark, data_dir)
    staged_files = replay_landing(workspace.read("landing_lines"), by_folder=True)
    table = workspace.new_table("source")
    table.create(StructType.fromDDL(f"folder string, {TRAFFIC_DDL}"))
    options = {
        "files_per_batch": staged_files.files_per_batch(NUM_BATCHES),
        "trigger_seconds": None,
    }
    for _ in staged_files.waves(2):
        streams = start_folder_streams(
            staged_files.folders, table, workspace.path("checkpoints"), **options
        )
        for stream in streams.values():
            stream.awaitTermination()
    return table.read()


VERSIONED_FEED_SQL = f"""
SELECT origin, amount, 'insert' AS _change_type, version AS _commit_version,
       date_trunc('millisecond', landed_at) AS _commit_timestamp
FROM {_VERSIONED_ROWS}"""


def publish_versioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files and return the change feed, with one insert commit per file."""
    workspace = Workspace(spark, data_dir)
    (staged_files, ingest), feed = _ingest(workspace), workspace.new_feed()
    for _ in staged_files.waves(2):
        ingest.run_with_feed(feed)
    return feed.read()


REPLICA_FROM_FILES_SQL = f"""
SELECT origin, amount, version AS latest_version FROM {_VERSIONED_ROWS}
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY version DESC, amount DESC NULLS LAST) = 1"""


def files_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a recipient's keyed replica after each group of files that the sender publishes."""
    workspace = Workspace(spark, data_dir)
    (staged_files, ingest), feed, replica = (
        _ingest(workspace),
        workspace.new_feed(),
        workspace.new_table("replica"),
    )
    for _ in staged_files.waves(2):
        ingest.run_with_feed(feed)
        incremental_sync(feed, replica, ORIGIN_KEY)
    return replica.read()


def live_publish_and_poll(
    spark: SparkSession, data_dir: str, trigger_seconds: float = TRIGGER_SECONDS
) -> DataFrame:
    """Measure two recipients' replication lag after each poll while the sender's stream runs.

    The stream ingests half of the files immediately and the rest on its next trigger, by default
    up to 30 seconds later. Meanwhile, one recipient polls every 2 seconds and the other every 5.
    """
    workspace = Workspace(spark, data_dir)
    staged_files, ingest = _ingest(workspace, batches=2)
    staged_files.all_at_once()
    poll_intervals = {
        "frequent_poller": trigger_seconds / 15,
        "occasional_poller": trigger_seconds / 6,
    }
    pollers = {
        name: Poller(workspace.new_table(name), interval)
        for name, interval in poll_intervals.items()
    }
    sender = replace(ingest, trigger_seconds=trigger_seconds)
    return LiveRun(sender, workspace.new_feed(), ORIGIN_KEY).until_current(pollers)


UPSERT_FEED_SQL = f"""
WITH steps AS (
    SELECT *, lag(amount) OVER earlier AS old_amount, lag(version) OVER earlier AS old_version
    FROM (SELECT origin, version, max(amount) AS amount FROM {_VERSIONED_ROWS} GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY origin ORDER BY version)),
updates AS (
    SELECT * FROM steps WHERE old_version IS NOT NULL AND amount IS DISTINCT FROM old_amount)
SELECT origin, amount, 'insert' AS _change_type, version AS _commit_version
FROM steps WHERE old_version IS NULL
UNION ALL SELECT origin, old_amount, 'update_preimage', version FROM updates
UNION ALL SELECT origin, amount, 'update_postimage', version FROM updates"""


def publish_files_as_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each landing file into the source table by key and return the change feed."""
    workspace = Workspace(spark, data_dir)
    landing_dir = replay_landing(workspace.read("landing_lines")).all_at_once()
    feed = workspace.new_feed()
    publish_upserts(landing_dir, workspace.new_table("source"), feed, ORIGIN_KEY)
    return feed.read().drop(FEED_TIMESTAMP_COL)


LINE_VALIDATION_SQL = f"""
SELECT file_path, line_no, origin, amount,
       CASE WHEN NOT has_two_fields THEN 'field_count'
            WHEN second_field <> '' AND amount IS NULL THEN 'bad_amount'
            ELSE 'ok' END AS verdict
FROM {_PARSED_LINES}"""


def csv_backfill_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill valid data lines, quarantine the rest and return each line's validation result."""
    workspace = Workspace(spark, data_dir)
    source = workspace.new_table("source")
    quarantine = workspace.new_table("quarantine")
    parsed = backfill(
        workspace.read("landing_lines"), source, quarantine, load_name="backlog"
    )
    return parsed.select("file_path", "line_no", "origin", "amount", "verdict")


FILE_AUDIT_SQL = """
WITH files AS (
    SELECT file_path,
           bool_or(line_no = 1 AND translate(line_text, 'ORIGNAMUT', 'orignamut') = 'origin,amount')
               AS header_ok,
           count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM landing_lines GROUP BY file_path)
SELECT file_path, header_ok, data_lines,
       nullif(min(file_path) OVER (PARTITION BY content), file_path) AS copy_of
FROM files"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's header validity, data line count and any file it duplicates."""
    return audit_files(read_table(spark, data_dir, "landing_lines"), TRAFFIC_SCHEMA)


def _ingest(
    workspace: Workspace, batches: int = NUM_BATCHES
) -> tuple[StagedFiles, IngestStream]:
    """Return the staged landing files and a stream that ingests them once they are delivered."""
    staged_files = replay_landing(workspace.read("landing_lines"))
    return staged_files, IngestStream(
        staged_files.inbox,
        workspace.new_table("source"),
        workspace.path("checkpoints"),
        files_per_batch=staged_files.files_per_batch(batches),
        trigger_seconds=None,
    )
