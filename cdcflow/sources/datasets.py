"""Schemas and readers for the traffic dataset, stored as one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TRAFFIC_DDL = "origin string, amount bigint"
ROUTE_DDL = (
    "table_id bigint, origin string, destination string, amount bigint, fare decimal(10,2), "
    "carrier struct<code:string,seats:int>, stops array<string>"
)
FEED_METADATA_DDL = (
    "_change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz"
)
CHANGE_METADATA_DDL = (
    "change_type string, commit_version bigint, commit_timestamp timestamp_ntz"
)

TABLE_SCHEMAS = {
    "landing_lines": (
        "file_path string, modified_at timestamp_ntz, line_no bigint, line_text string"
    ),
    "change_feed": f"{TRAFFIC_DDL}, {FEED_METADATA_DDL}",
    "commit_history": "commit_version bigint, commit_timestamp timestamp_ntz, commit_kind string",
    "source_snapshots": f"{TRAFFIC_DDL}, snapshot_version bigint",
    "refresh_replica": TRAFFIC_DDL,
    "sync_replica": f"{TRAFFIC_DDL}, latest_version bigint",
    "staged_changes": f"{TRAFFIC_DDL}, {CHANGE_METADATA_DDL}",
    "route_feed": f"{ROUTE_DDL}, remark string, {FEED_METADATA_DDL}",
    "route_replica": f"{ROUTE_DDL}, latest_version bigint",
    "share_tables": (
        "table_id bigint, share_name string, schema_name string, table_name string, "
        "with_feed boolean"
    ),
    "share_grants": "recipient_name string, share_name string",
    "events": (
        "user_id bigint, event_id bigint, ts timestamp_ntz, event_type string, value double, "
        "props string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema instead of schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
