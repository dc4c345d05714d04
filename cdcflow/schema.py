"""Shared CDC definitions: column names, change types, keys and schemas.

A *feed* is a table's columns plus ``_change_type``, ``_commit_version`` and
``_commit_timestamp``. A *change set* has the same three without the leading underscore. A *replica*
is a table's columns plus ``latest_version``, the commit that last wrote each row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_TYPE_COL = "_change_type"
FEED_VERSION_COL = "_commit_version"
FEED_TIMESTAMP_COL = "_commit_timestamp"

CHANGE_TYPE_COL = "change_type"
COMMIT_VERSION_COL = "commit_version"
COMMIT_TIMESTAMP_COL = "commit_timestamp"

ROW_VERSION_COL = "latest_version"
IS_DELETED_COL = "is_deleted"
SNAPSHOT_VERSION_COL = "snapshot_version"
TABLE_ID_COL = "table_id"
RECIPIENT_COL = "recipient_name"

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

METADATA_COLUMNS = frozenset(
    {
        FEED_TYPE_COL,
        FEED_VERSION_COL,
        FEED_TIMESTAMP_COL,
        CHANGE_TYPE_COL,
        COMMIT_VERSION_COL,
        COMMIT_TIMESTAMP_COL,
    }
    | {ROW_VERSION_COL, IS_DELETED_COL, SNAPSHOT_VERSION_COL}
)

TRAFFIC_SCHEMA = StructType().add("origin", StringType()).add("amount", LongType())


@dataclass(frozen=True)
class Key:
    """Primary key columns, plus tiebreakers for changes to the same key within a commit.

    Keys are compared with exact, null-safe equality. Within a commit, an upsert takes precedence
    over a delete; remaining ties are ordered by ``tiebreak`` descending, nulls last.
    """

    columns: tuple[str, ...]
    tiebreak: tuple[str, ...] = ()

    def payload(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` that are neither key nor metadata columns."""
        return [name for name in data_columns(df) if name not in self.columns]

    def per(self, *columns: str) -> Key:
        """Return a key extended with ``columns``, e.g. to deduplicate per key and commit."""
        return Key((*self.columns, *columns), self.tiebreak)


ORIGIN_KEY = Key(("origin",), tiebreak=("amount",))
ROUTE_KEY = Key((TABLE_ID_COL, "origin", "destination"))


def data_columns(df: DataFrame) -> list[str]:
    """Return the non-metadata columns of a feed, change set, snapshot or replica."""
    return [name for name in df.columns if name not in METADATA_COLUMNS]


def table_schema(schema: StructType) -> StructType:
    """Return the schema without its metadata columns."""
    return StructType([field for field in schema if field.name not in METADATA_COLUMNS])


def feed_schema(schema: StructType) -> StructType:
    """Return the schema of a table's change feed."""
    metadata_fields = [
        StructField(FEED_TYPE_COL, StringType()),
        StructField(FEED_VERSION_COL, LongType()),
        StructField(FEED_TIMESTAMP_COL, TimestampNTZType()),
    ]
    return StructType([*table_schema(schema), *metadata_fields])


def replica_schema(schema: StructType) -> StructType:
    """Return the schema of a table's incremental replica."""
    return table_schema(schema).add(ROW_VERSION_COL, LongType())
