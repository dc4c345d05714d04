"""Resolve a path to a publication, stored table, catalog table or plain Parquet dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.errors import TableNotFoundError
from cdcflow.schema import FEED_VERSION_COL
from cdcflow.sources.catalog import CatalogTable
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.files import FileSystem
from cdcflow.sources.publication import Publication
from cdcflow.sources.scratch import create_temp_dir
from cdcflow.sources.tables import StoredTable

CATALOG_PREFIX = "table:"


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a path or a ``table:<name>`` catalog table. For a publication, read its snapshot."""
    if path.startswith(CATALOG_PREFIX):
        return spark.table(path.removeprefix(CATALOG_PREFIX))
    if (publication := Publication(spark, path)).was_created():
        return publication.open().snapshot
    if (table := StoredTable(spark, path)).was_created():
        return table.read()
    return read_plain_parquet(spark, path)


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a path or a ``table:<name>`` catalog table for writing. The table need not exist."""
    if path.startswith(CATALOG_PREFIX):
        return CatalogTable(spark, path.removeprefix(CATALOG_PREFIX))
    return StoredTable(spark, path)


def open_feed(spark: SparkSession, path: str) -> StoredFeed:
    """Open a change feed for reading. Plain Parquet may be partitioned by ``_commit_version``."""
    if (publication := Publication(spark, path)).was_created():
        return publication.feed()
    if (feed := StoredFeed(spark, path)).was_created():
        return feed
    feed = StoredFeed(spark, create_temp_dir(spark, "feed"))
    feed.create(read_plain_parquet(spark, path).schema, path)
    return feed


def read_plain_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read externally written Parquet, inferring the schema from its files."""
    if not FileSystem(spark, path).exists(path):
        raise TableNotFoundError(f"there is no table at {path}")
    df = spark.read.parquet(path)
    if FEED_VERSION_COL not in df.columns:
        return df
    # Partition column type inference would otherwise make the version a 32-bit integer.
    return df.withColumn(FEED_VERSION_COL, F.col(FEED_VERSION_COL).cast("long"))
