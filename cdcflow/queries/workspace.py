"""Dataset access and a temporary working directory for a single query run."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cdcflow.sources.catalog import CatalogTable
from cdcflow.sources.datasets import declared_schema, read_table, table_path
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.scratch import create_temp_dir
from cdcflow.sources.tables import StoredTable


class Workspace:
    """Factory for stored tables, optionally seeded from dataset files without copying them."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a table from the dataset."""
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def new_table(self, name: str) -> StoredTable:
        """Return a handle to a table that has not been created yet."""
        return StoredTable(self.spark, self.path(name))

    def new_catalog_table(self, name: str) -> CatalogTable:
        """Return a handle to a uniquely named catalog table stored in the working directory."""
        return CatalogTable(self.spark, f"{name}_{uuid.uuid4().hex}", self.path(name))

    def new_feed(self, name: str = "feed") -> StoredFeed:
        """Return a handle to a feed that has not been created yet."""
        return StoredFeed(self.spark, self.path(name))

    def table_from(self, name: str) -> StoredTable:
        """Create a stored table seeded from the dataset table of the same name."""
        table = self.new_table(name)
        table.create(declared_schema(name), table_path(self.data_dir, name))
        return table

    def change_feed(self) -> StoredFeed:
        """Create a stored feed seeded from the dataset's change feed."""
        feed = self.new_feed("change_feed")
        feed.create(
            declared_schema("change_feed"), table_path(self.data_dir, "change_feed")
        )
        return feed

    @cached_property
    def _folder(self) -> str:
        return create_temp_dir(self.spark, "query")
