"""A sink that writes a separate table for each recipient."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from cdcflow.schema import RECIPIENT_COL, TABLE_ID_COL
from cdcflow.sources.tables import PartitionedTable


class DeliveryStore:
    """Stores each recipient's data under ``<path>/recipient=<name>``, partitioned by table.

    The prefix is stable, so storage permissions can restrict recipients to their own data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._outbox = PartitionedTable(
            spark, f"{self.path}/outbox", by=[RECIPIENT_COL, TABLE_ID_COL]
        )

    def of(self, recipient: str) -> PartitionedTable:
        directory = f"{self.path}/recipient={quote(recipient, safe='')}"
        return PartitionedTable(self.spark, directory, by=[TABLE_ID_COL])

    def recipients(self) -> list[str]:
        """List the recipients that currently have a delivery."""
        directories = self._outbox.files.find(self.path, "recipient=*")
        names = [unquote(directory.rpartition("=")[2]) for directory in directories]
        return [name for name in names if self.of(name).exists()]

    def replace(self, df: DataFrame) -> None:
        """Overwrite all deliveries with ``df`` in one job, committing atomically per recipient."""
        self._outbox.create(df.schema)
        parts_by_recipient = defaultdict(list)
        for part in self._outbox.write(df):
            recipient, table_id = part.covers
            parts_by_recipient[recipient].append(part._replace(covers=(table_id,)))
        for recipient in set(self.recipients()) - set(parts_by_recipient):
            self.of(recipient).drop()
        for recipient, parts in parts_by_recipient.items():
            self.of(recipient).take_over(parts, df.schema)

    def read(self) -> DataFrame:
        """Read the rows delivered to all recipients."""
        generations = [self.of(name).current() for name in self.recipients()]
        parts = [part for generation in generations for part in generation.parts]
        schema_source = generations[0] if generations else self._outbox.current()
        return self._outbox.read_parts(parts, schema_source.schema)
