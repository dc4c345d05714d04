"""Incrementally maintained tables derived from feeds: SCD Type 2 histories and join views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.changes import is_delete
from cdcflow.operators.compaction import get_latest_change_per_key
from cdcflow.operators.feed import filter_effective_changes
from cdcflow.operators.history import IS_CURRENT, validity_periods
from cdcflow.operators.joins import join_on_key, salted_join
from cdcflow.plans.merges import merge_into
from cdcflow.schema import COMMIT_TIMESTAMP_COL, Key, data_columns
from cdcflow.session import run_concurrently
from cdcflow.sources.feeds import StoredFeed
from cdcflow.sources.scratch import Scratch
from cdcflow.sources.tables import PartitionedTable, StoredTable


class Scd2History:
    """A stored SCD Type 2 history of a keyed table.

    Closed rows are immutable, so they are stored in a separate, append-only partition.
    """

    def __init__(self, spark: SparkSession, path: str, key: Key) -> None:
        self.table = PartitionedTable(spark, path, by=[IS_CURRENT], gather=False)
        self.key = key

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, feed: StoredFeed, through: int | None = None) -> None:
        """Apply the commits since the last load, up to ``through`` (default: the feed's head)."""
        if (
            (head_version := feed.head()) is None
            or through is None
            or through > head_version
        ):
            through = head_version
        checkpoint = {"synced_through": through, "follows": feed.lineage()}
        synced_version = (
            self.table.note("synced_through") if self.table.exists() else None
        )
        if synced_version is None:
            self.table.overwrite(
                validity_periods(feed.read(None, through), self.key), **checkpoint
            )
            return
        generation = self.table.current()
        feed.check_continuity(synced_version, generation.notes["follows"])
        if through is None or through <= synced_version:
            return
        new_changes = feed.read(synced_version + 1, through)
        key_columns = self.key.columns
        current_rows = self.table.read_partitions(generation, ["true"])
        with Scratch(self.table.spark, "changed-keys") as scratch:
            # Materialize the keys so Spark can broadcast a small set and not shuffle the current rows.
            changed_keys = scratch.save(new_changes.select(*key_columns).distinct())
            affected_rows, unchanged_rows = (
                join_on_key(current_rows, changed_keys, key_columns, how)
                for how in ("left_semi", "left_anti")
            )
            periods = validity_periods(
                new_changes, self.key, affected_rows
            ).unionByName(unchanged_rows)
            self.table.replace_partitions(generation, ["true"], periods, **checkpoint)


class MaterializedJoinView:
    """A materialized inner join of a fact table and a lookup table, built from their feeds alone.

    Each fact column in ``via`` is a foreign key to the lookup table, whose values appear in the
    view as ``<via>_<column>``. Both tables' latest changes per key, including deletes, are stored
    alongside the view, so changes may be delivered out of order and more than once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fact_key: Key,
        lookup_key: Key,
        via: Sequence[str],
    ) -> None:
        self.fact_key = fact_key
        self.lookup_key = lookup_key
        self.via = via
        (self._lookup_column,) = lookup_key.columns
        self._facts = StoredTable(spark, f"{path}/facts")
        self._lookups = StoredTable(spark, f"{path}/lookups")
        self._view = StoredTable(spark, f"{path}/view")

    def read(self) -> DataFrame:
        return self._view.read()

    def refresh(self, fact_feed: DataFrame, lookup_feed: DataFrame) -> None:
        """Build the view from the given feed rows, or update it incrementally if it exists.

        An update joins only the facts that changed or that reference a changed lookup row. If it
        is interrupted, retry it with the same rows.
        """
        fact_changes = filter_effective_changes(fact_feed).drop(COMMIT_TIMESTAMP_COL)
        lookup_changes = filter_effective_changes(lookup_feed).drop(
            COMMIT_TIMESTAMP_COL
        )
        run_concurrently(
            self._view.spark,
            lambda: _upsert_latest(self._facts, fact_changes, self.fact_key),
            lambda: _upsert_latest(self._lookups, lookup_changes, self.lookup_key),
        )
        if not self._view.exists():
            self._view.overwrite(self.joined(self._facts.read()))
            return

        def recompute_affected_rows(
            view: DataFrame, facts: DataFrame, key: Key
        ) -> DataFrame:
            unchanged_rows = join_on_key(
                view, facts.select(*key.columns), key.columns, "left_anti"
            )
            return unchanged_rows.unionByName(self.joined(facts))

        with Scratch(self._view.spark, "facts") as scratch:
            affected_facts = scratch.save(self._affected(fact_changes, lookup_changes))
            merge_into(
                self._view, affected_facts, self.fact_key, recompute_affected_rows
            )

    def joined(self, facts: DataFrame) -> DataFrame:
        """Build view rows by joining a change set of facts to the stored lookup rows."""
        lookups = self._lookups.read().filter(~is_delete())
        view_rows = facts.filter(~is_delete()).select(*data_columns(facts))
        for column in self.via:
            prefixed_columns = [
                F.col(n).alias(f"{column}_{n}")
                for n in self.lookup_key.payload(lookups)
            ]
            lookup = lookups.select(
                F.col(self._lookup_column).alias(column), *prefixed_columns
            )
            view_rows = salted_join(view_rows, lookup, [column], "inner")
        return view_rows

    def _affected(
        self, fact_changes: DataFrame, lookup_changes: DataFrame
    ) -> DataFrame:
        changed_lookup_keys = lookup_changes.select(self._lookup_column).distinct()
        changed_key_sets = [fact_changes.select(*self.fact_key.columns).distinct()]
        changed_key_sets += [changed_lookup_keys.toDF(column) for column in self.via]
        facts = self._facts.read()
        flags = [f"_cause_{n}" for n in range(len(changed_key_sets))]
        for keys, flag in zip(changed_key_sets, flags):
            facts = salted_join(
                facts, keys.withColumn(flag, F.lit(True)), keys.columns, "left"
            )
        return facts.filter(F.coalesce(*flags)).drop(*flags)


def _upsert_latest(table: StoredTable, changes: DataFrame, key: Key) -> None:
    def merge_latest(existing: DataFrame, incoming: DataFrame, key: Key) -> DataFrame:
        return get_latest_change_per_key(existing.unionByName(incoming), key)

    table.create(changes.schema)
    merge_into(table, changes, key, merge_latest)
