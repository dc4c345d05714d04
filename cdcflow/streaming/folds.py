"""Order-independent streaming aggregations, maintained incrementally in stored tables.

These tables accept arbitrarily late rows, so there is no watermark to bound a state store. The
stored table itself holds the aggregation state.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import (
    EXACT_SUM_TYPE,
    to_exact_decimal,
    is_delete,
    row_sign,
)
from cdcflow.operators.feed import filter_effective_changes
from cdcflow.operators.snapshots import dedupe_by_key
from cdcflow.plans.merges import merge_into, write_merge
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    FEED_TIMESTAMP_COL,
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    POSTIMAGE,
    PREIMAGE,
    ROW_VERSION_COL,
    COMMIT_VERSION_COL,
    Key,
    data_columns,
)
from cdcflow.session import run_concurrently
from cdcflow.sources.partitions import HashPartitions
from cdcflow.sources.tables import StoredTable
from cdcflow.streaming.journal import apply_batches
from cdcflow.streaming.sinks import TRIGGER_SECONDS

IS_VISIBLE_COL = "_is_shown"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamAggregation:
    """Defines how to aggregate a stream into a table with one row per ``key``.

    ``prepare`` maps stream rows to the table's schema. ``combine`` reduces those rows to one per
    key and must be commutative and associative. If it is also idempotent, rows may carry an
    ``_is_shown`` flag. Rows where it is false are aggregated but excluded from the table.
    """

    key: Key
    prepare: Transform
    combine: Transform


@dataclass(frozen=True)
class AggregateTable:
    """Stores a :class:`StreamAggregation`, merging each batch into the affected partitions."""

    table: StoredTable
    fold: StreamAggregation

    def follow(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        trigger_seconds: float | None = TRIGGER_SECONDS,
        stop_event: threading.Event | None = None,
    ) -> None:
        """Create the table if it does not exist and merge each batch of ``stream_df`` into it."""
        prepared_df = self.fold.prepare(stream_df)
        self.table.create(prepared_df.drop(IS_VISIBLE_COL).schema)
        merge_batch = (
            self._absorb_flagged
            if IS_VISIBLE_COL in prepared_df.columns
            else self._absorb
        )
        apply_batches(
            prepared_df,
            self.table,
            checkpoint,
            merge_batch,
            trigger_seconds,
            stop_event,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last applied batch."""
        return self.table.read()

    def _absorb(self, batch_df: DataFrame, metadata: Mapping[str, object]) -> None:
        merge_into(self.table, batch_df, self.fold.key, self._combined, **metadata)

    def _absorb_flagged(
        self, batch_df: DataFrame, metadata: Mapping[str, object]
    ) -> None:
        """Merge a batch, storing its hidden rows in a separate table that is committed first."""
        table = self.table
        key = self.fold.key
        generation = self.table.current()
        hidden_table = StoredTable(
            table.spark, f"{table.path}/hidden-{generation.identity}"
        )
        hidden_table.create(batch_df.schema)
        affected_parts = HashPartitions(
            hidden_table, hidden_table.current(), key
        ).holding(batch_df)
        hidden_df = hidden_table.read_parts(affected_parts, batch_df.schema)

        def merge_visible_rows(
            target_df: DataFrame, source_df: DataFrame, key: Key
        ) -> DataFrame:
            state_df = target_df.withColumn(IS_VISIBLE_COL, F.lit(True)).unionByName(
                hidden_df
            )
            return self._combined(state_df, source_df, key).filter(IS_VISIBLE_COL)

        (added_parts, removed_parts), _ = run_concurrently(
            table.spark,
            lambda: write_merge(table, generation, batch_df, key, merge_visible_rows),
            lambda: merge_into(
                hidden_table,
                batch_df.filter(~F.col(IS_VISIBLE_COL)),
                key,
                self._combined,
            ),
        )
        table.switch(generation, add=added_parts, remove=removed_parts, **metadata)

    def _combined(
        self, target_df: DataFrame, source_df: DataFrame, key: Key
    ) -> DataFrame:
        return self.fold.combine(target_df.unionByName(source_df))


def replica_aggregation(key: Key) -> StreamAggregation:
    """Maintain a replica from a feed with late, out-of-order or duplicate changes.

    Deletes are kept as tombstones so that a late-arriving older insert cannot undo them.
    """

    def prepare(feed: DataFrame) -> DataFrame:
        return filter_effective_changes(feed).select(
            *data_columns(feed),
            F.col(COMMIT_VERSION_COL).alias(ROW_VERSION_COL),
            (~is_delete()).alias(IS_VISIBLE_COL),
        )

    dedupe_key = Key(key.columns, (ROW_VERSION_COL, IS_VISIBLE_COL, *key.tiebreak))
    return StreamAggregation(key, prepare, lambda df: dedupe_by_key(df, dedupe_key))


def latest_row_aggregation(key: Key) -> StreamAggregation:
    """Keep the row with the highest tiebreak values per key, for unversioned streams."""
    return StreamAggregation(
        key, prepare=lambda df: df, combine=lambda df: dedupe_by_key(df, key)
    )


def totals_aggregation(key: Key, measure: str) -> StreamAggregation:
    """Compute the source's ``row_count`` and ``total_<measure>`` per key from feed row images."""
    total_col = f"total_{measure}"

    def prepare(feed: DataFrame) -> DataFrame:
        sign = row_sign()
        return feed.filter(sign.isNotNull()).select(
            *key.columns,
            sign.cast("long").alias("row_count"),
            (sign * to_exact_decimal(measure)).cast(EXACT_SUM_TYPE).alias(total_col),
        )

    def combine(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("row_count", total_col)]
        return df.groupBy(*key.columns).agg(*sum_exprs)

    return StreamAggregation(key, prepare, combine)


def hourly_rates_aggregation() -> StreamAggregation:
    """Compute a feed's ``change_rows`` and version range per commit hour and raw change type."""
    group_key = Key(("window_start", CHANGE_TYPE_COL))

    def prepare(feed: DataFrame) -> DataFrame:
        return feed.select(
            F.window(FEED_TIMESTAMP_COL, "1 hour").start.alias("window_start"),
            F.col(FEED_TYPE_COL).alias(CHANGE_TYPE_COL),
            F.lit(1).cast("long").alias("change_rows"),
            F.col(FEED_VERSION_COL).alias("first_version"),
            F.col(FEED_VERSION_COL).alias("last_version"),
        )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_key.columns).agg(
            F.sum("change_rows").alias("change_rows"),
            F.min("first_version").alias("first_version"),
            F.max("last_version").alias("last_version"),
        )

    return StreamAggregation(group_key, prepare, combine)


def update_pairs_aggregation(key: Key, columns: Sequence[str]) -> StreamAggregation:
    """Pair each update's pre- and postimage into one row of ``old_<column>`` and ``new_<column>``.

    An unmatched image stays in the table indefinitely. Until its counterpart arrives, ``pairing``
    is ``before_only`` or ``after_only`` rather than ``both``.
    """
    image_types = {"old": PREIMAGE, "new": POSTIMAGE}
    update_key = key.per(COMMIT_VERSION_COL)

    def prepare(feed: DataFrame) -> DataFrame:
        is_image = {
            prefix: F.col(FEED_TYPE_COL) == image_type
            for prefix, image_type in image_types.items()
        }
        value_exprs = [
            F.when(is_image[prefix], F.col(name)).alias(f"{prefix}_{name}")
            for name in columns
            for prefix in image_types
        ]
        pairing = (
            F.when(is_image["old"], "before_only")
            .otherwise("after_only")
            .alias("pairing")
        )
        images_df = feed.filter(F.col(FEED_TYPE_COL).isin(PREIMAGE, POSTIMAGE))
        return images_df.select(
            *key.columns,
            F.col(FEED_VERSION_COL).alias(COMMIT_VERSION_COL),
            *value_exprs,
            pairing,
        )

    def combine(df: DataFrame) -> DataFrame:
        value_exprs = [
            F.max(name).alias(name)
            for name in df.drop(*update_key.columns, "pairing").columns
        ]
        pairing = F.when(
            F.min("pairing") == F.max("pairing"), F.min("pairing")
        ).otherwise("both")
        return df.groupBy(*update_key.columns).agg(
            *value_exprs, pairing.alias("pairing")
        )

    return StreamAggregation(update_key, prepare, combine)
