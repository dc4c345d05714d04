"""Operators that merge a change set into a replica.

Unless noted otherwise, ``changes`` has one row per key, as returned by
:func:`cdcflow.operators.compaction.get_latest_change_per_key`. The replica may contain duplicate
keys; each of its rows is compared independently. The replica's schema determines which columns
are written, so the changes may have extra columns.

A merge is an outer join, a filter and a projection. Skewed keys in the replica are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import change_images, is_delete, is_newer
from cdcflow.operators.joins import join_on_key, salted_join
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    FEED_TYPE_COL,
    INSERT,
    IS_DELETED_COL,
    ROW_VERSION_COL,
    UPDATE,
    COMMIT_VERSION_COL,
    Key,
)

OUTCOME = "outcome"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
STALE = "stale"
UNTOUCHED = "untouched"
UNMATCHED_DELETE = "unmatched_delete"
OUTCOMES = (INSERTED, UPDATED, DELETED, STALE, UNTOUCHED, UNMATCHED_DELETE)

_NEW = "_new"
_IN_REPLICA = "_held"


def merge(
    replica: DataFrame,
    changes: DataFrame,
    key: Key,
    *,
    update: Column | None = None,
    delete: Column | None = None,
    insert: Column | None = None,
) -> DataFrame:
    """Return the replica after a ``MERGE`` with the given clauses; omitted clauses never apply.

    ``delete`` and then ``update`` are evaluated on matched rows, and may use the replica's columns,
    ``change_type`` and ``commit_version``. ``insert`` is evaluated on unmatched changes. Updated
    and inserted rows take the change's version and full payload, including nulls.
    """
    always_false = F.lit(False)
    how = "left" if insert is None else "full"
    update, delete, insert = (
        always_false if c is None else c for c in (update, delete, insert)
    )
    in_replica = F.col(_IN_REPLICA).isNotNull()
    has_change = F.col(CHANGE_TYPE_COL).isNotNull()
    should_keep = F.when(
        in_replica, ~F.coalesce(has_change & delete, always_false)
    ).otherwise(insert)
    return (
        _join_changes(replica, changes, key, how)
        .filter(should_keep)
        .withColumns(
            _conditional_updates(
                ~in_replica | (has_change & update), key.payload(replica)
            )
        )
        .select(*replica.columns)
    )


def merge_changes(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Apply only changes that are newer than their target rows, so replays are idempotent.

    A newer insert that matches an existing row is treated as an update: its key was deleted and
    reinserted between two syncs.
    """
    return merge(
        replica,
        changes,
        key,
        delete=is_delete() & is_newer(),
        update=is_newer(),
        insert=~is_delete(),
    )


def merge_updates(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Apply newer updates to existing rows, without inserting or deleting any."""
    return merge(
        replica, changes, key, update=(F.col(CHANGE_TYPE_COL) == UPDATE) & is_newer()
    )


def merge_deletes(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Remove the rows that are older than their key's delete."""
    return merge(replica, changes.filter(is_delete()), key, delete=is_newer())


def merge_inserts(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Insert the keys missing from the replica. Existing rows are neither changed nor shuffled."""
    return replica.union(missing_rows(replica, changes, key))


def missing_rows(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Return the rows that :func:`merge_inserts` would insert."""
    return _align_to_replica_schema(
        replica, join_on_key(changes, _keys(replica, key), key.columns, "left_anti")
    )


def upsert_changes(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Upsert inserts and updates regardless of row version. Other change types are ignored."""
    upserts = changes.filter(F.col(CHANGE_TYPE_COL).isin(INSERT, UPDATE))
    return merge(replica, upserts, key, update=F.lit(True), insert=F.lit(True))


def delete_by_key(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Remove every row of each deleted key, even rows that are newer than the delete."""
    deleted_keys = changes.filter(is_delete()).select(*key.columns)
    return salted_join(replica, deleted_keys, key.columns, "left_anti")


def merge_unguarded(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Apply :func:`upsert_changes` and :func:`delete_by_key` in a single pass."""
    is_upsert = F.col(CHANGE_TYPE_COL).isin(INSERT, UPDATE)
    return merge(
        replica, changes, key, delete=is_delete(), update=is_upsert, insert=is_upsert
    )


def merge_with_tombstones(
    replica: DataFrame, changes: DataFrame, key: Key
) -> DataFrame:
    """Merge like :func:`merge_changes`, but soft-delete rows by setting ``is_deleted``.

    A tombstone keeps its last values and takes the delete's version, so deletes advance the
    replica's high-water mark, and only a newer insert or update restores the key.
    """
    should_apply = F.col(CHANGE_TYPE_COL).isNotNull() & is_newer()
    updates = {
        **_conditional_updates(
            F.col(_IN_REPLICA).isNull() | (should_apply & ~is_delete()),
            key.payload(replica),
        ),
        ROW_VERSION_COL: F.when(should_apply, F.col(COMMIT_VERSION_COL)).otherwise(
            F.col(ROW_VERSION_COL)
        ),
        IS_DELETED_COL: F.when(should_apply, is_delete()).otherwise(
            F.col(IS_DELETED_COL)
        ),
    }
    return (
        _join_changes(replica, changes, key)
        .withColumns(updates)
        .select(*replica.columns)
    )


def merge_literally(replica: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Merge a batch that may have duplicate keys, using three-clause SQL ``MERGE`` semantics.

    Null keys never match, rows with a null version are never changed, and a matched insert is a
    no-op. Where SQL would fail because multiple changes match one row, none of them is applied;
    :func:`find_ambiguous_changes` returns those changes.
    """
    non_key_columns = [name for name in batch.columns if name not in key.columns]
    unambiguous_changes = (
        batch.dropna(subset=list(key.columns))
        .groupBy(*key.columns)
        .agg(
            F.first(F.struct(*non_key_columns)).alias("_only"),
            F.count("*").alias("_changes"),
        )
        .filter(F.col("_changes") == 1)
        .select(*key.columns, "_only.*")
    )
    is_newer_version = F.col(ROW_VERSION_COL) < F.col(COMMIT_VERSION_COL)
    is_update = F.col(CHANGE_TYPE_COL) == UPDATE
    merged = merge(
        replica,
        unambiguous_changes,
        key,
        update=is_update & is_newer_version,
        delete=is_delete() & is_newer_version,
    )
    unmatched_changes = salted_join(
        batch, _keys(replica, key).dropna(), key.columns, "left_anti"
    )
    return merged.union(_align_to_replica_schema(replica, unmatched_changes))


def find_ambiguous_changes(replica: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Return the batch rows that match the same replica row as another batch row."""
    duplicate_keys = (
        batch.dropna(subset=list(key.columns))
        .groupBy(*key.columns)
        .agg(F.count("*").alias("_changes"))
        .filter(F.col("_changes") > 1)
    )
    ambiguous_keys = join_on_key(
        duplicate_keys, _keys(replica, key), key.columns, "inner"
    )
    return salted_join(batch, _keys(ambiguous_keys, key), key.columns, "left_semi")


def compute_merge_outcomes(
    replica: DataFrame, changes: DataFrame, key: Key
) -> DataFrame:
    """Label each replica row and unmatched change with its :func:`merge_changes` ``outcome``."""
    outcome = (
        F.when(
            F.col(_IN_REPLICA).isNull(),
            F.when(is_delete(), UNMATCHED_DELETE).otherwise(INSERTED),
        )
        .when(F.col(CHANGE_TYPE_COL).isNull(), UNTOUCHED)
        .when(~is_newer(), STALE)
        .when(is_delete(), DELETED)
        .otherwise(UPDATED)
    )
    return (
        _join_changes(replica, changes, key)
        .withColumn(OUTCOME, outcome)
        .drop(_IN_REPLICA)
    )


def outcome_counts() -> list[Column]:
    """Return a count aggregate for each outcome of :func:`compute_merge_outcomes`, named after it."""
    return [
        F.count_if(F.col(OUTCOME) == outcome).alias(outcome) for outcome in OUTCOMES
    ]


def apply_outcomes(outcomes: DataFrame) -> DataFrame:
    """Build the merged replica from the output of :func:`compute_merge_outcomes`."""
    outcome = F.col(OUTCOME)
    payload_columns = outcomes.schema[_NEW].dataType.names
    return (
        outcomes.filter(~outcome.isin(DELETED, UNMATCHED_DELETE))
        .withColumns(
            _conditional_updates(outcome.isin(INSERTED, UPDATED), payload_columns)
        )
        .drop(OUTCOME, _NEW, CHANGE_TYPE_COL, COMMIT_VERSION_COL)
    )


def dry_run(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Return the ``row_count`` per ``outcome`` that :func:`merge_changes` would produce."""
    counts = compute_merge_outcomes(replica, changes, key).agg(*outcome_counts())
    return counts.unpivot([], list(OUTCOMES), OUTCOME, "row_count")


def resulting_changes(replica: DataFrame, changes: DataFrame, key: Key) -> DataFrame:
    """Return the feed rows produced by :func:`merge_changes`: replica columns and ``_change_type``."""
    outcome = F.col(OUTCOME)
    updates = _conditional_updates(F.lit(True), key.payload(replica))
    new_row = F.struct(
        *(updates.get(name, F.col(name)).alias(name) for name in replica.columns)
    )
    images = change_images(
        before=F.when(outcome != INSERTED, F.struct(*replica.columns)),
        after=F.when(outcome != DELETED, new_row),
        is_update=F.lit(True),
    )
    return (
        compute_merge_outcomes(replica, changes, key)
        .filter(outcome.isin(INSERTED, UPDATED, DELETED))
        .select(F.inline(images))
        .select("image.*", FEED_TYPE_COL)
    )


def _join_changes(
    replica: DataFrame, changes: DataFrame, key: Key, how: str = "full"
) -> DataFrame:
    """Join replica rows, flagged ``_held``, to their changes, with the new payload in ``_new``."""
    new_payload = F.struct(*key.payload(replica)).alias(_NEW)
    packed_changes = changes.select(
        *key.columns, new_payload, CHANGE_TYPE_COL, COMMIT_VERSION_COL
    )
    return salted_join(
        replica.withColumn(_IN_REPLICA, F.lit(True)), packed_changes, key.columns, how
    )


def _conditional_updates(
    condition: Column, payload_columns: list[str]
) -> dict[str, Column]:
    new_values = {
        **{name: F.col(_NEW)[name] for name in payload_columns},
        ROW_VERSION_COL: F.col(COMMIT_VERSION_COL),
    }
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }


def _keys(df: DataFrame, key: Key) -> DataFrame:
    return df.select(*key.columns).distinct()


def _align_to_replica_schema(replica: DataFrame, changes: DataFrame) -> DataFrame:
    upserts = changes.filter(~is_delete()).withColumn(
        ROW_VERSION_COL, F.col(COMMIT_VERSION_COL)
    )
    return upserts.select(*replica.columns)
