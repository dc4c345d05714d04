"""Expressions that classify, rank and generate change rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdcflow.functions.ranking import top_row_agg
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    DELETE,
    FEED_TYPE_COL,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    ROW_VERSION_COL,
    COMMIT_TIMESTAMP_COL,
    COMMIT_VERSION_COL,
    Key,
)

EXACT_SUM_TYPE = "decimal(38,0)"


def is_delete() -> Column:
    """Return whether a change is a delete, or null if the row has no change."""
    return F.col(CHANGE_TYPE_COL) == DELETE


def is_newer() -> Column:
    """Return whether a change is strictly newer than its replica row or that row has no version."""
    return F.col(ROW_VERSION_COL).isNull() | (
        F.col(ROW_VERSION_COL) < F.col(COMMIT_VERSION_COL)
    )


def row_sign() -> Column:
    """Return 1 for inserts and postimages, -1 for deletes and preimages, and null otherwise."""
    change_type = F.col(FEED_TYPE_COL)
    return F.when(change_type.isin(INSERT, POSTIMAGE), 1).when(
        change_type.isin(DELETE, PREIMAGE), -1
    )


def latest_change_agg(
    key: Key, columns: Sequence[str], among: Column | None = None
) -> Column:
    """Build an aggregate that returns a struct of ``columns`` from each group's latest change.

    Selects the highest version. Ties are broken by preferring non-deletes, then by the key's
    tiebreak columns, the change type and the commit timestamp if it is in ``columns``. ``among``
    filters the candidate rows.
    """
    final_tiebreak_cols = (
        [CHANGE_TYPE_COL, COMMIT_TIMESTAMP_COL]
        if COMMIT_TIMESTAMP_COL in columns
        else [CHANGE_TYPE_COL]
    )
    return top_row_agg(
        columns,
        [COMMIT_VERSION_COL, ~is_delete(), *key.tiebreak, *final_tiebreak_cols],
        among,
    )


def change_images(before: Column, after: Column, is_update: Column) -> Column:
    """Build change feed rows from a row's before and after states, for use with ``inline``.

    ``before`` and ``after`` are structs, or null if the row does not exist. Returns an array of
    (``image``, ``_change_type``), or null if both exist and ``is_update`` is not true.
    """

    def build_image(row: Column, change_type: str) -> Column:
        return F.struct(row.alias("image"), F.lit(change_type).alias(FEED_TYPE_COL))

    return (
        F.when(
            before.isNull(),
            F.when(after.isNotNull(), F.array(build_image(after, INSERT))),
        )
        .when(after.isNull(), F.array(build_image(before, DELETE)))
        .when(
            is_update,
            F.array(build_image(before, PREIMAGE), build_image(after, POSTIMAGE)),
        )
    )


def to_exact_decimal(column: str) -> Column:
    """Cast a 64-bit integer column to decimal to avoid overflow in sums, treating null as 0."""
    return F.coalesce(F.col(column), F.lit(0)).cast(EXACT_SUM_TYPE)


def utc_now() -> Column:
    """Return the current UTC time as ``timestamp_ntz``, regardless of the session time zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.expr(
        "unix_micros(current_timestamp()) * INTERVAL 1 MICROSECOND"
    )
