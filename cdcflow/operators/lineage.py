"""Detect updates that changed a key, and trace each rename chain to its final key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.operators.feed import rename_change_columns
from cdcflow.operators.joins import as_of_join, salted_join
from cdcflow.schema import CHANGE_TYPE_COL, POSTIMAGE, PREIMAGE, COMMIT_VERSION_COL
from cdcflow.sources.scratch import Scratch, materialize


def find_renames(feed: DataFrame, key_col: str, match_col: str) -> DataFrame:
    """Return each rename's ``commit_version``, ``match_col`` value, ``old_key`` and ``new_key``.

    A feed does not link an update's preimage to its postimage. A rename is inferred where, in one
    commit and for one non-null value of ``match_col``, exactly one key has only preimages and
    exactly one has only postimages. Duplicate rows count once.
    """
    is_preimage = F.col(CHANGE_TYPE_COL) == PREIMAGE
    images_df = rename_change_columns(feed).filter(
        F.col(CHANGE_TYPE_COL).isin(PREIMAGE, POSTIMAGE)
    )
    unpaired_keys_df = (
        images_df.groupBy(key_col, COMMIT_VERSION_COL)
        .agg((F.min(is_preimage) == F.max(is_preimage)).alias("_one_sided"))
        .filter("_one_sided")
    )
    return (
        salted_join(
            images_df.dropna(subset=[match_col]),
            unpaired_keys_df,
            [key_col, COMMIT_VERSION_COL],
            "left_semi",
        )
        .distinct()
        .groupBy(COMMIT_VERSION_COL, match_col)
        .agg(
            F.max(F.when(is_preimage, F.col(key_col))).alias("old_key"),
            F.max(F.when(~is_preimage, F.col(key_col))).alias("new_key"),
            ((F.count_if(is_preimage) == 1) & (F.count_if(~is_preimage) == 1)).alias(
                "_unambiguous"
            ),
        )
        .filter("_unambiguous")
        .drop("_unambiguous")
    )


def trace_rename_lineage(feed: DataFrame, key_col: str, match_col: str) -> DataFrame:
    """Return the :func:`find_renames` rows, each with its ``final_key`` and number of ``hops``.

    A rename's successor is the next rename of its new key, with ties broken by lowest ``match_col``
    value. Chains are resolved by pointer jumping (Wyllie, 1979): each pass doubles the distance
    covered, so a chain of n renames takes log2(n) passes. Only unresolved chains are extended.
    """
    has_next = F.col("_next").isNotNull()
    with Scratch(feed.sparkSession, "renames") as scratch:
        renames_df = scratch.save(find_renames(feed, key_col, match_col))
        chains_df = scratch.save(_init_rename_chains(renames_df, match_col))
        resolved_df = chains_df.filter(~has_next)
        while not (unresolved_df := chains_df.filter(has_next)).isEmpty():
            chains_df = scratch.save(
                _extend_chains(
                    unresolved_df, resolved_df.union(unresolved_df), match_col
                )
            )
            resolved_df = resolved_df.union(chains_df.filter(~has_next))
        return materialize(resolved_df.drop("_next"), "lineage")


def _init_rename_chains(renames_df: DataFrame, match_col: str) -> DataFrame:
    """Initialise each rename as a one-hop chain, with a pointer to its successor in ``_next``."""
    # Negate versions so that the backward as-of join finds the earliest later rename.
    successors_df = (
        renames_df.groupBy(F.col("old_key").alias("new_key"), COMMIT_VERSION_COL)
        .agg(F.min(match_col).alias(match_col))
        .withColumns(
            {
                "_at": -F.col(COMMIT_VERSION_COL),
                "_next": F.struct(COMMIT_VERSION_COL, match_col),
            }
        )
        .drop(COMMIT_VERSION_COL, match_col)
    )
    linked_df = as_of_join(
        renames_df.withColumn("_at", -F.col(COMMIT_VERSION_COL) - 1),
        successors_df,
        ["new_key"],
        "_at",
    )
    return linked_df.drop("_at").withColumns(
        {"final_key": F.col("new_key"), "hops": F.lit(1).cast("long")}
    )


def _extend_chains(
    unresolved_df: DataFrame, chains_df: DataFrame, match_col: str
) -> DataFrame:
    """Extend each unresolved chain by the whole chain that starts at its ``_next``."""
    successors_df = chains_df.select(
        F.struct(COMMIT_VERSION_COL, match_col).alias("_next"),
        F.struct("final_key", "hops", "_next").alias("_onward"),
    )
    column_updates = {
        "final_key": F.col("_onward.final_key"),
        "hops": F.col("hops") + F.col("_onward.hops"),
        "_next": F.col("_onward._next"),
    }
    return (
        salted_join(unresolved_df, successors_df, ["_next"], "inner")
        .withColumns(column_updates)
        .select(*unresolved_df.columns)
    )
