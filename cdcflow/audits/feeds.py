"""Change feed audits: internal consistency and validation against commit history and snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.functions.changes import row_sign
from cdcflow.functions.compare import is_distinct_from
from cdcflow.operators.feed import changes_between, get_distinct_versions
from cdcflow.operators.grouping import group_by_key
from cdcflow.schema import (
    DELETE,
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    SNAPSHOT_VERSION_COL,
    COMMIT_VERSION_COL,
    Key,
    data_columns,
)

# Commit operations that change no rows and are not expected to appear in the feed.
NO_DATA_OPERATIONS = ("create", "optimize")

SNAPSHOTS_PER_PASS = 32


def find_integrity_violations(feed: DataFrame, key: Key) -> DataFrame:
    """Return the ``row_count`` of each integrity ``problem`` per key and commit.

    * ``bad_type``: rows that have none of the four valid change types.
    * ``unpaired``: preimages without a postimage, or vice versa.
    * ``repeated``: duplicate rows, excluding the first occurrence.
    * ``unknown_before``: deletes and preimages of a row that no earlier commit wrote.

    Rows are pre-aggregated across duplicates and commit timestamps, so the window processes each
    row at most once per commit and change type.
    """
    occurrences = F.col("_copies")
    sign = row_sign()
    change_type = F.col(FEED_TYPE_COL)
    row_window = Window.partitionBy(*data_columns(feed))
    first_write_version = F.min(F.when(sign == 1, F.col(FEED_VERSION_COL))).over(
        row_window
    )
    has_prior_write = F.coalesce(
        F.col("_first_written") < F.col(FEED_VERSION_COL), F.lit(False)
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    violation_counts = {
        "bad_type": count_rows_if(sign.isNull()),
        "unpaired": F.abs(
            count_rows_if(change_type == PREIMAGE)
            - count_rows_if(change_type == POSTIMAGE)
        ),
        "repeated": F.sum(occurrences - F.col("_distinct_rows")),
        "unknown_before": count_rows_if((sign == -1) & ~has_prior_write),
    }
    return (
        feed.groupBy(*feed.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*data_columns(feed), FEED_TYPE_COL, FEED_VERSION_COL)
        .agg(F.sum(occurrences).alias("_copies"), F.count("*").alias("_distinct_rows"))
        .withColumn("_first_written", first_write_version)
        .groupBy(*key.columns, F.col(FEED_VERSION_COL).alias(COMMIT_VERSION_COL))
        .agg(*(count.alias(problem) for problem, count in violation_counts.items()))
        .unpivot(
            [*key.columns, COMMIT_VERSION_COL],
            list(violation_counts),
            "problem",
            "row_count",
        )
        .filter(F.col("row_count") > 0)
    )


def compute_commit_metrics(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Return change counts and the running table row count per commit, flagging feed gaps."""
    metric_types = {"inserts": INSERT, "updates": POSTIMAGE, "deletes": DELETE}
    change_counts = feed.groupBy(F.col(FEED_VERSION_COL).alias(COMMIT_VERSION_COL)).agg(
        *(
            F.count_if(F.col(FEED_TYPE_COL) == change_type).alias(name)
            for name, change_type in metric_types.items()
        ),
        F.count("*").alias("feed_rows"),
    )
    row_delta = F.col("inserts") - F.col("deletes")
    is_gap = (F.col("feed_rows") == 0) & ~F.col("commit_kind").isin(*NO_DATA_OPERATIONS)
    return (
        commits.select(COMMIT_VERSION_COL, "commit_kind")
        .join(change_counts, COMMIT_VERSION_COL, "full")
        .fillna(0, [*metric_types, "feed_rows"])
        .withColumns(
            {
                "table_rows": F.sum(row_delta).over(Window.orderBy(COMMIT_VERSION_COL)),
                "is_gap": is_gap,
            }
        )
    )


def changed_columns(feed: DataFrame, key: Key) -> DataFrame:
    """List the changed payload columns, possibly none, for each update that has both images."""
    payload_cols = key.payload(feed)

    def get_image(change_type: str) -> Column:
        payload = F.when(F.col(FEED_TYPE_COL) == change_type, F.struct(*payload_cols))
        return F.first(payload, ignorenulls=True)

    before, after = F.col("_before"), F.col("_after")
    changed_names = [
        F.when(
            is_distinct_from(before[name], after[name], feed.schema[name].dataType),
            name,
        )
        for name in payload_cols
    ]
    update_images = feed.filter(F.col(FEED_TYPE_COL).isin(PREIMAGE, POSTIMAGE))
    return (
        group_by_key(update_images, [*key.columns, FEED_VERSION_COL])
        .agg(get_image(PREIMAGE).alias("_before"), get_image(POSTIMAGE).alias("_after"))
        .filter(before.isNotNull() & after.isNotNull())
        .select(
            *key.columns,
            F.col(FEED_VERSION_COL).alias(COMMIT_VERSION_COL),
            F.array_compact(F.array(*changed_names)).alias("changed_columns"),
        )
    )


def find_snapshot_mismatches(
    feed: DataFrame, snapshots: DataFrame, snapshots_per_pass: int = SNAPSHOTS_PER_PASS
) -> DataFrame:
    """Return rows whose count in a snapshot differs from the feed replayed up to that version.

    Each aggregation checks a batch of snapshots using two counters per snapshot, which avoids
    replaying or duplicating the feed for each one.
    """
    versions = get_distinct_versions(snapshots, SNAPSHOT_VERSION_COL)
    if not versions:
        return _find_mismatches_at_versions(feed, snapshots, [0]).limit(0)
    mismatch_dfs = [
        _find_mismatches_at_versions(
            feed, snapshots, versions[start : start + snapshots_per_pass]
        )
        for start in range(0, len(versions), snapshots_per_pass)
    ]
    return reduce(DataFrame.union, mismatch_dfs)


def _find_mismatches_at_versions(
    feed: DataFrame, snapshots: DataFrame, versions: Sequence[int]
) -> DataFrame:
    columns = data_columns(feed)
    version_counts = [
        F.struct(
            F.lit(version).cast("long").alias(SNAPSHOT_VERSION_COL),
            F.count_if(F.col(SNAPSHOT_VERSION_COL) == version).alias("snapshot_copies"),
            F.coalesce(
                F.sum(F.when(F.col(FEED_VERSION_COL) <= version, F.col("_sign"))),
                F.lit(0),
            ).alias("feed_copies"),
        )
        for version in versions
    ]
    snapshots_in_range = snapshots.filter(
        F.col(SNAPSHOT_VERSION_COL).between(versions[0], versions[-1])
    )
    return (
        changes_between(feed, None, versions[-1])
        .select(*columns, FEED_VERSION_COL, row_sign().alias("_sign"))
        .unionByName(snapshots_in_range, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(F.array(*version_counts).alias("_tallies"))
        .select(*columns, F.inline("_tallies"))
        .filter(F.col("snapshot_copies") != F.col("feed_copies"))
        .select(SNAPSHOT_VERSION_COL, *columns, "snapshot_copies", "feed_copies")
    )
