"""Single-pass approximate statistics. Only fixed-size sketches are shuffled, never keys or rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.operators.feed import filter_effective_changes
from cdcflow.schema import SNAPSHOT_VERSION_COL, COMMIT_VERSION_COL, Key

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTERS_LOG2 = 14
# A KLL sketch of this size has a quantile rank error below 0.05%.
KLL_SIZE = 8192
# Per-task sketches are merged into this many groups before the final merge.
SKETCH_MERGE_GROUPS = 256


def find_hot_keys(df: DataFrame, column: str, min_share: float = 0.002) -> DataFrame:
    """Return ``column`` values, including null, that make up at least ``min_share`` of the rows.

    There are no false negatives, and no value below half of ``min_share`` is reported. The error in
    ``approx_rows`` is less than ``min_share / 4`` of the rows. ``total_rows`` is exact.
    """
    # A frequent-items sketch that tracks k items has a count error below 3 / k of the rows.
    max_items_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_items_tracked}), {top_k})"
    return (
        df.select(
            F.col(column).alias("_item"),
            (F.spark_partition_id() % SKETCH_MERGE_GROUPS).alias("_group"),
        )
        .groupBy("_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(_item, {max_items_tracked})").alias(
                "_sketch"
            ),
            F.count("*").alias("_rows"),
        )
        .groupBy(F.lit(True))
        .agg(F.expr(top_k_expr).alias("_frequent"), F.sum("_rows").alias("total_rows"))
        .select(F.inline("_frequent").alias(column, "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def estimate_sync_backlog(feed: DataFrame, key: Key) -> DataFrame:
    """Return ``change_rows`` and ``approx_keys`` for a sync from each ``start_version``.

    Builds one sketch per commit, then takes a cumulative union in descending version order.
    """
    backlog_window = Window.orderBy(F.desc(COMMIT_VERSION_COL))
    approx_key_count = F.hll_sketch_estimate(
        F.hll_union_agg("_keys").over(backlog_window)
    )
    return (
        filter_effective_changes(feed)
        .groupBy(COMMIT_VERSION_COL)
        .agg(F.count("*").alias("_rows"), _key_sketch(key).alias("_keys"))
        .select(
            F.col(COMMIT_VERSION_COL).alias("start_version"),
            F.sum("_rows").over(backlog_window).alias("change_rows"),
            approx_key_count.alias("approx_keys"),
        )
    )


def profile_snapshots(
    snapshots: DataFrame,
    key: Key,
    measure: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return ``row_count``, ``null_values``, ``approx_keys`` and percentiles for each snapshot.

    ``measure`` must be an integer column. Each ``<measure>_p<percentile>`` is an actual value from
    the data, even above 2^53, where ``percentile_approx`` would round it to a double.
    """
    has_values = F.col("null_values") < F.col("row_count")
    percentile_cols = [
        F.when(
            has_values,
            F.kll_sketch_get_quantile_bigint("_values", F.lit(percentile / 100)),
        ).alias(f"{measure}_p{percentile}")
        for percentile in percentiles
    ]
    return (
        snapshots.groupBy(SNAPSHOT_VERSION_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(measure).isNull()).alias("null_values"),
            F.hll_sketch_estimate(_key_sketch(key)).alias("approx_keys"),
            F.kll_sketch_agg_bigint(measure, KLL_SIZE).alias("_values"),
        )
        .select(
            SNAPSHOT_VERSION_COL,
            "row_count",
            "null_values",
            "approx_keys",
            *percentile_cols,
        )
    )


def _key_sketch(key: Key) -> Column:
    # Hash first so that null and empty keys are counted; the sketch would otherwise skip them.
    null_flags = [F.col(name).isNull() for name in key.columns]
    return F.hll_sketch_agg(F.xxhash64(*null_flags, *key.columns), HLL_REGISTERS_LOG2)
