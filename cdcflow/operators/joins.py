"""Joins for nullable, skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.functions.compare import to_comparable
from cdcflow.settings import SKEW_CHECK_BYTES, SKEW_ROWS_PER_TASK

MAX_SUMMARY_ROWS = 100_000
MAX_SUMMARY_BYTES = 16 * 1024**2
MAX_SALTED_KEYS = 1000
# Approximate number of rows sampled for each task's worth of a key's rows.
SAMPLED_PER_TASK = 100
MIN_ROW_BYTES = 16


def join_on_key(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of the join keys in the result.

    ``right`` should have one row per key. A hot key on the left then causes no fan-out, and except
    in a full outer join, adaptive query execution (AQE) can split its partition across tasks.
    """
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Like :func:`join_on_key`, but salt any keys that are skewed on the left side.

    AQE measures skew in compressed bytes, so it misses a key whose rows are nearly identical, and
    it cannot split a full outer join at all. A large left side is therefore sampled first. Rows
    with hot keys are salted round-robin in every partition, and matching right rows are replicated
    for each salt. The sample only affects partitioning, never the join result.
    """
    skewed_keys_df = _find_skewed_keys(left, join_keys, is_splittable=how != "full")
    if skewed_keys_df is None:
        return join_on_key(left, right, join_keys, how)
    num_salts = F.coalesce("_pieces", F.lit(1))
    # Sort by row hash before salting, so that a retried task assigns the same salts.
    row_hash = F.xxhash64(
        *(to_comparable(F.col(f.name), f.dataType) for f in left.schema)
    )
    salted_df = (
        join_on_key(left, skewed_keys_df, join_keys, "left")
        .sortWithinPartitions(F.when(num_salts > 1, row_hash).asc_nulls_last())
        .withColumn(
            "_salt",
            (F.monotonically_increasing_id() + F.spark_partition_id()) % num_salts,
        )
        .withColumnRenamed("_pieces", "_dealt")
    )
    replicated_df = join_on_key(right, skewed_keys_df, join_keys, "left")
    replicated_df = replicated_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = join_on_key(salted_df, replicated_df, [*join_keys, "_salt"], how)
    if how == "full":
        # Hot keys are known to exist on the left, so drop unmatched copies of their right rows.
        joined_df = joined_df.filter(
            F.col("_pieces").isNull() | F.col("_dealt").isNotNull()
        )
    return joined_df.drop("_salt", "_pieces", "_dealt")


def as_of_join(
    df: DataFrame,
    timeline_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    period: Column | None = None,
) -> DataFrame:
    """Join each row to its key's latest ``timeline_df`` entry at or before the row's ``time_col``.

    ``timeline_df`` must have one row per key and time. Only the distinct keys and times in ``df``
    pass through the window, and rows never fan out to all earlier entries. If a key may have too
    many distinct times for one task, pass a ``period`` that increases with ``time_col``: each
    period then gets its own window partition, seeded with the latest entry from earlier periods.
    """
    key_time_cols = [*join_keys, time_col]
    value_cols = [name for name in timeline_df.columns if name not in key_time_cols]
    entry = F.col("_entry")
    partition_cols = list(join_keys)
    events_df = timeline_df.select(
        *key_time_cols, F.struct(*value_cols).alias("_entry")
    ).unionByName(df.select(*key_time_cols).distinct(), allowMissingColumns=True)
    if period is not None:
        events_df = _add_period_start_entries(
            events_df.withColumn("_period", period), join_keys, time_col
        )
        partition_cols.append("_period")
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_first(time_col), entry.isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lookup_df = (
        events_df.withColumn(
            "_found", F.last(entry, ignorenulls=True).over(running_window)
        )
        .filter(entry.isNull())
        .select(*key_time_cols, "_found.*")
    )
    return salted_join(df, lookup_df, key_time_cols, "left")


def broadcast_if_small(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """Eagerly compute a summary with narrow rows, and broadcast it if it is small enough.

    The planner assumes an aggregate of a large table is large, and would shuffle the other side
    of the join before learning its actual size. A summary over the limits is returned unchanged.
    """
    head = summary_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_SUMMARY_BYTES:
        return summary_df
    if head.num_rows == 0:
        return summary_df.limit(0)
    return F.broadcast(summary_df.sparkSession.createDataFrame(head, summary_df.schema))


def _add_period_start_entries(
    events_df: DataFrame, join_keys: Sequence[str], time_col: str
) -> DataFrame:
    """Seed each period with the key's latest entry from earlier periods, with null ``time_col``."""
    entry = F.col("_entry")
    prior_periods_window = (
        Window.partitionBy(*join_keys)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_entries_df = (
        events_df.groupBy(*join_keys, "_period")
        .agg(
            F.max_by(entry, F.when(entry.isNotNull(), F.col(time_col))).alias("_entry")
        )
        .withColumn(
            "_entry", F.last(entry, ignorenulls=True).over(prior_periods_window)
        )
        .filter(entry.isNotNull())
    )
    return events_df.unionByName(start_entries_df, allowMissingColumns=True)


def _find_skewed_keys(
    df: DataFrame, join_keys: Sequence[str], is_splittable: bool
) -> DataFrame | None:
    """Return the most skewed keys with their salt counts in ``_pieces``, or None if there are none.

    If AQE cannot split the join, its skew threshold and advisory partition size also apply.
    """
    spark = df.sparkSession
    min_check_bytes = SKEW_CHECK_BYTES.get(spark)
    rows_per_task = SKEW_ROWS_PER_TASK.get(spark)
    if not is_splittable:
        aqe_skew_bytes = _get_aqe_setting_bytes(
            spark, "skewJoin.skewedPartitionThresholdInBytes"
        )
        advisory_rows = (
            _get_aqe_setting_bytes(spark, "advisoryPartitionSizeInBytes")
            // MIN_ROW_BYTES
        )
        min_check_bytes = min(min_check_bytes, aqe_skew_bytes)
        rows_per_task = max(1, min(rows_per_task, advisory_rows))
    if _estimate_size_bytes(df) < min_check_bytes:
        return None
    fraction = min(1.0, SAMPLED_PER_TASK / rows_per_task)
    skewed_keys_df = (
        df.select(*join_keys)
        .sample(fraction, seed=0)
        .groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / fraction / rows_per_task).alias("_pieces"))
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"))
        .limit(MAX_SALTED_KEYS)
    )
    collected_keys = skewed_keys_df.toArrow()
    while collected_keys.nbytes > MAX_SUMMARY_BYTES:
        collected_keys = collected_keys.slice(0, len(collected_keys) // 2)
    return (
        F.broadcast(spark.createDataFrame(collected_keys, skewed_keys_df.schema))
        if len(collected_keys)
        else None
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job.

    The optimizer estimates a join as the product of its sides, so cap it at the total input size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), input_bytes)


def _get_aqe_setting_bytes(spark: SparkSession, setting: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(f"spark.sql.adaptive.{setting}"))
