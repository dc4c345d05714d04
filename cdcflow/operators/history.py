"""Point-in-time and history queries over a keyed table's change feed.

Changes are aggregated to one row per key and commit before any window is applied. A hot key's
window partition is therefore bounded by the number of commits, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cdcflow.functions.changes import (
    EXACT_SUM_TYPE,
    to_exact_decimal,
    is_delete,
    latest_change_agg,
)
from cdcflow.functions.compare import is_distinct_from
from cdcflow.operators.compaction import (
    get_latest_raw_changes,
    get_latest_change_per_key,
    get_live_rows,
)
from cdcflow.operators.feed import changes_between, filter_effective_changes
from cdcflow.operators.grouping import group_by_key
from cdcflow.operators.joins import as_of_join
from cdcflow.schema import (
    CHANGE_TYPE_COL,
    DELETE,
    FEED_VERSION_COL,
    INSERT,
    COMMIT_TIMESTAMP_COL,
    UPDATE,
    COMMIT_VERSION_COL,
    Key,
    data_columns,
)

IS_CURRENT = "is_current"


def table_as_of(
    feed: DataFrame, commits_df: DataFrame, key: Key, timestamp: datetime
) -> DataFrame:
    """Return the table snapshot as of a UTC timestamp, or no rows if it precedes all commits."""
    prior_commits_df = commits_df.filter(
        F.col(COMMIT_TIMESTAMP_COL)
        <= F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    )
    version = prior_commits_df.select(F.max(COMMIT_VERSION_COL)).scalar()
    return get_live_rows(feed.filter(F.col(FEED_VERSION_COL) <= version), key)


def compute_net_changes(
    feed: DataFrame, key: Key, old_version: int, new_version: int
) -> DataFrame:
    """Return one row per key whose state differs between two versions.

    Columns are the key, ``change_type``, and ``old_<column>`` and ``new_<column>`` for the
    payload. Both states are computed in a single aggregation, which avoids a join.
    """
    payload_cols = key.payload(feed)
    changes_df = filter_effective_changes(
        changes_between(feed, None, max(old_version, new_version))
    )
    changes_df = changes_df.withColumn(
        "_state", F.when(~is_delete(), F.struct(*payload_cols))
    )

    def get_state_at(version: int) -> Column:
        return latest_change_agg(
            key, ["_state"], among=F.col(COMMIT_VERSION_COL) <= version
        )["_state"]

    old, new = F.col("_old"), F.col("_new")
    change_type = (
        F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    return (
        group_by_key(changes_df, key.columns)
        .agg(
            get_state_at(old_version).alias("_old"),
            get_state_at(new_version).alias("_new"),
        )
        .filter(is_distinct_from(old, new, changes_df.schema["_state"].dataType))
        .select(
            *key.columns,
            change_type.alias(CHANGE_TYPE_COL),
            *(old[name].alias(f"old_{name}") for name in payload_cols),
            *(new[name].alias(f"new_{name}") for name in payload_cols),
        )
    )


def validity_periods(
    feed: DataFrame, key: Key, open_periods_df: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each key's values, with their version and time ranges.

    ``to_version`` and ``valid_to`` are exclusive, and null while a row ``is_current``. To extend
    a history, pass its current rows as ``open_periods_df`` and only the later commits as ``feed``;
    the result replaces those rows.
    """
    payload_cols = key.payload(feed)
    states_df = (
        group_by_key(filter_effective_changes(feed), [*key.columns, COMMIT_VERSION_COL])
        .agg(
            latest_change_agg(key, [*payload_cols, CHANGE_TYPE_COL]).alias("_step"),
            F.max(COMMIT_TIMESTAMP_COL).alias(COMMIT_TIMESTAMP_COL),
        )
        .select(*key.columns, "_step.*", COMMIT_VERSION_COL, COMMIT_TIMESTAMP_COL)
    )
    if open_periods_df is not None:
        initial_states_df = open_periods_df.withColumnsRenamed(
            {"from_version": COMMIT_VERSION_COL, "valid_from": COMMIT_TIMESTAMP_COL}
        )
        states_df = states_df.union(
            initial_states_df.withColumn(CHANGE_TYPE_COL, F.lit(INSERT)).select(
                *states_df.columns
            )
        )
    periods_df = states_df.select(
        *data_columns(feed),
        CHANGE_TYPE_COL,
        F.col(COMMIT_VERSION_COL).alias("from_version"),
        F.lead(COMMIT_VERSION_COL).over(_version_window(key)).alias("to_version"),
        F.col(COMMIT_TIMESTAMP_COL).alias("valid_from"),
        F.lead(COMMIT_TIMESTAMP_COL).over(_version_window(key)).alias("valid_to"),
    )
    return (
        periods_df.filter(~is_delete())
        .drop(CHANGE_TYPE_COL)
        .withColumn(IS_CURRENT, F.col("to_version").isNull())
    )


def filter_visible_changes(feed: DataFrame, key: Key, row_filter: Column) -> DataFrame:
    """Return the change set for a recipient who may only see rows matching ``row_filter``.

    A row that starts matching becomes an insert, and one that stops matching becomes a delete with
    its last visible values, so no hidden value is ever disclosed.
    """
    current = F.col("_now")
    previous = F.col("_before")
    change_type = (
        F.when(previous.isNull(), INSERT)
        .when(current.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    return (
        get_latest_raw_changes(feed, key.per(COMMIT_VERSION_COL))
        .withColumn(
            "_now", F.when(~is_delete() & row_filter, F.struct(*key.payload(feed)))
        )
        .withColumn("_before", F.lag(current).over(_version_window(key)))
        .withColumn("_shown", F.coalesce(current, previous))
        .filter(F.col("_shown").isNotNull())
        .select(
            *key.columns,
            "_shown.*",
            change_type.alias(CHANGE_TYPE_COL),
            COMMIT_VERSION_COL,
        )
    )


def lookup_values_at_commit_time(
    changes_df: DataFrame,
    lookup_feed: DataFrame,
    key: Key,
    columns: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Enrich each change with a lookup table's ``columns`` as of the change's ``commit_timestamp``.

    ``key`` is the key of ``lookup_feed``, and must also be present in ``changes_df``. The values
    and their ``version`` are named with ``prefix``, and are null if the key did not exist then.
    """
    source_by_alias = {
        **{f"{prefix}{name}": name for name in columns},
        f"{prefix}version": COMMIT_VERSION_COL,
    }
    timeline_df = get_latest_change_per_key(
        filter_effective_changes(lookup_feed), key.per(COMMIT_TIMESTAMP_COL)
    ).select(
        *key.columns,
        COMMIT_TIMESTAMP_COL,
        *(
            F.when(~is_delete(), F.col(source)).alias(name)
            for name, source in source_by_alias.items()
        ),
    )
    # Timestamps may differ per row, so bucket by hour to split a hot key's window partition.
    hour_bucket = F.timestamp_diff(
        "HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), COMMIT_TIMESTAMP_COL
    )
    return as_of_join(
        changes_df, timeline_df, key.columns, COMMIT_TIMESTAMP_COL, hour_bucket
    )


def compute_daily_totals(
    feed: DataFrame, commits_df: DataFrame, key: Key, measure_col: str
) -> DataFrame:
    """Compute the table's ``live_keys`` and ``total`` of ``measure_col`` at the end of each day.

    Daily snapshots are not rebuilt. Each commit is aggregated to one row of deltas for the two
    metrics, and their running sums are taken at each day's ``closing_version``.
    """
    live_flag = (~is_delete()).cast("long")
    value = F.when(~is_delete(), to_exact_decimal(measure_col)).otherwise(0)

    def compute_delta(metric: Column) -> Column:
        return metric - F.coalesce(F.lag(metric).over(_version_window(key)), F.lit(0))

    commit_deltas_df = (
        get_latest_raw_changes(feed, key.per(COMMIT_VERSION_COL))
        .select(
            COMMIT_VERSION_COL,
            compute_delta(live_flag).alias("live_keys"),
            compute_delta(value).alias("total"),
        )
        .groupBy(F.col(COMMIT_VERSION_COL).alias("closing_version"))
        .agg(F.sum("live_keys").alias("live_keys"), F.sum("total").alias("total"))
    )

    def compute_running_sum(metric_col: str) -> Column:
        return F.coalesce(
            F.sum(metric_col).over(Window.orderBy("closing_version")), F.lit(0)
        )

    return (
        commit_deltas_df.unionByName(
            get_end_of_day_versions(commits_df), allowMissingColumns=True
        )
        .select(
            "closing_date",
            "closing_version",
            compute_running_sum("live_keys").alias("live_keys"),
            compute_running_sum("total").cast(EXACT_SUM_TYPE).alias("total"),
        )
        .filter(F.col("closing_date").isNotNull())
    )


def get_end_of_day_versions(commits_df: DataFrame) -> DataFrame:
    """Return the highest version as of the end of each day, from the first commit to the last."""
    day_window = Window.orderBy("day")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(day_window), 1), F.col("day")
    )
    return (
        commits_df.groupBy(F.col(COMMIT_TIMESTAMP_COL).cast("date").alias("day"))
        .agg(F.max(COMMIT_VERSION_COL).alias(COMMIT_VERSION_COL))
        .select(
            F.sequence("day", fill_end_date).alias("days"),
            F.max(COMMIT_VERSION_COL).over(day_window).alias("closing_version"),
        )
        .select(F.explode("days").alias("closing_date"), "closing_version")
    )


def _version_window(key: Key) -> WindowSpec:
    return Window.partitionBy(*key.columns).orderBy(COMMIT_VERSION_COL)
