"""Source-to-replica reconciliation by exact comparison, checksum or sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.compare import (
    EMPTY_CHECKSUM,
    to_comparable,
    is_distinct_from,
    rows_checksum,
)
from cdcflow.operators.compaction import dedupe_replica
from cdcflow.operators.grouping import group_by_key
from cdcflow.operators.joins import salted_join
from cdcflow.schema import (
    DELETE,
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    ROW_VERSION_COL,
    COMMIT_VERSION_COL,
    Key,
    data_columns,
)

SAMPLE_SIZE = 20_000


def reconcile(source: DataFrame, replica: DataFrame, key: Key) -> DataFrame:
    """Return the keys that differ between source and replica, with the first matching ``finding``.

    In order of precedence, a key is ``missing`` from the replica, is ``extra`` in it, has a row
    whose values are not in the source (``wrong_<payload>``), or is ``duplicated``.
    """
    source_count = F.col("source_rows")
    replica_count = F.col("replica_rows")
    payload_cols = key.payload(source)
    finding = (
        F.when(replica_count == 0, "missing")
        .when(source_count == 0, "extra")
        .when(
            F.col("_has_wrong_row"),
            f"wrong_{payload_cols[0] if len(payload_cols) == 1 else 'values'}",
        )
        .when(replica_count > 1, "duplicated")
    )
    return (
        _count_rows_per_side(source, replica)
        .groupBy(*key.columns)
        .agg(
            F.sum("_in_source").alias("source_rows"),
            F.sum("_in_copy").alias("replica_rows"),
            F.bool_or(F.col("_in_source") == 0).alias("_has_wrong_row"),
        )
        .select(*key.columns, finding.alias("finding"), source_count, replica_count)
        .filter(F.col("finding").isNotNull())
    )


def find_sync_conflicts(replica: DataFrame, backlog: DataFrame, key: Key) -> DataFrame:
    """Return the keys whose latest replica row conflicts with their next commit in ``backlog``.

    ``conflict`` is ``update_missing`` for an update to a missing row, ``insert_exists`` if the
    commit has only inserts for an existing key, or ``<payload>_differs`` if it has deletes or
    preimages and none match the replica row. Each result includes the ``commit_version``, the
    replica payload (``held_<column>``) and the greatest delete or preimage payload
    (``expected_<column>``).
    """
    payload_cols = key.payload(replica)
    change_type = F.col(FEED_TYPE_COL)
    payload = F.struct(*payload_cols)
    replica_payload = F.col("_held")
    row_version = F.col(ROW_VERSION_COL)
    latest_rows = dedupe_replica(replica, key).select(
        *key.columns, payload.alias("_held"), ROW_VERSION_COL
    )
    payload_type = latest_rows.schema["_held"].dataType
    is_before_image = change_type.isin(DELETE, PREIMAGE)
    changes = salted_join(
        backlog.filter(change_type.isNotNull()), latest_rows, key.columns, "left"
    )
    pending_changes = changes.filter(
        row_version.isNull() | (row_version < F.col(FEED_VERSION_COL))
    )
    commits = group_by_key(pending_changes, [*key.columns, FEED_VERSION_COL]).agg(
        F.first(replica_payload).alias("_held"),
        F.max_by(
            payload, F.when(is_before_image, to_comparable(payload, payload_type))
        ).alias("_expected"),
        F.bool_or(
            is_before_image & ~is_distinct_from(payload, replica_payload, payload_type)
        ).alias("_as_expected"),
        F.bool_or(change_type.isin(PREIMAGE, POSTIMAGE)).alias("_updates"),
        F.bool_and(change_type == INSERT).alias("_only_inserts"),
    )
    has_mismatch = F.col("_expected").isNotNull() & ~F.col("_as_expected")
    conflict = (
        F.when(replica_payload.isNull(), F.when(F.col("_updates"), "update_missing"))
        .when(F.col("_only_inserts"), "insert_exists")
        .when(
            has_mismatch,
            f"{payload_cols[0] if len(payload_cols) == 1 else 'row'}_differs",
        )
    )
    conflict_details = F.struct(
        conflict.alias("conflict"),
        F.col(FEED_VERSION_COL).alias(COMMIT_VERSION_COL),
        *(replica_payload[name].alias(f"held_{name}") for name in payload_cols),
        *(F.col("_expected")[name].alias(f"expected_{name}") for name in payload_cols),
    )
    return (
        group_by_key(commits, key.columns)
        .agg(F.min_by(conflict_details, FEED_VERSION_COL).alias("_next"))
        .select(*key.columns, "_next.*")
        .filter(F.col("conflict").isNotNull())
    )


def compute_range_checksums(df: DataFrame, key_range: Column) -> DataFrame:
    """Compute the row count and checksum per ``key_range``. Run separately on each table."""
    return df.groupBy(key_range.alias("key_range")).agg(
        F.count("*").alias("rows"), rows_checksum(data_columns(df)).alias("checksum")
    )


def compare_checksums(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Join two :func:`compute_range_checksums` results and add an ``in_sync`` flag per range."""
    joined = source.alias("source").join(
        replica.alias("copy"),
        F.col("source.key_range").eqNullSafe(F.col("copy.key_range")),
        "full",
    )
    metric_cols = [
        F.coalesce(F.col(f"{side}.{name}"), F.lit(default)).alias(f"{side}_{name}")
        for name, default in (("rows", 0), ("checksum", EMPTY_CHECKSUM))
        for side in ("source", "copy")
    ]
    key_range = F.coalesce("source.key_range", "copy.key_range").alias("key_range")
    return joined.select(key_range, *metric_cols).withColumn(
        "in_sync", F.col("source_checksum") == F.col("copy_checksum")
    )


def estimate_drift(
    source: DataFrame, replica: DataFrame, key: Key, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return one row with the ``sampled_keys`` count and the fraction that differ, ``drift_share``.

    Sampling the keys with the lowest hashes gives the same sample on both sides and on every run,
    and makes a key's selection probability independent of its row count. The standard error is at
    most ``0.5 / sqrt(sample_size)``. Both tables are pre-filtered by a hash threshold derived from
    the approximate key count, with a wide margin, so only a small fraction of each is shuffled.
    """
    key_hash = F.xxhash64(*key.columns)
    all_keys = source.select(*key.columns).union(replica.select(*key.columns))
    approx_key_count = all_keys.agg(F.approx_count_distinct(key_hash)).collect()[0][0]
    is_sample_candidate = key_hash / 2.0**64 + 0.5 <= 2 * sample_size / max(
        approx_key_count, 1
    )
    return (
        _count_rows_per_side(
            source.filter(is_sample_candidate), replica.filter(is_sample_candidate)
        )
        .groupBy(*key.columns)
        .agg(F.bool_or(F.col("_in_source") != F.col("_in_copy")).alias("_drifted"))
        .orderBy(key_hash, *key.columns)
        .limit(sample_size)
        .agg(
            F.count("*").alias("sampled_keys"),
            F.coalesce(F.avg(F.col("_drifted").cast("double")), F.lit(0.0)).alias(
                "drift_share"
            ),
        )
    )


def _count_rows_per_side(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Count each distinct row in both tables, using a union to avoid join fan-out on duplicates."""
    columns = data_columns(source)
    is_source = F.col("_is_source")
    return (
        source.select(*columns, F.lit(True).alias("_is_source"))
        .union(replica.select(*columns, F.lit(False)))
        .groupBy(*columns)
        .agg(
            F.count_if(is_source).alias("_in_source"),
            F.count_if(~is_source).alias("_in_copy"),
        )
    )
