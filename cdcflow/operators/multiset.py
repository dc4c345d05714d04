"""Keyless feed operators that treat the table as a multiset of added and removed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import row_sign
from cdcflow.schema import DELETE, FEED_TYPE_COL, INSERT, data_columns

MULTIPLICITY = "_copies"
COPIES_PER_CHUNK = 100_000


def compute_net_multiplicity(feed: DataFrame) -> DataFrame:
    """Return each distinct row with its net multiplicity: additions minus removals."""
    return feed.groupBy(*data_columns(feed)).agg(F.sum(row_sign()).alias(MULTIPLICITY))


def replay_without_key(feed: DataFrame) -> DataFrame:
    """Rebuild the source table, including duplicate rows, by replaying the entire feed."""
    return repeat_rows(compute_net_multiplicity(feed))


def compute_rollback_changes(feed: DataFrame) -> DataFrame:
    """Return the inserts and deletes, labeled by ``_change_type``, that revert the given commits."""
    multiplicity = F.col(MULTIPLICITY)
    inverse_columns = {
        FEED_TYPE_COL: F.when(multiplicity > 0, DELETE).otherwise(INSERT),
        MULTIPLICITY: F.abs(multiplicity),
    }
    return repeat_rows(compute_net_multiplicity(feed).withColumns(inverse_columns))


def compute_corrections(feed: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the inserts and deletes that reconcile a replay of ``feed`` with ``snapshot``."""
    columns = data_columns(feed)
    snapshot_as_deletes = snapshot.select(*columns, F.lit(DELETE).alias(FEED_TYPE_COL))
    return compute_rollback_changes(
        feed.select(*columns, FEED_TYPE_COL).union(snapshot_as_deletes)
    )


def repeat_rows(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``_copies`` times, dropping rows whose count is not positive.

    A row with more than ``chunk`` copies is first split into chunks that are repartitioned across
    the cluster. All other rows are exploded within their partition, without another shuffle.
    """
    multiplicity = F.col(MULTIPLICITY)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = (
        df.filter(multiplicity > chunk)
        .withColumn(
            "_offset", F.explode(F.sequence(F.lit(0), multiplicity - 1, F.lit(chunk)))
        )
        .repartition(num_partitions, "_offset", *df.columns)
        .withColumn(
            MULTIPLICITY, F.least(multiplicity - F.col("_offset"), F.lit(chunk))
        )
        .drop("_offset")
    )
    return (
        df.filter(multiplicity.between(1, chunk))
        .union(chunks)
        .withColumn(
            MULTIPLICITY,
            F.explode(F.array_repeat(F.lit(True), multiplicity.cast("int"))),
        )
        .drop(MULTIPLICITY)
    )
