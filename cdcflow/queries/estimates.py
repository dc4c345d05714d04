"""Sketches, samples and models that guide how the traffic table is synced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow.audits import sketches
from cdcflow.audits.replicas import estimate_drift
from cdcflow.models.change_likelihood import ChangeLikelihoodModel
from cdcflow.models.update_outliers import detect_update_outliers
from cdcflow.operators.snapshots import get_latest_snapshot
from cdcflow.queries.workspace import Workspace
from cdcflow.schema import ORIGIN_KEY
from cdcflow.sources.datasets import read_table

TRAINING_CUTOFF = 90


def approx_hot_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origins that account for at least 0.2% of the feed, with approximate row counts."""
    return sketches.find_hot_keys(
        read_table(spark, data_dir, "change_feed"), "origin", min_share=0.002
    )


def approx_sync_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change count and approximate origin count for a sync from each start version."""
    backlog = sketches.estimate_sync_backlog(
        read_table(spark, data_dir, "change_feed"), ORIGIN_KEY
    )
    return backlog.withColumnRenamed("approx_keys", "approx_origins")


def approx_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each snapshot: size, null amounts, approximate origin count, amount percentiles."""
    snapshots = read_table(spark, data_dir, "source_snapshots")
    return sketches.profile_snapshots(
        snapshots, ORIGIN_KEY, "amount"
    ).withColumnsRenamed(
        {"null_values": "null_amounts", "approx_keys": "approx_origins"}
    )


def sampled_drift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of stale origins in the full-refresh replica from a sample."""
    source = get_latest_snapshot(read_table(spark, data_dir, "source_snapshots"))
    drift = estimate_drift(
        source, read_table(spark, data_dir, "refresh_replica"), ORIGIN_KEY
    )
    return drift.withColumnRenamed("sampled_keys", "sampled_origins")


def change_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each origin's probability of changing after version 90, with the actual outcome."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.read("change_feed")
    model = ChangeLikelihoodModel.fit(feed, ORIGIN_KEY, TRAINING_CUTOFF)
    model.save(workspace.new_table("model"))
    return model.score(feed, ORIGIN_KEY, TRAINING_CUTOFF)


UPDATE_OUTLIERS_SQL = """
WITH updates AS (
    SELECT origin, _commit_version AS commit_version,
           max(amount) FILTER (_change_type = 'update_preimage') AS old_amount,
           max(amount) FILTER (_change_type = 'update_postimage') AS new_amount
    FROM (SELECT DISTINCT * FROM change_feed) GROUP BY ALL
    HAVING count(*) FILTER (_change_type = 'update_preimage') = 1 AND old_amount > 0
       AND count(*) FILTER (_change_type = 'update_postimage') = 1 AND new_amount > 0),
logs AS (SELECT *, ln(old_amount) AS x, ln(new_amount) AS y FROM updates),
fitted AS (
    SELECT *, avg(y) OVER () + (x - avg(x) OVER ())
              * if(min(x) OVER () = max(x) OVER (), 0, regr_slope(y, x) OVER ()) AS fit
    FROM logs)
SELECT origin, commit_version, old_amount, new_amount, exp(fit) AS expected_amount,
       abs(y - fit) > greatest(1e-6, 4 * sqrt(avg((y - fit) ^ 2) OVER ())) AS is_outlier
FROM fitted"""


def update_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unambiguous update with its expected amount and an outlier flag."""
    workspace = Workspace(spark, data_dir)
    model = workspace.new_table("model")
    outliers = workspace.new_table("flagged")
    scored = detect_update_outliers(
        workspace.read("change_feed"), ORIGIN_KEY, "amount", model, outliers
    )
    prefixes = ("old", "new", "expected")
    return scored.withColumnsRenamed(
        {f"{prefix}_value": f"{prefix}_amount" for prefix in prefixes}
    )
