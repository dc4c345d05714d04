"""Queries with no SQL equivalent, checked against brute-force Python implementations."""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cdcflow.audits.replicas import estimate_drift, compute_range_checksums
from cdcflow.audits.sketches import find_hot_keys
from cdcflow.models.change_likelihood import ChangeLikelihoodModel
from cdcflow.models.update_outliers import UpdateRegression, detect_update_outliers
from cdcflow.queries import audits, estimates
from cdcflow.schema import ORIGIN_KEY, Key
from cdcflow.sources.datasets import read_table
from cdcflow.sources.tables import StoredTable
from tests.helpers import (
    POST,
    PRE,
    to_multiset,
    make_feed_df,
    read_records,
    make_table_df,
)


@pytest.fixture(params=["small_data", "large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_effective_changes(data_dir):
    return [
        (row["origin"], row["_commit_version"])
        for row in read_records(data_dir, "change_feed")
        if row["_change_type"] not in (None, PRE)
    ]


def group_source_and_copy_rows(data_dir, key_fn):
    """Group the source rows and the copy rows into one multiset each per ``key_fn(origin)``."""
    snapshots = read_records(data_dir, "source_snapshots")
    latest_version = max((row["snapshot_version"] for row in snapshots), default=None)
    source = [row for row in snapshots if row["snapshot_version"] == latest_version]
    grouped_tables = defaultdict(Counter), defaultdict(Counter)
    for groups, rows in zip(
        grouped_tables, (source, read_records(data_dir, "refresh_replica"))
    ):
        for row in rows:
            groups[key_fn(row["origin"])][row["origin"], row["amount"]] += 1
    return grouped_tables


def area_under_curve(scores_and_labels):
    negative_scores = sorted(score for score, label in scores_and_labels if not label)
    concordant_counts = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for score, label in scores_and_labels
        if label
    ]
    return sum(concordant_counts) / (len(concordant_counts) * len(negative_scores))


def test_hot_origins(spark, data_dir):
    counts = Counter(row["origin"] for row in read_records(data_dir, "change_feed"))
    total = counts.total()
    actual = estimates.approx_hot_origins(spark, data_dir).collect()
    assert {row.origin for row in actual} >= {
        key for key, n in counts.items() if n >= 0.002 * total
    }
    for row in actual:
        assert row.total_rows == total and counts[row.origin] >= 0.001 * total
        assert abs(row.approx_rows - counts[row.origin]) <= 0.001 * total


def test_finds_hot_keys_at_threshold_in_high_cardinality_data(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 500 == 0, None)
        .when(row_id % 500 == 1, "evenly spread")
        .when(row_id % 1250 == 2, "too rare")
        .when(row_id < 2020, "only at the start")
        .otherwise(row_id.cast("string"))
    )
    hot_keys = find_hot_keys(
        spark.range(0, 10**6, 1, 16).select(key.alias("key")), "key"
    ).collect()
    assert {row.key for row in hot_keys} == {None, "evenly spread", "only at the start"}
    assert all(abs(row.approx_rows - 2000) < 500 for row in hot_keys)


def test_sync_backlog(spark, data_dir):
    origins_by_version = defaultdict(list)
    for origin, version in read_effective_changes(data_dir):
        origins_by_version[version].append(origin)
    actual = sorted(
        estimates.approx_sync_backlog(spark, data_dir).collect(), reverse=True
    )
    assert [row.start_version for row in actual] == sorted(
        origins_by_version, reverse=True
    )
    origins, row_count = set(), 0
    for row in actual:
        origins.update(origins_by_version[row.start_version])
        row_count += len(origins_by_version[row.start_version])
        assert row.change_rows == row_count
        assert row.approx_origins == pytest.approx(len(origins), rel=0.05, abs=2)


def test_snapshot_profile(spark, data_dir):
    snapshots = defaultdict(list)
    for row in read_records(data_dir, "source_snapshots"):
        snapshots[row["snapshot_version"]].append(row)
    profiles = estimates.approx_snapshot_profile(spark, data_dir).collect()
    assert sorted(row.snapshot_version for row in profiles) == sorted(snapshots)
    for profile in profiles:
        rows = snapshots[profile.snapshot_version]
        amounts = sorted(row["amount"] for row in rows if row["amount"] is not None)
        assert (profile.row_count, profile.null_amounts) == (
            len(rows),
            len(rows) - len(amounts),
        )
        origin_count = len({row["origin"] for row in rows})
        assert profile.approx_origins == pytest.approx(origin_count, rel=0.05, abs=2)
        for percentile in (50, 90, 99):
            value = profile[f"amount_p{percentile}"]
            assert value in amounts
            assert (
                bisect_right(amounts, value) / len(amounts) >= percentile / 100 - 0.005
            )
            assert (
                bisect_left(amounts, value) / len(amounts) <= percentile / 100 + 0.005
            )


def test_drift_estimate(spark, data_dir):
    source, copy = group_source_and_copy_rows(data_dir, lambda origin: origin)
    drifted = [source[origin] != copy[origin] for origin in {*source, *copy}]
    (estimate,) = estimates.sampled_drift_estimate(spark, data_dir).collect()
    assert estimate.sampled_origins == min(len(drifted), 20_000)
    assert estimate.drift_share == pytest.approx(
        sum(drifted) / max(len(drifted), 1), abs=0.02
    )


def test_drift_sample_counts_hot_key_once_and_is_deterministic(spark):
    hot_key_df = spark.range(100_000).select(
        F.lit(-1).alias("key"), F.col("id").alias("value")
    )
    source_df = spark.range(200_000).select(
        F.col("id").alias("key"), F.lit(0).alias("value")
    )
    copy_df = source_df.withColumn("value", (F.col("key") % 10 < 3).cast("int")).union(
        hot_key_df
    )
    baseline, repartitioned = (
        estimate_drift(source_df, df, Key(("key",))).first()
        for df in (copy_df, copy_df.repartition(5))
    )
    assert baseline == repartitioned and baseline.sampled_keys == 20_000
    assert baseline.drift_share == pytest.approx(0.3, abs=0.02)


def test_copy_checksums(spark, data_dir):
    source, copy = group_source_and_copy_rows(
        data_dir, lambda origin: origin and origin[:2]
    )
    actual = audits.copy_checksums(spark, data_dir).collect()
    assert Counter(row.key_range for row in actual) == Counter({*source, *copy})
    for row in actual:
        source_rows = source[row.key_range]
        copy_rows = copy[row.key_range]
        assert (row.source_rows, row.copy_rows) == (
            source_rows.total(),
            copy_rows.total(),
        )
        assert (
            row.in_sync
            == (source_rows == copy_rows)
            == (row.source_checksum == row.copy_checksum)
        )
        assert len(row.source_checksum) == len(row.copy_checksum) == 32


def test_checksums_ignore_row_order_but_detect_content_changes(spark):
    def compute_checksum(*rows):
        return (
            compute_range_checksums(make_table_df(spark, rows), F.lit("all"))
            .first()
            .checksum
        )

    a, b = ("a", 1), ("b", 2)
    assert compute_checksum(a, a, b) == compute_checksum(b, a, a)
    distinct_inputs = [
        (a, a, b),
        (a, b, b),
        (a, b),
        (("a", 2), ("b", 1)),
        (("", None),),
        ((None, None),),
    ]
    assert len({compute_checksum(*rows) for rows in distinct_inputs}) == len(
        distinct_inputs
    )


def test_spelling_collisions(spark, data_dir):
    counts = Counter(row["origin"] for row in read_records(data_dir, "change_feed"))
    groups = defaultdict(list)
    for origin in counts.keys() - {None}:
        words = re.findall("[^ ]+", unicodedata.normalize("NFC", origin).lower())
        groups[" ".join(words)].append(origin)
    assert to_multiset(
        audits.origin_spelling_collisions(spark, data_dir)
    ) == to_multiset(
        (origin, normalized, len(group), counts[origin])
        for normalized, group in groups.items()
        for origin in group
        if len(group) > 1
    )


def test_change_likelihood_on_held_out_commits(spark, data_dir):
    versions_by_origin = defaultdict(set)
    for origin, version in read_effective_changes(data_dir):
        versions_by_origin[origin].add(version)
    labels = {
        origin: max(versions) > 90
        for origin, versions in versions_by_origin.items()
        if min(versions) <= 90
    }
    predictions = estimates.change_likelihood_model(spark, data_dir).collect()
    assert to_multiset((row.origin, row.changed) for row in predictions) == to_multiset(
        labels.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    if 100 <= sum(labels.values()) <= len(labels) - 100:
        baseline_scores = [
            (len(versions_by_origin[key] & set(range(61, 91))), label)
            for key, label in labels.items()
        ]
        model_scores = [(row.score, row.changed) for row in predictions]
        assert (
            area_under_curve(model_scores) >= area_under_curve(baseline_scores) - 0.03
        )


def test_model_without_both_classes_warns_and_is_saved_as_untrained(spark, tmp_path):
    feed = make_feed_df(spark, [("a", 1, "insert", 1)])
    model_table = StoredTable(spark, str(tmp_path))
    with pytest.warns(UserWarning, match="untrained"):
        ChangeLikelihoodModel.fit(feed, ORIGIN_KEY, 90).save(model_table)
    assert not ChangeLikelihoodModel.load(model_table).trained


def test_reloaded_model_has_no_leakage_from_future_commits(spark, small_data, tmp_path):
    feed = read_table(spark, small_data, "change_feed")
    model_table = StoredTable(spark, str(tmp_path))
    ChangeLikelihoodModel.fit(feed, ORIGIN_KEY, 90).save(model_table)
    training_feed = feed.filter("_commit_version <= 90")
    scores = [
        {row.origin: row.score for row in model.score(df, ORIGIN_KEY, 90).collect()}
        for model, df in [
            (ChangeLikelihoodModel.load(model_table), feed),
            (ChangeLikelihoodModel.fit(training_feed, ORIGIN_KEY, 90), training_feed),
        ]
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


@pytest.fixture
def screen(spark, tmp_path):
    model_table, outlier_table = (
        StoredTable(spark, str(tmp_path / name)) for name in ("model", "flagged")
    )

    def run_outlier_detection(update_pairs):
        feed = [
            (f"key {i}", amount, change_type, 1)
            for i, pair in enumerate(update_pairs)
            for amount, change_type in zip(pair, (PRE, POST))
        ]
        detect_update_outliers(
            make_feed_df(spark, feed), ORIGIN_KEY, "amount", model_table, outlier_table
        )
        return UpdateRegression.load(model_table), to_multiset(
            outlier_table.read().select("old_value", "new_value")
        )

    return run_outlier_detection


def test_unit_error_is_flagged_as_outlier(screen):
    model, outliers = screen(
        [*((n, n + n % 3) for n in range(100, 300)), (180, 180_000)]
    )
    assert model.slope == pytest.approx(1, abs=0.1) and outliers == to_multiset(
        [(180, 180_000)]
    )


def test_perfect_fit_or_constant_predictor_yields_no_outliers(screen):
    model, outliers = screen([(n, 2 * n) for n in range(1, 50)])
    assert (
        model.slope == pytest.approx(1) and model.residual_scale < 1e-7 and not outliers
    )
    model, outliers = screen([(7, 1), (7, 10), (7, 100)])
    assert model.slope == 0 and not outliers
