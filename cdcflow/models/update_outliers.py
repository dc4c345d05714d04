"""Detect updates that change a measure by an unusually large amount, such as unit errors."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.schema import (
    FEED_TIMESTAMP_COL,
    FEED_TYPE_COL,
    FEED_VERSION_COL,
    POSTIMAGE,
    PREIMAGE,
    COMMIT_VERSION_COL,
    Key,
)
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.scratch import materialize
from cdcflow.sources.tables import StoredTable

OUTLIER_SCALES = 4.0
# Residuals below this are rounding noise, even if the model fits all other updates exactly.
MIN_RESIDUAL = 1e-6


@dataclass(frozen=True)
class UpdateRegression:
    """A least-squares regression of ln(new value) on ln(old value), with its RMS residual."""

    intercept: float
    slope: float
    residual_scale: float

    @classmethod
    def fit(cls, updates_df: DataFrame) -> UpdateRegression:
        """Fit to the output of :func:`extract_update_pairs` in one pass, using its moments."""
        x, y = F.log("old_value"), F.log("new_value")
        moments_df = updates_df.agg(
            F.avg(x),
            F.avg(y),
            F.var_pop(x),
            F.var_pop(y),
            F.covar_pop(x, y),
            F.min(x) < F.max(x),
        )
        mean_x, mean_y, variance_x, variance_y, covariance, x_varies = (
            moments_df.collect()[0]
        )
        if mean_x is None:
            return cls(0.0, 0.0, 0.0)
        slope = covariance / variance_x if x_varies else 0.0
        residual_variance = max(variance_y - slope * covariance, 0.0)
        return cls(mean_y - slope * mean_x, slope, math.sqrt(residual_variance))

    def score(self, updates_df: DataFrame) -> DataFrame:
        """Add ``expected_value`` and ``is_outlier`` columns to the updates."""
        predicted_log = self.intercept + self.slope * F.log("old_value")
        threshold = max(OUTLIER_SCALES * self.residual_scale, MIN_RESIDUAL)
        is_outlier = F.abs(F.log("new_value") - predicted_log) > threshold
        return updates_df.withColumns(
            {"expected_value": F.exp(predicted_log), "is_outlier": is_outlier}
        )

    def save(self, table: StoredTable) -> None:
        schema = "intercept double, slope double, residual_scale double"
        table.overwrite(create_local_df(table.spark, [astuple(self)], schema))

    @classmethod
    def load(cls, table: StoredTable) -> UpdateRegression:
        return cls(*table.read().first())


def extract_update_pairs(feed: DataFrame, key: Key, measure_col: str) -> DataFrame:
    """Return ``old_value`` and ``new_value`` per key and commit, where unambiguous and positive.

    Duplicate deliveries of an image count once. They are detected by comparing min and max,
    which avoids the extra shuffle of deduplicating first.
    """
    value = F.coalesce(F.col(measure_col), F.lit(0))

    def unique_value_agg(change_type: str) -> Column:
        matches_type = F.col(FEED_TYPE_COL) == change_type
        values = F.when(matches_type, value)
        timestamps = F.when(matches_type, F.col(FEED_TIMESTAMP_COL))
        is_unique = (F.min(values) == F.max(values)) & (
            F.min(timestamps) == F.max(timestamps)
        )
        return F.when(is_unique, F.max(values))

    return (
        feed.filter(F.col(FEED_TYPE_COL).isin(PREIMAGE, POSTIMAGE))
        .groupBy(*key.columns, F.col(FEED_VERSION_COL).alias(COMMIT_VERSION_COL))
        .agg(
            unique_value_agg(PREIMAGE).alias("old_value"),
            unique_value_agg(POSTIMAGE).alias("new_value"),
        )
        .filter((F.col("old_value") > 0) & (F.col("new_value") > 0))
    )


def detect_update_outliers(
    feed: DataFrame,
    key: Key,
    measure_col: str,
    model_table: StoredTable,
    outliers_table: StoredTable,
) -> DataFrame:
    """Fit and save the model, store outliers for manual review, and return all scored updates."""
    updates_df = materialize(extract_update_pairs(feed, key, measure_col), "updates")
    model = UpdateRegression.fit(updates_df)
    model.save(model_table)
    scored_df = model.score(updates_df)
    outliers_table.overwrite(scored_df.filter("is_outlier"))
    return scored_df
