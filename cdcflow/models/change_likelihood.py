"""Predict which keys will change again soon, so that hot keys can be handled separately."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.changes import is_delete
from cdcflow.operators.feed import changes_between, filter_effective_changes
from cdcflow.schema import COMMIT_VERSION_COL, Key
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.scratch import Scratch
from cdcflow.sources.tables import StoredTable

ACTIVITY = ("recent_commits", "earlier_commits", "idle_commits", "is_gone")
REGULARISATION = 0.001


@dataclass(frozen=True)
class ChangeLikelihoodModel:
    """A logistic model of whether a key changes within the next ``horizon`` commits.

    If ``trained`` is false, the weights are fixed and the scores are only useful for ranking.
    """

    horizon: int
    intercept: float
    weights: Mapping[str, float]
    trained: bool = True

    @classmethod
    def fit(
        cls, feed: DataFrame, key: Key, cutoff: int, horizon: int = 30
    ) -> ChangeLikelihoodModel:
        """Fit on activity up to ``cutoff - horizon``, labelled by changes from then to ``cutoff``.

        Nothing after ``cutoff`` is read. Keys with the same activity and label are aggregated into
        one weighted example, so the cost per iteration does not grow with the number of keys. With
        fewer than two classes, this warns and returns an untrained model based on recent commits.
        """
        training_feed = changes_between(feed, None, cutoff)
        activity_df = compute_key_activity(
            training_feed, key, cutoff - horizon, horizon
        )
        features = _build_features(horizon)
        with Scratch(feed.sparkSession, "examples") as scratch:
            examples_df = scratch.save(
                activity_df.groupBy(*ACTIVITY, "changed").count()
            )
            if examples_df.select("changed").distinct().count() < 2:
                warnings.warn(
                    "all keys had one outcome, so the model is untrained", stacklevel=2
                )
                return cls(horizon, -math.log(2), {"recent": 1.0}, trained=False)

            labelled_df = examples_df.withColumns(
                {**features, "label": F.col("changed").cast("double")}
            )
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            estimator = LogisticRegression(
                weightCol="count", regParam=REGULARISATION, tol=1e-4
            )
            model = estimator.fit(assembler.transform(labelled_df))
        # Round off floating-point noise from gradient summation order, so reruns are reproducible.
        intercept, *weights = (
            round(float(coef), 8) for coef in (model.intercept, *model.coefficients)
        )
        return cls(horizon, intercept, dict(zip(features, weights)))

    def score(self, feed: DataFrame, key: Key, cutoff: int) -> DataFrame:
        """Return each key seen by ``cutoff``, its ``score``, and whether it ``changed`` later."""
        features = _build_features(self.horizon)
        terms = (features[name] * weight for name, weight in self.weights.items())
        score = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return compute_key_activity(feed, key, cutoff, self.horizon).select(
            *key.columns, score.alias("score"), "changed"
        )

    def save(self, table: StoredTable) -> None:
        row = (self.horizon, self.intercept, list(self.weights.items()), self.trained)
        schema = "horizon long, intercept double, weights map<string,double>, trained boolean"
        table.overwrite(create_local_df(table.spark, [row], schema))

    @classmethod
    def load(cls, table: StoredTable) -> ChangeLikelihoodModel:
        return cls(*table.read().first())


def compute_key_activity(
    feed: DataFrame, key: Key, cutoff: int, horizon: int
) -> DataFrame:
    """Compute each key's activity metrics up to ``cutoff``, and whether it ``changed`` afterwards.

    Commits are counted rather than rows, so that redelivered rows do not inflate the metrics.
    """
    version = F.col(COMMIT_VERSION_COL)
    within_cutoff = version <= cutoff
    is_recent = version > cutoff - horizon
    last_change_version = F.max(F.when(within_cutoff, version))
    last_upsert_version = F.max(F.when(within_cutoff & F.col("_wrote"), version))
    return (
        filter_effective_changes(feed)
        .groupBy(*key.columns, COMMIT_VERSION_COL)
        .agg(F.bool_or(~is_delete()).alias("_wrote"))
        .groupBy(*key.columns)
        .agg(
            F.count_if(within_cutoff & is_recent).alias("recent_commits"),
            F.count_if(~is_recent & (version > cutoff - 2 * horizon)).alias(
                "earlier_commits"
            ),
            (cutoff - last_change_version).alias("idle_commits"),
            (~last_upsert_version.eqNullSafe(last_change_version)).alias("is_gone"),
            F.bool_or(~within_cutoff).alias("changed"),
        )
        .filter(F.col("idle_commits").isNotNull())
        .withColumn("idle_commits", F.least("idle_commits", F.lit(2 * horizon)))
    )


def _build_features(horizon: int) -> dict[str, Column]:
    return {
        "recent": F.log1p("recent_commits"),
        "earlier": F.log1p("earlier_commits"),
        "overall": F.log1p(F.col("recent_commits") + F.col("earlier_commits")),
        "idle": F.col("idle_commits") / horizon,
        "gone": F.col("is_gone").cast("double"),
    }
