"""Shared text classifier utilities: bounded sampling, feature hashing and linear scoring."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sizes_to_offsets,
    distinct,
    run_start_mask,
    hash_ngrams,
    to_list_array,
    mix64,
)
from cdcflow.llm.corpus import (
    BatchColumns,
    map_texts,
    get_shuffle_partitions,
    select_texts,
)
from cdcflow.sources.scratch import Scratch

FEATURE_BITS = 22

Featurizer = Callable[[pa.Array], RaggedArray]
# One (row indices, hashes) pair of arrays per feature group, with an element per occurrence.
FeatureGroups = Iterable[tuple[np.ndarray, np.ndarray]]


class SampleLimits(NamedTuple):
    """Maximum document count and total text bytes of a classifier's training sample."""

    rows: int = 20_000
    text_bytes: int = 24 * 1024**2


class LinearModel(NamedTuple):
    """A text's score is the logistic function of ``bias`` plus its features' ``weights``."""

    featurize: Featurizer
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return logistic(row_sums(self.featurize(texts), self.weights) + self.bias)


def score_documents(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, without a shuffle.

    A null or empty text has no features and is scored on the bias alone. The broadcast model
    has ``2 ** FEATURE_BITS`` weights. For edge cases, see :mod:`cdcflow.llm`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        return [broadcast_model.value.scores(batch["text"])]

    return map_texts(select_texts(docs), score_batch, "score double")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, scratch: Scratch
) -> DataFrame:
    """Sample labelled documents within ``limits``; return ``draw``, ``label`` and full ``text``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are
    documents with conflicting labels. Sorting by ``draw`` gives a deterministic order.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = scratch.save(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limits.rows)
    )
    sample = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    sample = scratch.save(
        sample.withColumn("draw", F.xxhash64("doc_id", "text")).drop("doc_id")
    )

    sizes = sample.select("draw", F.length("text").alias("size")).distinct()
    eligible_sizes = (
        sizes.filter(F.col("size") <= limits.text_bytes)
        .orderBy("draw")
        .limit(limits.rows)
    )
    sample_keys, sizes = np.array(eligible_sizes.collect(), np.int64).reshape(-1, 2).T
    cutoff_key = sample_keys[np.cumsum(sizes) <= limits.text_bytes].max(
        initial=np.iinfo(np.int64).min
    )
    within_limits = (F.col("draw") <= int(cutoff_key)) & (
        F.length("text") <= limits.text_bytes
    )
    repartitioned = sample.filter(within_limits).repartition(
        get_shuffle_partitions(docs.sparkSession), "draw"
    )
    return repartitioned.dropDuplicates(["draw"])


def collect_training_data(
    sample: DataFrame, featurize: Featurizer
) -> tuple[RaggedArray, np.ndarray]:
    """Featurize a sample on the executors and collect its features and boolean labels.

    ``sample`` is the output of :func:`sample_labelled_documents`.
    """

    def featurize_batch(batch: pa.RecordBatch) -> BatchColumns:
        return [to_list_array(*featurize(batch["text"]))]

    featurized = map_texts(
        sample, featurize_batch, "features array<int>", keep=["draw", "label"]
    )
    table = featurized.toArrow().sort_by("draw")
    return to_ragged_array(table["features"]), table["label"].to_numpy() == 1


def to_ragged_array(lists: pa.ChunkedArray) -> RaggedArray:
    lists = lists.combine_chunks()
    return RaggedArray(
        lists.flatten().to_numpy(), sizes_to_offsets(lists.value_lengths().to_numpy())
    )


def extract_ngrams(tokens: RaggedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram of ``length`` tokens within a single row."""
    row_ids = tokens.owners()
    hashes = hash_ngrams(tokens.values, length)
    within_row = row_ids[: len(hashes)] == row_ids[length - 1 :]
    return row_ids[length - 1 :][within_row], hashes[within_row]


def build_binary_features(n_rows: int, feature_groups: FeatureGroups) -> RaggedArray:
    """Return the distinct hashed feature indices for each of ``n_rows`` texts."""
    return _group_features_by_row(n_rows, distinct(_keys(feature_groups)))


def build_binary_features_with_rates(
    token_counts: np.ndarray, feature_groups: FeatureGroups, rates: Iterable[float]
) -> RaggedArray:
    """Like :func:`build_binary_features`, with additional features for repetition rates.

    Presence features use even indices. A feature that repeats in a text adds one odd-indexed
    feature for each threshold in ``rates`` (repeats per token) that it reaches.
    """
    keys = np.sort(_keys(feature_groups) & ~1)
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    row_ids, features = np.divmod(keys[counts > 1], 2**FEATURE_BITS)
    hashes = mix64(features.view(np.uint64))
    repeat_rates = (counts[counts > 1] - 1) / token_counts[row_ids]
    rate_groups = [
        (row_ids[repeat_rates >= rate], hashes[repeat_rates >= rate]) for rate in rates
    ]
    return _group_features_by_row(
        len(token_counts), distinct(np.append(keys, _keys(rate_groups) | 1))
    )


def count_document_frequencies(
    features: RaggedArray, row_mask: np.ndarray
) -> np.ndarray:
    """Return each feature's document frequency among the rows selected by ``row_mask``."""
    counts = np.zeros(2**FEATURE_BITS, np.int32)
    np.add.at(counts, features.values[np.repeat(row_mask, features.sizes)], np.int32(1))
    return counts


def row_sums(features: RaggedArray, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(features.sizes))
    non_empty_rows = np.flatnonzero(features.sizes)
    sums[non_empty_rows] = np.add.reduceat(
        weights[features.values], features.bounds[non_empty_rows]
    )
    return sums


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_prior_model(featurize: Featurizer, labels: np.ndarray) -> LinearModel:
    """Fit a fallback model that predicts the smoothed prior, for when a class has no examples."""
    warnings.warn(
        "a class has no labelled example, so all texts get one score", stacklevel=3
    )
    bias = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    return LinearModel(featurize, np.zeros(2**FEATURE_BITS, np.float32), float(bias))


def _keys(feature_groups: FeatureGroups) -> np.ndarray:
    """Pack each occurrence's row index and feature index into a single integer key."""
    return np.concatenate(
        [
            row_ids << FEATURE_BITS
            | ((hashes + group_id) * GOLDEN >> 64 - FEATURE_BITS).view(np.int64)
            for group_id, (row_ids, hashes) in enumerate(feature_groups)
        ]
    )


def _group_features_by_row(n_rows: int, keys: np.ndarray) -> RaggedArray:
    offsets = np.searchsorted(keys, np.arange(n_rows + 1) << FEATURE_BITS)
    return RaggedArray((keys % 2**FEATURE_BITS).astype(np.int32), offsets)
