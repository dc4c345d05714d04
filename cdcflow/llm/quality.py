"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between the two classes, and a linear
hinge-loss model is fitted to the result by dual coordinate descent (Hsieh et al., 2008). Features
are n-grams of words and of word shapes; the latter generalize to out-of-vocabulary words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cdcflow.llm.arrays import RaggedArray, WordSpans, run_start_mask, text_bytes
from cdcflow.llm.linear import (
    FEATURE_BITS,
    LinearModel,
    SampleLimits,
    count_document_frequencies,
    extract_ngrams,
    build_binary_features,
    sample_labelled_documents,
    logistic,
    fit_prior_model,
    row_sums,
    collect_training_data,
)
from cdcflow.sources.scratch import Scratch

CALIBRATION_FOLDS = 3
MAX_EPOCHS = 30
# Coordinate descent stops once every example's projected gradient is below this value.
TOLERANCE = 0.1

# Word shape classes: lowercase (including non-ASCII), uppercase, digits, and one per symbol.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> LinearModel:
    """Fit a model for :func:`cdcflow.llm.linear.score_documents` on a sample within ``bound``.

    ``labels`` has ``doc_id`` and ``label``, 1 for good; null and conflicting labels are ignored.
    Margins are calibrated to probabilities by Platt scaling on held-out folds of the sample.
    If either class has no examples, warn and return a model that gives every text the same score.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        sample = sample_labelled_documents(docs, labels, bound, scratch)
        features, is_good = collect_training_data(sample, quality_features)
    if is_good.all() or not is_good.any():
        return fit_prior_model(quality_features, is_good)

    def fit(train_mask: np.ndarray) -> tuple[np.ndarray, float]:
        ratios = log_count_ratios(
            features, train_mask & is_good, train_mask & ~is_good, smoothing
        )
        weights, bias = fit_linear_svm(
            features, ratios, is_good, np.flatnonzero(train_mask), cost
        )
        return weights * ratios, bias

    folds = np.empty(len(is_good), int)
    margins = np.empty(len(is_good))
    folds[np.argsort(is_good, kind="stable")] = (
        np.arange(len(folds)) % CALIBRATION_FOLDS
    )
    for fold in range(CALIBRATION_FOLDS):
        weights, bias = fit(folds != fold)
        margins[folds == fold] = row_sums(features, weights)[folds == fold] + bias
    slope, intercept = _fit_platt_scaling(margins, is_good)
    weights, bias = fit(np.ones(len(is_good), bool))
    return LinearModel(
        quality_features, weights * np.float32(slope), slope * bias + intercept
    )


def quality_features(texts: pa.Array) -> RaggedArray:
    """Extract word unigrams and bigrams, and word shape n-grams of length 1 to 3.

    A word's shape encodes the classes of its first and last bytes, whether it is short, and whether
    it repeats the previous word.
    """
    words = WordSpans.of(text_bytes(texts))
    hashes = words.hashes()
    is_repeat = ~(run_start_mask(hashes.values) | run_start_mask(hashes.owners()))
    boundary_classes = (
        _BYTE_CLASS[words.data[words.starts]] << 8
        | _BYTE_CLASS[words.data[words.ends - 1]]
    )
    shapes = RaggedArray(
        (boundary_classes << 1 | (words.ends - words.starts < 4)) << 1 | is_repeat,
        words.bounds,
    )
    feature_groups = [
        *(extract_ngrams(hashes, n) for n in (1, 2)),
        *(extract_ngrams(shapes, n) for n in (1, 2, 3)),
    ]
    return build_binary_features(len(texts), feature_groups)


def log_count_ratios(
    features: RaggedArray, pos_mask: np.ndarray, neg_mask: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log ratio of smoothed relative frequencies, positive to negative."""
    pos_counts = count_document_frequencies(features, pos_mask)
    neg_counts = count_document_frequencies(features, neg_mask)
    observed = np.flatnonzero(pos_counts + neg_counts)
    pos_counts = pos_counts[observed] + smoothing
    neg_counts = neg_counts[observed] + smoothing
    ratios = np.zeros(2**FEATURE_BITS, np.float32)
    ratios[observed] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def fit_linear_svm(
    features: RaggedArray,
    scales: np.ndarray,
    labels: np.ndarray,
    train_indices: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise half their squared norm plus ``cost`` times hinge loss.

    A row's vector holds ``scales`` at its feature indices, and 1 for the bias. Each step solves the
    dual problem exactly for one row in ``train_indices``.
    """
    rows = features.rows()
    signs = np.where(labels, 1.0, -1.0).tolist()
    squared_norms = (row_sums(features, scales**2) + 1).tolist()
    weights = np.zeros_like(scales)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(train_indices).tolist():
            values = scales.take(rows[row])
            gradient = signs[row] * (float(weights.take(rows[row]) @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                weights[rows[row]] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < TOLERANCE:
            break
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method.

    Weak regularization towards a slope of 1 keeps the curve increasing on very small samples.
    """
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = logistic(design @ coefs)
        gradient = design.T @ (probs - targets) + coefs - prior_mean
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.eye(2)
        coefs -= np.clip(np.linalg.solve(hessian, gradient), -0.5, 0.5)
    return max(float(coefs[0]), 0.1), float(coefs[1])
