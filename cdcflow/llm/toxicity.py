"""A toxicity classifier regularised to be insensitive to identity terms.

Toxic texts mention some groups more often than others, so a naive classifier learns to flag the
identity term itself. Here each labelled sentence with an identity term is paired with copies in
which the term is swapped, and the squared logit difference is added to the loss (counterfactual
logit pairing; Garg et al., 2019). The classifier is an elastic-net logistic regression on words and
word stems, without length normalisation, so an insult counts equally in long and short texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cdcflow.llm.arrays import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    normalize_to_bytes,
    hash_slices,
)
from cdcflow.llm.corpus import BatchColumns, map_batches
from cdcflow.llm.linear import (
    FEATURE_BITS,
    LinearModel,
    SampleLimits,
    count_document_frequencies,
    build_binary_features_with_rates,
    sample_labelled_documents,
    logistic,
    fit_prior_model,
    collect_training_data,
)
from cdcflow.sources.scratch import Scratch

# Groups of interchangeable English identity terms. The first term in each group is neutral.
IDENTITY_TERMS = (
    (
        "person",
        "woman",
        "man",
        "girl",
        "boy",
        "immigrant",
        "refugee",
        "foreigner",
        "jew",
    ),
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners"),
    (
        "neighbours",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("residents", "africans", "americans", "arabs", "asians", "europeans", "mexicans"),
    (
        "local",
        "christian",
        "catholic",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "tall",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "mexican",
        "indian",
    ),
    (
        "married",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "busy",
        "female",
        "male",
        "young",
        "elderly",
        "blind",
        "deaf",
        "disabled",
        "autistic",
    ),
)
STEM_BYTES = (4, 5, 6)
# Some words are only abusive when repeated. Thresholds are in repeats per word of text.
TERM_FREQUENCY_THRESHOLDS = (1 / 1024, 1 / 256, 1 / 64)
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
# Target size of a batch of counterfactuals, in source characters. A long sentence can exceed it.
CHARS_PER_STEP = 2**15
# L1 penalties for weak evidence: for stem presence (more likely in long texts) and for stem rate.
UNCERTAINTY_PENALTIES = np.array([25, 10])
MAX_EPOCHS = 200
TOLERANCE = 1e-3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.2,
    ridge: float = 0.02,
    max_features: int = 1024,
) -> LinearModel:
    """Fit a model for :func:`cdcflow.llm.linear.score_documents` on a sample within ``bound``.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic; null and conflicting labels are ignored.
    ``pairing`` is the weight of a counterfactual relative to a labelled document. Training uses
    the ``max_features`` features most associated with toxic texts, and ``sparsity`` scales their
    L1 penalties. ``ridge`` is the L2 penalty: it spreads weight across co-occurring insults, so
    that each still counts on its own. If either class has no examples, this warns and returns a
    model with a constant score.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample_df = sample_labelled_documents(docs, labels, bound, scratch)
        features, is_toxic = collect_training_data(sample_df, toxicity_features)
        if is_toxic.all() or not is_toxic.any():
            return fit_prior_model(toxicity_features, is_toxic)
        chosen, l1_penalties = _select_features(features, is_toxic, max_features)
        pairing_matrix = build_logit_pairing_matrix(sample_df, identity_terms, chosen)

    penalty_matrix = pairing * pairing_matrix + ridge * np.eye(len(chosen))
    fitted_weights, bias = _fit_coordinate_descent(
        _build_sparse_columns(features, chosen),
        is_toxic,
        penalty_matrix,
        sparsity * l1_penalties,
    )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[chosen] = fitted_weights
    return LinearModel(toxicity_features, weights, bias)


def toxicity_features(texts: pa.Array) -> RaggedArray:
    """Extract word features, ignoring case and punctuation, plus prefixes to handle inflection."""
    words = WordSpans.of(normalize_to_bytes(texts.to_pylist()))
    hashes = words.hashes()
    doc_indices = hashes.owners()
    feature_groups = [(doc_indices, hashes.values)]
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[word_indices]
        feature_groups.append(
            (doc_indices[word_indices], hash_slices(words.data, starts, starts + size))
        )
    return build_binary_features_with_rates(
        hashes.sizes, feature_groups, TERM_FREQUENCY_THRESHOLDS
    )


def generate_counterfactuals(
    text: str, terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs for each identity term in each sentence.

    The term is replaced with its group's neutral term and, if available, one other identity term.
    """
    group_by_term = {term: group for group in terms for term in group[1:]}
    for sentence in SENTENCE_END.split(text.casefold()):
        for term in sorted(group_by_term.keys() & re.findall(r"\w+", sentence)):
            neutral, *alternatives = (
                other for other in group_by_term[term] if other != term
            )
            sampled = (
                [alternatives[zlib.crc32(sentence.encode()) % len(alternatives)]]
                if alternatives
                else []
            )
            for replacement in (neutral, *sampled):
                yield sentence, re.sub(rf"\b{re.escape(term)}\b", replacement, sentence)


def build_logit_pairing_matrix(
    texts: DataFrame, terms: Sequence[Sequence[str]], chosen: np.ndarray
) -> np.ndarray:
    """Build the matrix ``M`` where ``w @ M @ w`` sums squared logit differences for weights ``w``.

    All counterfactuals of ``texts`` are included. Each task pre-aggregates its own, so the data
    shuffled and collected is bounded by the matrix size rather than the number of counterfactuals.
    """
    cells = map_batches(
        texts,
        partial(_accumulate_pairing_matrix, terms, chosen),
        "cell long, value double",
    )
    cells, values = (
        column.to_numpy() for column in cells.groupBy("cell").sum("value").toArrow()
    )
    matrix = np.zeros((len(chosen), len(chosen)))
    matrix.flat[cells] = values
    return matrix


def _accumulate_pairing_matrix(
    terms: Sequence[Sequence[str]],
    chosen: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[BatchColumns]:
    feature_index = _build_feature_index(chosen)
    matrix = np.zeros((len(chosen), len(chosen)))
    texts = (
        text.as_py().decode(errors="replace")
        for batch in batches
        for text in batch["text"]
    )
    for pairs in _batch_pairs(
        pair for text in texts for pair in generate_counterfactuals(text, terms)
    ):
        deltas = np.zeros((len(pairs), len(chosen)), np.float32)
        for sign, sentences in zip((-1, 1), zip(*pairs)):
            deltas[
                _lookup_feature_indices(
                    toxicity_features(pa.array(sentences, pa.binary())), feature_index
                )
            ] += sign
        changed_cols = np.flatnonzero(deltas.any(axis=0))
        matrix[np.ix_(changed_cols, changed_cols)] += (
            deltas[:, changed_cols].T @ deltas[:, changed_cols]
        )
    cells = np.flatnonzero(matrix)
    yield [cells, matrix.flat[cells]]


def _batch_pairs(pairs: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    batch, num_chars = [], 0
    for pair in pairs:
        batch.append(pair)
        if (num_chars := num_chars + len(pair[0])) >= CHARS_PER_STEP:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch


def _select_features(
    features: RaggedArray, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic features by log-likelihood ratio, and their relative L1 penalties.

    Small weights add up in a long text, so a feature's penalty grows with its non-toxic document
    frequency, and with how far its ratio falls below the chance level for this many candidates.
    """
    toxic_freq = count_document_frequencies(features, labels)
    non_toxic_freq = count_document_frequencies(features, ~labels)
    candidates = np.flatnonzero(
        toxic_freq * (~labels).sum() > non_toxic_freq * labels.sum()
    )
    toxic_freq = toxic_freq[candidates]
    non_toxic_freq = non_toxic_freq[candidates]
    base_rate = labels.mean()
    toxic_rate = toxic_freq / (toxic_freq + non_toxic_freq)
    log_likelihood_ratio = toxic_freq * np.log(
        toxic_rate / base_rate
    ) + non_toxic_freq * np.log((1 - toxic_rate).clip(1e-12) / (1 - base_rate))
    uncertainty = (1 - log_likelihood_ratio / np.log(len(candidates) + 2)).clip(0)
    top_indices = np.argsort(-log_likelihood_ratio, kind="stable")[:max_features]
    return (
        candidates[top_indices],
        (
            np.sqrt(1 + non_toxic_freq)
            - 1
            + UNCERTAINTY_PENALTIES[candidates % 2] * uncertainty
        )[top_indices],
    )


def _build_feature_index(chosen: np.ndarray) -> np.ndarray:
    """Map each feature ID to its position in ``chosen``, or -1 if it was not selected."""
    feature_index = np.full(2**FEATURE_BITS, -1, np.int32)
    feature_index[chosen] = np.arange(len(chosen))
    return feature_index


def _lookup_feature_indices(
    features: RaggedArray, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each occurrence of a selected feature."""
    col_indices = feature_index.take(features.values)
    return features.owners()[col_indices >= 0], col_indices[col_indices >= 0]


def _build_sparse_columns(
    features: RaggedArray, chosen: np.ndarray
) -> list[np.ndarray]:
    """Return the indices of the rows that contain each selected feature."""
    row_indices, col_indices = _lookup_feature_indices(
        features, _build_feature_index(chosen)
    )
    sizes = np.bincount(col_indices, minlength=len(chosen))
    return RaggedArray(
        row_indices[np.argsort(col_indices, kind="stable")], sizes_to_offsets(sizes)
    ).rows()


def _fit_coordinate_descent(
    columns: list[np.ndarray],
    labels: np.ndarray,
    penalty_matrix: np.ndarray,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus quadratic and L1 penalties using coordinate-wise Newton steps.

    Weights are constrained to be non-negative, so that benign words cannot offset toxic ones.
    """
    weights = np.zeros(len(columns))
    bias = float(np.log(labels.sum() / (~labels).sum()))
    margins = np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray | slice, gradient: float = 0, curvature: float = 0
    ) -> float:
        probs = logistic(margins[rows])
        gradient += (probs - labels[rows]).sum()
        return min(max(-gradient / (probs @ (1 - probs) + curvature + 1e-9), -1.0), 1.0)

    for epoch in range(MAX_EPOCHS):
        max_step, is_full_pass = 0.0, epoch % 10 == 0
        for j in range(len(columns)) if is_full_pass else np.flatnonzero(weights):
            gradient = l1_penalties[j] + 2 * penalty_matrix[j] @ weights
            step = max(
                newton_step(columns[j], gradient, 2 * penalty_matrix[j, j]), -weights[j]
            )
            weights[j] += step
            margins[columns[j]] += step
            max_step = max(max_step, abs(step))
        step = newton_step(slice(None))
        bias, margins = bias + step, margins + step
        if is_full_pass and max_step < TOLERANCE:
            break
    return weights, bias
