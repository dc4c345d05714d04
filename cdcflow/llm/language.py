"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. A document is greedily
parsed into the longest phrases that occur in that text. The phrase count times the bits needed to
encode a phrase's position estimates the cross entropy; the language with the lowest is predicted.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import RaggedArray, normalize_to_bytes, concat_ranges
from cdcflow.llm.corpus import (
    DOC_KEY,
    BatchColumns,
    to_keyed_corpus,
    map_texts,
    select_texts,
    exclude_documents,
)
from cdcflow.sources.scratch import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
EXCERPT_CHARS = 256
MAX_LANGUAGES = 512
# Limit on the total size of all reference texts; the automata use up to 2 KiB of memory per byte.
MAX_MODEL_BYTES = 1024**2
# Texts are split into lanes of this many bytes for vectorized parsing. Each starts a new phrase.
LANE_BYTES = 512


class SuffixAutomaton:
    """Suffix automaton of a text, stored as a transition table that restarts on a mismatch."""

    def __init__(self, text: bytes) -> None:
        alphabet = sorted(set(text))
        self._symbols = np.full(256, len(alphabet), np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet))
        transitions = _build_suffix_transitions(
            self._symbols[np.frombuffer(text, np.uint8)].tolist()
        )
        width = len(alphabet) + 1
        # Each entry is twice the next state's row offset, plus one if a new phrase starts. The
        # last row is the initial state, also entered after a byte that is not in the reference.
        self._outside = len(transitions) * width
        restart_row = [
            transitions[0].get(symbol, len(transitions)) * width * 2 + 1
            for symbol in range(width)
        ]
        self._table = np.tile(np.array(restart_row, np.int32), len(transitions) + 1)
        indices = [
            state * width + symbol
            for state, row in enumerate(transitions)
            for symbol in row
        ]
        self._table[indices] = [
            target * width * 2 for row in transitions for target in row.values()
        ]

    def phrases(self, texts: RaggedArray) -> np.ndarray:
        """Count the phrases in each text's greedy longest-match parse."""
        lane_counts = -(-texts.sizes // LANE_BYTES)
        row_ids = np.repeat(np.arange(len(lane_counts)), lane_counts)
        starts = texts.bounds[row_ids] + concat_ranges(0, lane_counts) * LANE_BYTES
        lengths = np.minimum(texts.bounds[row_ids + 1] - starts, LANE_BYTES)
        order = np.argsort(-lengths, kind="stable")
        row_ids = row_ids[order]
        starts = starts[order]
        lengths = lengths[order]

        symbols = self._symbols.astype(np.uint8).take(texts.values)
        states = np.full(len(starts), self._outside, np.int32)
        phrase_counts = np.zeros(len(starts), np.int32)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            entries = self._table.take(
                states[:n_active] + symbols[step:].take(starts[:n_active])
            )
            phrase_counts[:n_active] += entries & 1
            states = entries >> 1
        return np.bincount(row_ids, phrase_counts, len(lane_counts))


class LanguageModel:
    """One case-normalized reference text per language, with digits and punctuation removed."""

    def __init__(self, references: Mapping[str, bytes]) -> None:
        self.references = {
            name: text for name, text in sorted(references.items()) if text
        }

    def __getstate__(self) -> dict:
        return {"references": self.references}

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and confidence score.

        The score is a base-2 softmax: each extra phrase roughly halves a language's odds.
        """
        if not self.references:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        normalized = normalize_to_bytes(texts, digits=False)
        pointer_bits = np.log2([len(text) for text in self.references.values()])
        phrase_counts = np.array(
            [automaton.phrases(normalized) for automaton in self._automata]
        )
        costs = phrase_counts * (pointer_bits / pointer_bits.mean())[:, None]
        languages = np.array(list(self.references))[costs.argmin(axis=0)]
        scores = 1 / np.exp2(costs.min(axis=0) - costs).sum(axis=0)
        has_letter = normalized.sizes > 0
        return np.where(has_letter, languages, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )

    @cached_property
    def _automata(self) -> list[SuffixAutomaton]:
        return [SuffixAutomaton(text) for text in self.references.values()]


def fit_languages(
    labelled_docs: DataFrame, reference_bytes: int = 48 * 1024
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The sample is bounded: each reference holds at most ``reference_bytes`` of excerpts from the
    middle of randomly sampled documents, or less if the total would exceed :data:`MAX_MODEL_BYTES`.
    """
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    )
    sample_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    language_stats = (
        valid_docs.groupBy("lang")
        .agg(F.count("*"), F.min(sample_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")
    if not language_stats:
        return LanguageModel({})
    max_bytes = min(reference_bytes, MAX_MODEL_BYTES // len(language_stats))

    # Sample each language at a rate that yields twice the excerpts it needs. Duplicate rows
    # share a sample key, so raise the rate where the sample would otherwise be empty.
    target_count = max(32, 2 * max_bytes // EXCERPT_CHARS)
    rates = [
        (name, max(target_count / count, min_key))
        for name, count, min_key in language_stats
    ]
    rate = F.create_map(*(F.lit(value) for entry in rates for value in entry))[
        F.col("lang")
    ]
    excerpt_start = F.greatest(
        F.lit(1), ((F.length("text") - EXCERPT_CHARS) / 2).cast("int")
    )
    excerpt = F.substring("text", excerpt_start, EXCERPT_CHARS).cast("binary")
    sample = valid_docs.filter(sample_key <= rate)
    sample = sample.select(
        sample_key.alias("draw"), "lang", excerpt.alias("excerpt")
    ).distinct()
    excerpts_by_language = defaultdict(list)
    for row in sorted(sample.collect()):
        excerpts_by_language[row.lang].append(bytes(row.excerpt))
    return LanguageModel(
        {
            language: normalize_to_bytes(dict.fromkeys(texts), digits=False)
            .values[:max_bytes]
            .tobytes()
            for language, texts in excerpts_by_language.items()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1, without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties go to the language name that sorts first. For edge cases, see :mod:`cdcflow.llm`.
    """
    return _predict_languages(select_texts(docs), model, ["doc_id"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    An empty model cannot score texts. In that case, unless ``languages`` is given, warn and keep
    every text that contains a letter.
    """
    if not model.references and languages is None:
        warnings.warn(
            "no language was learned, so every text with a letter is kept", stacklevel=2
        )
        return docs.filter(docs["text"].rlike(LETTER))
    is_allowed = F.col("lang_pred").isin(
        *(model.references if languages is None else languages)
    )
    is_accepted = (
        is_allowed
        & (F.col("lang_pred") != UNDETERMINED)
        & (F.col("score") >= min_score)
    )
    rejected = _predict_languages(to_keyed_corpus(docs), model, DOC_KEY).filter(
        ~is_accepted
    )
    return exclude_documents(docs, materialize(rejected, "rejected-languages"))


def _predict_languages(
    texts: DataFrame, model: LanguageModel, passthrough_cols: list[str]
) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> BatchColumns:
        return broadcast_model.value.judge(batch["text"].to_pylist())

    return map_texts(
        texts, predict_batch, "lang_pred string, score double", passthrough_cols
    )


def _build_suffix_transitions(text: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions with the online algorithm. State 0 is the root."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
