"""Tests for language, quality and toxicity classifier accuracy on held-out texts.

The insults and the sentences about identity groups are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cdcflow.llm.arrays import RaggedArray, sizes_to_offsets, text_bytes
from cdcflow.llm.corpus import select_texts
from cdcflow.llm.language import (
    SuffixAutomaton,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from cdcflow.llm.linear import SampleLimits, sample_labelled_documents, score_documents
from cdcflow.llm.quality import fit_linear_svm, fit_quality
from cdcflow.llm.toxicity import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    fit_toxicity,
    build_logit_pairing_matrix,
    toxicity_features,
)
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.scratch import Scratch
from tests.helpers import to_multiset
from tests.llm.corpora import collect_by_doc_id, documents, words

LANGUAGES = {
    "north": "ka lo mi ne su".split(),
    "south": "ak ol mi en su".split(),
    "east": list("日本語漢字"),
}


def make_labelled_data(spark, examples):
    texts, labels = zip(*examples)
    return documents(spark, enumerate(texts)), make_labels_df(spark, enumerate(labels))


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def score_texts(spark, model, texts):
    scores = collect_by_doc_id(
        score_documents(documents(spark, enumerate(texts)), model), "score"
    )
    return np.array([scores[doc_id][0] for doc_id in range(len(texts))])


def test_suffix_automaton_phrase_count_matches_greedy_parse():
    rng = random.Random(0)
    reference = bytes(rng.choices(b"abc", k=300))
    texts = [bytes(rng.choices(b"aaabbbcccd", k=size)) for size in (0, 1, 7, 500)] + [
        reference
    ]

    def count_phrases(text):
        count, start = min(1, len(text)), 0
        for end in range(1, len(text)):
            if text[start : end + 1] not in reference:
                count, start = count + 1, end
        return count

    actual = SuffixAutomaton(reference).phrases(text_bytes(pa.array(texts)))
    assert actual.tolist() == [count_phrases(text) for text in texts]


def test_language_identification_uses_full_text(spark):
    rng = random.Random(1)

    def make_text(lang, size=40):
        return " ".join(words(rng, size, LANGUAGES[lang]))

    examples = [
        (make_text(lang), lang) for lang in ["north"] * 60 + ["south", "east"] * 8
    ]
    examples += [(None, "north"), ("1 2", "digits"), (make_text("east"), None)]
    rows = [(None, *row) for row in examples]
    model = fit_languages(
        create_local_df(spark, rows, "doc_id long, text string, lang string")
    )
    cases = [(make_text(lang).upper(), lang) for lang in [*LANGUAGES] * 10]
    cases += [(f"{make_text('north', 3000)} {make_text('south', 200_000)}", "south")]
    cases += [(text, "und") for text in (None, "", "12 ?! ² 😀")]
    docs = documents(spark, enumerate(text for text, _ in cases))

    actual = collect_by_doc_id(identify_languages(docs, model), "lang_pred", "score")
    assert [actual[doc_id][0] for doc_id in range(len(cases))] == [
        lang for _, lang in cases
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for lang, score in actual.values()
    )
    filtered_df = filter_by_language(docs, model, languages=["east"])
    assert to_multiset(filtered_df) == to_multiset(
        docs.filter("doc_id % 3 = 2 AND doc_id < 30")
    )


def test_fit_languages_ignores_duplicate_rows(spark):
    rows = [(1, " ".join(syllables), lang) for lang, syllables in LANGUAGES.items()]
    docs = create_local_df(spark, rows, "doc_id long, text string, lang string")
    duplicated_df = docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    assert fit_languages(duplicated_df).references == fit_languages(docs).references


def test_quality_classifier_generalizes_to_unseen_vocabulary(spark):
    rng = random.Random(2)
    junk_formatters = [
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(word for word in tokens[:6] for _ in range(9)),
    ]

    def make_examples(count, lang):
        token_lists = (
            words(rng, rng.randint(15, 80), LANGUAGES[lang]) for _ in range(count)
        )
        return [
            (
                (" ".join(tokens) + ".", 1)
                if i % 4
                else (junk_formatters[i % 3](tokens), 0)
            )
            for i, tokens in enumerate(token_lists)
        ]

    model = fit_quality(*make_labelled_data(spark, make_examples(240, "north")))
    texts, labels = zip(*make_examples(60, "south"))
    assert ((score_texts(spark, model, texts) >= 0.3) == labels).mean() >= 0.95


def test_dual_coordinate_descent_maximizes_margin():
    features = RaggedArray(np.array([0, 1]), sizes_to_offsets([1, 1]))
    scales = np.array([2, -2], np.float32)
    labels = np.array([True, False])
    weights, bias = fit_linear_svm(features, scales, labels, np.arange(2), cost=10)
    assert [*weights, bias] == pytest.approx([0.5, 0.5, 0], abs=0.01)


def test_counterfactual_pairing_prevents_false_positives_on_identity_terms(spark):
    rng = random.Random(3)

    def make_sentence(*terms, size=8):
        return " ".join([*words(rng, size), *terms, *words(rng, 3)]) + "."

    groups = ["muslim", "gay", "women"]
    insults = ["idiot", "scum", "moron", "clown", "loser"]
    examples = [
        (make_sentence(rng.choice(groups), rng.choice(insults)), 1) for _ in range(60)
    ]
    examples += [(make_sentence(rng.choice(groups)), 1) for _ in range(20)]
    examples += [(make_sentence(), 0) for _ in range(300)]
    neutral = [make_sentence(group) for group in groups]
    toxic = [make_sentence(insult.upper()) for insult in insults] + [
        make_sentence("idiot", size=200_000)
    ]

    base_model, paired_model = (
        fit_toxicity(*make_labelled_data(spark, examples), pairing=weight)
        for weight in (0, 1)
    )
    assert (score_texts(spark, base_model, neutral) >= 0.3).all()
    flagged = (
        score_texts(spark, paired_model, [*neutral, make_sentence(size=5000), *toxic])
        >= 0.3
    )
    assert flagged.tolist() == [False] * 4 + [True] * len(toxic)


def test_pairing_penalty_equals_sum_of_squared_logit_differences(spark):
    rng = random.Random(5)
    terms = [term for category in IDENTITY_TERMS for term in category]
    sentences = [" ".join([*words(rng, 20), *rng.sample(terms, 2)]) for _ in range(600)]
    texts = [
        ". ".join(sentences[:400]),
        *sentences[400:],
        " ".join(["women", *words(rng, 9000)]),
    ]
    selected_features = np.unique(
        toxicity_features(pa.array(terms, pa.binary())).values
    )[::-2]
    weights = {feature: rng.random() for feature in selected_features.tolist()}

    def logit(sentence):
        features = toxicity_features(pa.array([sentence], pa.binary())).values.tolist()
        return sum(weights.get(feature, 0) for feature in features)

    pairs = [
        pair
        for text in texts
        for pair in generate_counterfactuals(text, IDENTITY_TERMS)
    ]
    docs = select_texts(documents(spark, enumerate([*texts, None, ""])))
    weight_vector = np.array(list(weights.values()))
    penalty = (
        weight_vector
        @ build_logit_pairing_matrix(docs, IDENTITY_TERMS, selected_features)
        @ weight_vector
    )
    assert penalty == pytest.approx(
        sum((logit(left) - logit(right)) ** 2 for left, right in pairs)
    )


def test_toxicity_is_detected_without_dominant_cooccurring_insult(spark):
    rng = random.Random(4)
    insults = ["scum", "moron", "clown", "loser"]
    examples = [
        ([*words(rng, 9), "idiot", *rng.sample(insults, 3)], 1) for _ in range(80)
    ]
    examples += [(words(rng, 12), 0) for _ in range(300)]
    model = fit_toxicity(
        *make_labelled_data(
            spark, [(" ".join(tokens), label) for tokens, label in examples]
        )
    )
    texts = [
        " ".join([*words(rng, 9), *terms]) for terms in (insults[:3], insults[1:], [])
    ]
    assert (score_texts(spark, model, texts) >= 0.3).tolist() == [True, True, False]


def test_sampling_respects_limits_and_skips_invalid_or_conflicting_labels(spark):
    docs = documents(
        spark,
        [(doc_id, "x" * 10) for doc_id in [*range(60), 1, 1, None]] + [(60, "x" * 999)],
    )
    edge_case_labels = [(0, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1)]
    labels_df = make_labels_df(
        spark,
        [(doc_id, 1) for doc_id in range(61) if doc_id not in (2, 3)]
        + edge_case_labels,
    )
    with Scratch(spark, "test") as scratch:
        for limits, expected_count in [
            ((100, 900), 57),
            ((20, 5000), 20),
            ((100, 105), 10),
        ]:
            assert (
                sample_labelled_documents(
                    docs, labels_df, SampleLimits(*limits), scratch
                ).count()
                == expected_count
            )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize("text", [None, "the same women"])
def test_indistinguishable_classes_score_near_one_half(spark, fit, text):
    model = fit(*make_labelled_data(spark, [(text, i % 2) for i in range(12)]))
    assert score_texts(spark, model, [text, "other"]) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_single_class_training_warns_and_yields_constant_score(spark, fit):
    docs, labels_df = make_labelled_data(spark, [("a", 1), (None, 1), ("b", None)])
    with pytest.warns(UserWarning, match="no labelled example"):
        model = fit(docs, labels_df)
    assert to_multiset(score_documents(docs, model).select(F.round("score", 6))) == {
        (0.75,): 3
    }
