"""Tests for benchmark contamination detection, checked against a full edit-distance computation."""

import random

import numpy as np
import pytest

from cdcflow.llm import contamination
from cdcflow.llm.arrays import folded
from cdcflow.llm.contamination import (
    PassageIndex,
    MatchThresholds,
    drop_contaminated,
    find_contamination,
)
from cdcflow.sources.frames import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, words


def min_edit_distance(passage, text):
    costs = np.zeros(len(text) + 1, int)
    insertion_costs = np.arange(len(text) + 1)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text != char))
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    return costs.min()


def add_typos(rng, text, count):
    edit_op = rng.choice([None, (0, 1), (1, 0), (1, 1)])
    for _ in range(count):
        pos, (num_deleted, num_inserted) = rng.randrange(
            len(text)
        ), edit_op or rng.choice([(0, 1), (1, 0), (1, 1)])
        text = text[:pos] + rng.choice("abq") * num_inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize("letters", ["ab", "abcdefghé"])
@pytest.mark.parametrize(
    "tolerance", [MatchThresholds(), MatchThresholds(error_rate=0.2, q=4)]
)
def test_qgram_filter_and_banded_alignment_match_brute_force(
    monkeypatch, letters, tolerance
):
    monkeypatch.setattr(contamination, "TILE_CHARS", 1024)
    monkeypatch.setattr(contamination, "TILE_HITS", 500)
    rng = random.Random(len(letters))
    items = ["".join(rng.choices(letters, k=size)) for size in (24, 30, 41, 80, 120)]
    texts = [item[:20] for item in items] + [items[-1][:60], items[-1][60:], ""]
    for item in items * 16:
        prefix, suffix = (
            "".join(rng.choices(letters, k=rng.choice([0, 45]))) for _ in range(2)
        )
        texts.append(
            prefix + add_typos(rng, item, rng.randint(0, len(item) // 4)) + suffix
        )
    passages = [row[:-1] for row in folded(map(str.encode, items)).rows()]
    docs = folded(map(str.encode, texts))

    index = PassageIndex([passage.tobytes() for passage in passages], tolerance)
    actual = {}
    for doc_idx, passage_idx, edits in index.search(docs).T:
        actual[doc_idx, passage_idx] = min(
            edits, actual.get((doc_idx, passage_idx), edits)
        )
    expected = {
        (doc_idx, passage_idx): edits
        for doc_idx, text in enumerate(docs.rows())
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= tolerance.edits(len(passage))
    }
    assert actual == expected and len(expected) > 20


def test_detects_exact_fuzzy_and_partial_matches_across_blocks(spark):
    rng = random.Random(0)
    first_item, second_item, long_item, clean_text = (
        " ".join(words(rng, size)) for size in (20, 20, 90, 300)
    )
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, long_item),
        (4, "a"),
        (5, None),
        (None, "z" * 30),
    ]
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    leaks = {
        0: (f"{clean_text * 600} {first_item}", [1]),
        1: (second_item.upper().replace(" ", "!!\n") + first_item, [1, 2]),
        2: (add_typos(rng, first_item, 5), [1]),
        3: (f"{long_item[150:350]} {clean_text}", [3]),
        4: ("z" * 40, []),
    }
    uncontaminated = dict(
        enumerate([clean_text, first_item[:50], *EDGE_CASE_TEXTS], 10)
    )
    docs = documents(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in leaks.items()),
            *uncontaminated.items(),
        ],
    )
    actual = collect_by_doc_id(
        find_contamination(docs, benchmark_df, block_passages=5),
        "contaminated",
        "item_ids",
    )
    assert actual == {
        doc_id: (True, item_ids) for doc_id, (_, item_ids) in leaks.items()
    } | dict.fromkeys(uncontaminated, (False, []))
    assert to_multiset(drop_contaminated(docs, benchmark_df)) == to_multiset(
        docs.filter("doc_id >= 10")
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == docs.count()


def test_detects_verbatim_excerpt_at_every_offset(spark):
    # A synthetic item, long enough to be indexed in more than one section.
    item = " ".join(
        words(random.Random(2), 450, ["ka", "lo", "mi", "ne", "su", "ra", "ti"])
    )
    benchmark_df = create_local_df(spark, [(1, item)], "item_id long, text string")
    excerpts = {
        offset: f"xyzzy {item[offset : offset + 64]} xyzzy"
        for offset in range(len(item) - 63)
    }
    docs = documents(spark, [*excerpts.items(), (-1, f"xyzzy {item[100:150]} xyzzy")])
    actual = collect_by_doc_id(
        find_contamination(docs, benchmark_df), "item_ids", "min_edits"
    )
    assert actual == dict.fromkeys(excerpts, ([1], 0)) | {-1: ([], None)}
    assert [row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()] == [
        -1
    ]
    assert len(item) > contamination.SECTION_OFFSETS + 200


def test_detects_passage_when_clustered_edits_prevent_excerpt_match(spark):
    # Synthetic text, with the middle of each passage deliberately corrupted.
    item = "".join(random.Random(3).choices("abcdefgh", k=200))
    benchmark_df = create_local_df(spark, [(1, item)], "item_id long, text string")
    passages = {
        offset: item[offset : offset + 54] + "z" * 12 + item[offset + 66 : offset + 120]
        for offset in range(81)
    }
    actual = collect_by_doc_id(
        find_contamination(documents(spark, passages.items()), benchmark_df),
        "min_edits",
    )
    assert actual == dict.fromkeys(passages, (12,))


@pytest.mark.parametrize("letters", ["ab", "abcdefghé"])
def test_sliding_window_search_matches_brute_force(monkeypatch, letters):
    monkeypatch.setattr(contamination, "TILE_CHARS", 1024)
    monkeypatch.setattr(contamination, "TILE_HITS", 500)
    monkeypatch.setattr(contamination, "WINDOWS_AT_A_TIME", 1000)
    rng = random.Random(len(letters))
    tolerance = MatchThresholds()
    # Synthetic items, and deliberately corrupted excerpts of them.
    items = ["".join(rng.choices(letters, k=size)) for size in (24, 64, 75, 140)]
    texts = [""]
    for item in items * 10:
        excerpt = item[rng.randint(0, max(0, len(item) - 60)) :][: rng.randint(55, 140)]
        prefix, suffix = (
            "".join(rng.choices(letters, k=rng.choice([0, 45]))) for _ in range(2)
        )
        texts.append(
            prefix + add_typos(rng, excerpt, rng.randint(0, len(excerpt) // 6)) + suffix
        )
    passages = [row[:-1] for row in folded(map(str.encode, items)).rows()]
    docs = folded(map(str.encode, texts))

    index = PassageIndex(
        [passage.tobytes() for passage in passages], tolerance, tolerance.windows
    )
    actual, expected = {}, {}
    for doc_idx, passage_idx, edits in index.search(docs).T:
        actual[doc_idx, passage_idx] = min(
            edits, actual.get((doc_idx, passage_idx), edits)
        )
    windows = [
        (passage_idx, passage[offset : offset + size])
        for passage_idx, passage in enumerate(passages)
        for size in (64, 120)
        for offset in range(max(1, len(passage) - size + 1))
    ]
    for doc_idx, text in enumerate(docs.rows()):
        for passage_idx, window in windows:
            if (edits := min_edit_distance(window, text)) <= tolerance.edits(
                len(window)
            ):
                expected[doc_idx, passage_idx] = min(
                    edits, expected.get((doc_idx, passage_idx), edits)
                )
    assert actual == expected and len(expected) > 15
