"""Tests for exact and near-duplicate detection, checked against brute-force implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcflow.llm import exact, shingles
from cdcflow.llm.components import connected_components
from cdcflow.llm.minhash import Banding, drop_near_copies, near_copies
from cdcflow.llm.quotient_filter import QuotientFilter
from cdcflow.llm.shingles import Similarity
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.scratch import Scratch
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edited,
    make_repetitive_corpus,
    words,
)


def expected_near_duplicate_groups(corpus):
    shingle_sets, components = {}, {doc_id: {doc_id} for doc_id in corpus}
    for doc_id, text in corpus.items():
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)) if tokens
        }
    for left, right in combinations(filter(shingle_sets.get, shingle_sets), 2):
        if 100 * len(shingle_sets[left] & shingle_sets[right]) >= 75 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        i: (len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in corpus
    }


def make_borderline_duplicates(seed, num_docs):
    """Generate variants of one text, with pairs just above and just below the similarity threshold."""
    rng = random.Random(seed)
    original = words(rng, 120)
    return {
        doc_id: " ".join(edited(rng, original, rng.randint(2, 5)))
        for doc_id in range(1000, 1000 + num_docs)
    }


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_dedup_compares_bytes_regardless_of_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact, "_fingerprint", lambda text: F.xxhash64(F.length(text) % 7)
        )
    corpus = make_repetitive_corpus(5) | {
        600: "é a",
        601: "éa\n",
        602: "é\xa0a",
        603: " é a ",
    }
    groups, expected = defaultdict(list), {}
    for doc_id, text in corpus.items():
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    for normalized_text, members in groups.items():
        keep_id, digest = min(members)[1], hashlib.sha256(normalized_text).hexdigest()
        expected |= {
            member_id: (keep_id, len(members), member_id == keep_id, digest)
            for _, member_id in members
        }
    result_df = exact.exact_copies(documents(spark, corpus.items()))
    assert (
        collect_by_doc_id(result_df, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


@pytest.mark.parametrize("drop", [exact.drop_exact_copies, drop_near_copies])
def test_dedup_breaks_ties_by_smallest_extra_column_values(spark, drop):
    rows = [(1, "one", source, {source: 1}) for source in "abc"]
    rows += [(2, "two", source, {source: 1}) for source in "cba"]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, row string, tags map<string,int>"
    )
    deduplicated = collect_by_doc_id(drop(docs.coalesce(1)), "row", "tags")
    assert deduplicated == dict.fromkeys([1, 2], ("a", {"a": 1}))


@pytest.mark.parametrize("bits", [44, 64])
def test_quotient_filter_serialization_and_merge_are_lossless(bits):
    rng = random.Random(bits)
    pool = [rng.getrandbits(bits) for _ in range(3000)]
    pool += [*range(50), *(2**bits - 1 - offset for offset in range(50))]
    partitions = [
        [],
        pool[:1] * 70_000,
        *(rng.choices(pool, k=size) for size in (1, 2, 900, 4000)),
    ]
    serialized = [
        QuotientFilter.of(np.array(partition, np.uint64), bits).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, serialized)
    ).items()
    expected = Counter(
        fingerprint for partition in partitions for fingerprint in partition
    )
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())
    assert len(serialized[1]) < 64


def test_near_dedup_matches_all_pairs_comparison(spark):
    borderline_tokens = words(random.Random(0), 12)
    corpus = make_repetitive_corpus(8) | make_borderline_duplicates(1, 60)
    corpus |= {
        600: " ".join(borderline_tokens),
        601: " ".join(borderline_tokens[:10]),
        602: "A b",
        603: "a\tB",
    }
    actual = near_copies(documents(spark, corpus.items()))
    actual = collect_by_doc_id(actual, "n_shingles", "component_id", "kept")
    assert actual == expected_near_duplicate_groups(corpus)
    assert actual[601] == (6, 600, False) and actual[603] == (1, 602, False)


@pytest.mark.parametrize("members_per_piece", [2, shingles.MEMBERS_PER_PIECE])
def test_iterative_probing_finds_all_components_without_initial_edges(
    spark, monkeypatch, members_per_piece
):
    monkeypatch.setattr(shingles, "MEMBERS_PER_PIECE", members_per_piece)
    monkeypatch.setattr(shingles, "PROBE_GROWTH", 4)
    corpus = make_borderline_duplicates(2, 40)
    texts_df = create_local_df(
        spark, corpus.items(), "node long, text binary"
    ).coalesce(1)
    with Scratch(spark, "test") as scratch:
        empty_components_df = create_local_df(spark, [], "node long, root long")
        actual = dict(
            Similarity().settled(texts_df, empty_components_df, scratch).collect()
        )
    assert actual == {
        node: root
        for node, (_, root, kept) in expected_near_duplicate_groups(corpus).items()
        if not kept
    }


def test_comparison_count_is_bounded_for_large_cluster_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    original_confirmed = Similarity.confirmed
    original = words(rng, 200)
    boilerplate = words(rng, 60)
    token_lists = [edited(rng, original, rng.randint(1, 14)) for _ in range(399)] + [
        original
    ]
    token_lists += [boilerplate + words(rng, 30) for _ in range(400)]

    def confirmed_spy(self, pairs, texts):
        pair_counts.append(pairs.count())
        return original_confirmed(self, pairs, texts)

    monkeypatch.setattr(Similarity, "confirmed", confirmed_spy)
    corpus = dict(enumerate(map(" ".join, token_lists)))
    result_df = near_copies(documents(spark, corpus.items()))
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == expected_near_duplicate_groups(corpus)
    assert sum(pair_counts) <= 5 * len(token_lists)


def test_half_key_collision_rate_matches_recall_assumption():
    hashes = np.random.default_rng(0).integers(0, 2**64, (600, 80), np.uint64)
    left, right = (
        Banding().halves(list(shingle_sets))
        for shingle_sets in (hashes[:, :70], hashes[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.75**3, abs=0.015)
    assert Banding().recall(0.75) > 0.9999


def test_shuffled_path_graph_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges_df = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (70, 71), (71, 70), (9, 9)], "a int, b int"
    )
    with Scratch(spark, "test") as scratch:
        actual = connected_components(edges_df, scratch).collect()
    assert sorted(map(tuple, actual)) == [
        *((node, 0) for node in range(1, 24)),
        (71, 70),
    ]
