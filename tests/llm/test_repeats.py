"""Word, byte and line deduplication, checked against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdcflow.llm import lines, seeds
from cdcflow.llm.arrays import Uint64Reader, RaggedArray, sizes_to_offsets, text_bytes
from cdcflow.llm.corpus import map_groups
from cdcflow.llm.lines import remove_repeated_line_chunks
from cdcflow.llm.quicksort import multikey_ranks
from cdcflow.llm.substrings import ReferenceBlock, remove_repeated_passages
from cdcflow.llm.suffixes import remove_repeated_bytes
from tests.helpers import to_multiset, executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_repetitive_corpus,
    words,
)

property_test_settings = settings(
    deadline=None, suppress_health_check=list(HealthCheck)
)


def maximal_spans(positions):
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def reference_word_dedup(corpus, window_size):
    tokens_by_doc = {
        doc_id: (text or "").encode().split() for doc_id, text in corpus.items()
    }
    windows = {
        doc_id: [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        for doc_id, tokens in tokens_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    for doc_id, tokens in tokens_by_doc.items():
        starts = [i for i, window in enumerate(windows[doc_id]) if counts[window] > 1]
        removed = {start + offset for start in starts for offset in range(window_size)}
        deduped_text = b" ".join(
            word for i, word in enumerate(tokens) if i not in removed
        ).decode()
        yield doc_id, (len(tokens), len(removed), maximal_spans(removed), deduped_text)


def reference_byte_dedup(corpus, window_size):
    seen = set()
    for doc_id in sorted(corpus):
        text, removed = (corpus[doc_id] or "").encode(), set()
        for i in range(len(text) - window_size + 1):
            if text[i : i + window_size] in seen:
                removed.update(range(i, i + window_size))
            seen.add(text[i : i + window_size])
        deduped_bytes = bytes(byte for i, byte in enumerate(text) if i not in removed)
        yield doc_id, (len(text), len(removed), maximal_spans(removed), deduped_bytes)


def enumerate_blocks(doc_lines):
    nonblank_indices = [i for i, line in enumerate(doc_lines) if line.encode().strip()]
    return [
        (first, tuple(doc_lines[first : last + 1]))
        for first, last in combinations(nonblank_indices, 2)
    ]


def reference_chunk_dedup(corpus, keep_first):
    lines_by_doc = {
        doc_id: text.split("\n") if text else [] for doc_id, text in corpus.items()
    }
    counts = Counter(
        block
        for doc_lines in lines_by_doc.values()
        for _, block in enumerate_blocks(doc_lines)
    )
    seen = set()
    for doc_id, doc_lines in sorted(lines_by_doc.items()):
        removed = set()
        for first, block in enumerate_blocks(doc_lines):
            if block in seen if keep_first else counts[block] > 1:
                removed.update(range(first, first + len(block)))
            seen.add(block)
        runs = (
            doc_lines[start:end]
            for start, end in maximal_spans(set(range(len(doc_lines))) - removed)
        )
        deduped_lines = [
            line
            for run in runs
            if not removed or "".join(run).encode().strip()
            for line in run
        ]
        yield doc_id, (
            len(doc_lines),
            len(doc_lines) - len(deduped_lines),
            "\n".join(deduped_lines),
        )


@pytest.mark.parametrize(("window", "block_passages"), [(35, 4000), (6, 5)])
def test_word_dedup_removes_all_occurrences(spark, window, block_passages):
    corpus = make_repetitive_corpus(window)
    result = remove_repeated_passages(
        documents(spark, corpus.items()), window, block_passages
    )
    expected = dict(reference_word_dedup(corpus, window))
    assert (
        collect_by_doc_id(result, "n_words", "n_removed", "spans", "text") == expected
    )


@pytest.mark.parametrize(
    ("window", "bucket_passages"), [(100, 50_000), (100, 8), (17, 40)]
)
def test_byte_dedup_keeps_only_first_occurrence(
    spark, configure, window, bucket_passages
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 6})
    corpus = make_repetitive_corpus(bucket_passages)
    result = remove_repeated_bytes(
        documents(spark, corpus.items()), window, bucket_passages
    )
    expected = dict(reference_byte_dedup(corpus, window))
    assert (
        collect_by_doc_id(result, "n_bytes", "n_removed", "spans", "kept") == expected
    )


def test_map_groups_partitions_evenly_in_one_shuffle(spark):
    df = spark.range(600).select((F.col("id") % 12).cast("int").alias("bucket"))
    sizes = map_groups(df, "bucket", 4, lambda group: [[len(group)]], "size long")
    assert "hashpartitioning" not in executed_plan(sizes)
    assert to_multiset(sizes.withColumn("task", F.spark_partition_id())) == {
        (50, n): 3 for n in range(4)
    }


@pytest.mark.parametrize("keep_first", [True, False])
def test_line_dedup_removes_only_byte_identical_chunks(spark, monkeypatch, keep_first):
    if not keep_first:
        monkeypatch.setattr(lines, "_chunk_hash", lambda chunk: chunk.end - chunk.start)
    rng = random.Random(1)
    block = [*words(rng, 15), "", " ", "", *words(rng, 25)]
    texts = [
        "\n".join([*words(rng, rng.randint(0, 7)), *block, *words(rng, 3)])
        for _ in range(9)
    ]
    corpus = dict(
        enumerate([*texts, "\n".join(block * 3) + "\n", "\n" * 40, *EDGE_CASE_TEXTS])
    )
    corpus |= {100: "again\n" * 31, 101: "once\n" + "again\n" * 8}
    result = remove_repeated_line_chunks(
        documents(spark, corpus.items()), keep_first=keep_first
    )
    actual = collect_by_doc_id(result, "n_lines", "n_removed", "text")
    assert actual == dict(reference_chunk_dedup(corpus, keep_first))
    assert all(actual[doc_id][1] > len(block) / 2 for doc_id in range(1, 9))


def test_line_dedup_removes_multiline_blocks_at_exact_boundaries(spark):
    corpus, expected = {}, {}
    for block_id in range(80):
        block = [f"shared {block_id} {line}" for line in range(1 + block_id % 10)]
        for doc_id in (block_id, 100 + block_id):
            unique_lines = [f"own {doc_id} {line}" for line in range(6)]
            corpus[doc_id] = "\n".join([*unique_lines[:3], *block, *unique_lines[3:]])
            is_duplicate = doc_id >= 100 and len(block) > 1
            deduped = ([(3, 3 + len(block))], "\n".join(unique_lines))
            expected[doc_id] = deduped if is_duplicate else ([], corpus[doc_id])
    result = remove_repeated_line_chunks(documents(spark, corpus.items()))
    assert collect_by_doc_id(result, "chunks", "text") == expected


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_line_dedup_empties_duplicate_documents_and_collapses_repeated_lines(
    spark, min_lines
):
    text = "".join(f"line {i}" + "\n" * (1 + i % 3) for i in range(60))
    short_text = "\n\n".join(["short"] * (min_lines - 1))
    corpus = enumerate([text, text, "again\n" * 500, short_text, short_text])
    actual = collect_by_doc_id(
        remove_repeated_line_chunks(documents(spark, corpus), min_lines), "text"
    )
    assert [actual[doc_id][0] for doc_id in (0, 1, 3, 4)] == [
        text,
        "",
        short_text,
        short_text,
    ]
    assert 1 <= actual[2][0].count("again") <= 6 * min_lines


def test_line_dedup_runs_in_jvm_and_reuses_shuffle(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    plan = executed_plan(remove_repeated_line_chunks(docs))
    assert "ReusedExchange [doc_id" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize(
    ("remove", "least_share"),
    [
        (remove_repeated_passages, 1),
        (remove_repeated_bytes, 0.5),
        (remove_repeated_line_chunks, 0.499),
    ],
)
def test_dedup_scans_long_documents_in_full(spark, remove, least_share):
    half_text = "".join(f"line{i}\n" for i in range(120_000))
    result = remove(documents(spark, [(1, half_text * 2)]))
    ((removed_fraction,),) = result.select(
        F.col("n_removed") / F.col(result.columns[1])
    ).collect()
    assert least_share <= removed_fraction < least_share + 0.1


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b" * 7, b"\xff"]), max_size=5).map(b"".join)
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    data, offsets = text_bytes(pa.array(strings, pa.binary()))
    ranks = multikey_ranks(Uint64Reader(data), offsets[:-1], offsets[1:])
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


@property_test_settings
@given(
    st.lists(
        st.lists(st.integers(1, 2), min_size=4, max_size=14), min_size=1, max_size=4
    )
)
def test_greedy_factors_and_their_boundaries_cover_every_repeated_window(passages):
    ragged = RaggedArray(
        np.concatenate(passages),
        sizes_to_offsets([len(passage) for passage in passages]),
    )
    actual = zip(*ReferenceBlock(ragged, 4).long_factors(np.arange(len(passages))))
    corpus = {
        doc_id: " ".join(map(str, passage)) for doc_id, passage in enumerate(passages)
    }
    expected = reference_word_dedup(corpus, 4)
    assert list(actual) == [
        (doc_id, *span) for doc_id, result in expected for span in result[2]
    ]


def test_seed_runs_are_independent_of_batching(monkeypatch):
    texts = [(text or "").encode() for text in make_repetitive_corpus(3).values()]
    windows = seeds.SeededWindows.of(20)
    per_text_runs = [windows.runs(text_bytes(pa.array([text]))) for text in texts]
    monkeypatch.setattr(seeds, "TILE", 97)
    batched_runs = windows.runs(text_bytes(pa.array(texts)))
    assert batched_runs.seed.tolist() == [
        seed for runs in per_text_runs for seed in runs.seed
    ]
    assert (batched_runs.end - batched_runs.start - 19).sum() == sum(
        max(0, len(t) - 19) for t in texts
    )
