"""Tests for the corpus queries and pipeline on the dataset, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cdcflow.llm import queries
from cdcflow.sources.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.helpers import read_records
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, collect_by_doc_id

QUERIES = [
    queries.substring_dedup,
    queries.quality_scores,
    queries.suffix_array_dedup,
    queries.language_id,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.exact_dedup,
    queries.line_dedup,
    queries.decontamination,
    queries.minhash_dedup,
]


def make_topic_text(topic, num_words=60):
    """Generate a synthetic text that shares no words with the text of any other topic."""
    return " ".join(
        f"{topic}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(num_words)
    )


def write_corpus(data_dir, docs, labels=(), items=()):
    def write_table(name, rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    int64, string = pa.int64(), pa.string()
    write_table(
        "documents",
        docs,
        doc_id=int64,
        text=string,
        lang=string,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, string),
    )
    write_table(
        "labels",
        labels,
        doc_id=int64,
        quality=pa.int32(),
        toxic=pa.int32(),
        text=string,
    )
    write_table("benchmark", items, item_id=int64, text=string, doc_id=string)
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries.REPEATED_PASSAGES_SQL),
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.minhash_dedup, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, medium_data, query, sql):
    assert_matches_sql(query(spark, medium_data), medium_data, sql)


@pytest.mark.parametrize(
    ("query", "table", "truth", "answer", "fold", "accuracy"),
    [
        (queries.language_id, "documents", "lang", "lang_pred", (2, 4), 0.99),
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5), 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (2, 4), 0.98),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_held_out_accuracy(
    spark, large_data, query, table, truth, answer, fold, accuracy
):
    predictions, (fold_idx, num_folds) = (
        collect_by_doc_id(query(spark, large_data), "held_out", answer),
        fold,
    )
    held_out_ids = {
        doc_id
        for doc_id in predictions
        if zlib.crc32(str(doc_id).encode()) % num_folds == fold_idx
    }
    assert held_out_ids == {
        doc_id for doc_id, (is_held_out, _) in predictions.items() if is_held_out
    }
    rows = [
        row for row in read_records(large_data, table) if row["doc_id"] in held_out_ids
    ]
    assert sum(
        predictions[row["doc_id"]][1] == row[truth] for row in rows
    ) >= accuracy * len(rows)


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_edge_case_rows_and_treats_duplicates_identically(
    spark, tmp_path, query
):
    docs = [(1, make_topic_text("one"), "en")] * 3 + [
        (2, make_topic_text("two"), "de"),
        (2, make_topic_text("other"), None),
    ]
    docs += [
        (None, make_topic_text("two"), "de"),
        (None, None, None),
        (3, "", "en"),
        (4, None, "fr"),
    ]
    docs += [(5, " ".join(f"word{i}" for i in range(200_000)), "en")]
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 1),
        (4, None, None),
        (None, 1, 1),
        (5, 1, 0),
    ]
    data_dir = write_corpus(
        tmp_path, docs, labels, [(None, None), (7, make_topic_text("two", 12))]
    )
    rows = query(spark, data_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc[0] for doc in docs)
    first, *duplicates = (row.asDict() for row in rows if row.doc_id == 1)
    assert (
        duplicates == [first, first] and None not in (first | {"min_edits": 0}).values()
    )
    assert first.get("n_removed", 0) == 0 and first.get("kept", True)


@pytest.mark.filterwarnings(
    "ignore:a class has no labelled example", "ignore:no language was"
)
@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path, []))
    assert result_df.columns[0] == "doc_id" and not result_df.collect()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [3, 4, None]),
        ("exact_dedup", [1, 4, None, None]),
        ("near_dedup", [1, None]),
        ("decontamination", [2, None]),
        ("tokenization", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, dropped):
    rows = [(1, make_topic_text("one"), "en")] * 2 + [
        (2, make_topic_text("two"), None),
        (None, make_topic_text("two"), "en"),
    ]
    rows += [(3, "", "en"), (4, None, "en"), (None, None, None)]
    rows += [(5, " ".join(f"word{i}" for i in range(200_000)), "en")]
    data_dir = write_corpus(
        tmp_path, rows, items=[(None, None), (6, ""), (7, make_topic_text("two", 20))]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    expected_ids = Counter(doc_id for doc_id, *_ in rows) - Counter(dropped)
    assert (
        Counter(row.doc_id for row in result_df.select("doc_id").collect())
        == expected_ids
    )
    assert name == "tokenization" or result_df.dtypes == docs.dtypes


def test_language_filter_does_not_empty_unlabelled_corpus(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        [(1, make_topic_text("one"), None), (2, "12 34", None), (3, None, None)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with pytest.warns(UserWarning, match="no language was learned"):
        filtered_df = corpus_pipeline.language_id(spark, docs, data_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    texts = {
        1: make_topic_text("one"),
        2: "12 34",
        3: None,
        4: make_topic_text("two"),
        5: make_topic_text("two").replace(" ", "  "),
        6: f"{make_topic_text('one')} more",
        7: f"{make_topic_text('three')} {make_topic_text('leak', 20).upper()}",
        None: make_topic_text("four"),
    }
    rows = [(doc_id, texts[doc_id], "en") for doc_id in [*texts, 1, 1]]
    data_dir = write_corpus(tmp_path, rows, items=[(0, make_topic_text("leak", 20))])
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    expected_ids = Counter(doc_id for doc_id, *_ in rows)
    for (name, stage), dropped_ids in zip(
        filter_stages, [[2, 3], [1, 1, 4], [6], [7]], strict=True
    ):
        docs, expected_ids = materialize(
            stage(spark, docs, data_dir), name
        ), expected_ids - Counter(dropped_ids)
        assert (
            docs.dtypes == input_df.dtypes
            and Counter(row.doc_id for row in docs.collect()) == expected_ids
        )
    digests = {
        doc_id: (hashlib.sha256(texts[doc_id].encode()).hexdigest(),)
        for doc_id in expected_ids
    }
    assert (
        collect_by_doc_id(tokenize(spark, docs, data_dir), "decoded_sha256") == digests
    )
