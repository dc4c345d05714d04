"""Tests that chunked BPE encoding matches tiktoken on unchunked text and round-trips exactly."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from cdcflow.llm import bpe
from cdcflow.llm.queries import VOCABULARY
from cdcflow.sources.frames import create_local_df
from tests.llm.corpora import collect_by_doc_id, documents, make_repetitive_corpus


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"]) / f"{VOCABULARY}.tiktoken"


@pytest.fixture(scope="module")
def whole(rank_file):
    pairs = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("chunk_chars", [1, 3, 10])
def test_chunked_encoding_matches_unchunked_encoding(rank_file, whole, chunk_chars):
    rng = random.Random(chunk_chars)
    fragments = [
        *"  \n\n\t\r\xa0\x1c\x85 'sé日😀1.",
        "'ll",
        "the",
        " " * 12,
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    encoded = bpe.Vocabulary(rank_file, chunk_chars).encode(
        pa.array(texts, pa.binary())
    )
    assert encoded.to_pylist() == [whole.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("unit", [" ", "a", "ab "])
def test_very_long_texts_round_trip(rank_file, unit):
    vocabulary = bpe.Vocabulary(rank_file)
    texts = pa.array([f"{unit * 1_100_000}x".encode()])
    assert vocabulary.decode(vocabulary.encode(texts)) == texts


def test_documents_are_encoded_and_decoded(spark, rank_file, whole):
    corpus = make_repetitive_corpus(1)
    vocabulary = bpe.Vocabulary(rank_file)
    encoded_df = bpe.encode(documents(spark, corpus.items()), vocabulary)
    texts = {doc_id: text or "" for doc_id, text in corpus.items()}
    assert collect_by_doc_id(encoded_df, "token_ids") == {
        i: (whole.encode_ordinary(t),) for i, t in texts.items()
    }
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert collect_by_doc_id(decoded_df, "decoded") == {
        i: (text.encode(),) for i, text in texts.items()
    }


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, rank_file, whole):
    token_id_lists = [
        [whole.encode_single_token(b"\xe6")],
        None,
        [1, None],
        [-1],
        [10**6],
    ]
    encoded_df = create_local_df(
        spark, enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    actual = collect_by_doc_id(
        bpe.decode(encoded_df, bpe.Vocabulary(rank_file)), "decoded"
    )
    assert [actual[doc_id][0] for doc_id in range(5)] == [
        b"\xe6",
        b"",
        None,
        None,
        None,
    ]
