"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from cdcflow.llm.arrays import sizes_to_offsets, to_list_array
from cdcflow.llm.corpus import BatchColumns, map_batches, map_texts, select_texts

# Pre-tokenisation pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No piece spans a transition from non-whitespace to whitespace, and only whitespace matches use
# lookahead. Splitting the text at such a boundary therefore does not change pre-tokenisation.
SAFE_BOUNDARY = regex.compile(r"(?<=\S)[ \t\r\n]")
MAX_RANK_FILE_BYTES = 64 * 1024**2


class Vocabulary:
    """BPE ranks from a ``.tiktoken`` file. Its content is broadcast, so executors need no copy.

    Long texts are encoded in chunks of about ``chunk_chars`` characters; output is unaffected.
    """

    def __init__(self, path: str | os.PathLike, chunk_chars: int = 20_000) -> None:
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to be broadcast as a rank file")
        self._rank_file = Path(path).read_bytes()
        self.chunk_chars = chunk_chars

    @classmethod
    def named(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load ``<name>.tiktoken`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"]) / f"{name}.tiktoken")

    def __getstate__(self) -> dict:
        return {"_rank_file": self._rank_file, "chunk_chars": self.chunk_chars}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a column of UTF-8 bytes into lists of token ids."""
        encoded = [
            self._encode_text(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        ids = np.concatenate(encoded).view(np.int32)
        return to_list_array(ids, sizes_to_offsets([len(row) for row in encoded]))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token ids into raw bytes. A list with an invalid id decodes to null."""
        ids = token_ids.flatten()
        sizes = pc.list_value_length(token_ids).fill_null(0)
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_vocab, ids, None))
        return pc.binary_join(
            to_list_array(tokens, sizes_to_offsets(sizes.to_numpy())), b""
        )

    def _encode_text(self, text: str) -> np.ndarray:
        ids, start = [np.zeros(0, np.uint32)], 0
        while start < len(text):
            boundary = SAFE_BOUNDARY.search(text, start + self.chunk_chars)
            end = boundary.start() if boundary else len(text)
            ids += self._encode_chunk(text[start:end])
            start = end
        return np.concatenate(ids)

    def _encode_chunk(self, chunk: str) -> Iterator[np.ndarray]:
        """Encode a chunk, isolating long whitespace runs that overflow tiktoken's regex stack."""
        start = 0
        if len(chunk) > 2 * self.chunk_chars:
            for match in regex.finditer(r"\s+(?!\S)", chunk):
                if len(match[0]) > self.chunk_chars:
                    yield self._by_pattern.encode_to_numpy(chunk[start : match.start()])
                    yield self._as_one_piece.encode_to_numpy(match[0])
                    start = match.end()
        yield self._by_pattern.encode_to_numpy(chunk[start:])

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = (line.split() for line in self._rank_file.splitlines() if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _as_one_piece(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenise each document without a shuffle, returning ``doc_id`` and ``token_ids``.

    Special-token strings are encoded as ordinary text. Null or empty text produces no tokens, and
    invalid UTF-8 is replaced with U+FFFD. ``decode_again`` adds the round-tripped ``decoded`` bytes
    in the same pass. See :mod:`cdcflow.llm` for edge cases.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        ids = broadcast_vocab.value.encode(batch["text"])
        return [ids, broadcast_vocab.value.decode(ids)] if decode_again else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if decode_again else "")
    return map_texts(select_texts(docs), encode_batch, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` bytes that may end mid-character.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        return (
            [batch["doc_id"], broadcast_vocab.value.decode(batch["token_ids"])]
            for batch in batches
        )

    schema = (
        f"doc_id {encoded_df.schema['doc_id'].dataType.simpleString()}, decoded binary"
    )
    return map_batches(encoded_df.select("doc_id", "token_ids"), decode_batches, schema)
