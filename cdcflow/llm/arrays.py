"""NumPy utilities for vectorised processing of a batch of texts as one flat array."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 0x20
# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        offsets = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive values. Only the high bits are well mixed."""
    hashes, width = values.astype(np.uint64), 1
    while width < n:
        step = min(width, n - width)
        combined = hashes[:-step] * pow(GOLDEN, step, 2**64)
        combined += hashes[step:]
        hashes, width = combined, width + step
    hashes *= MIX_FIRST
    return hashes


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Uint64Reader:
    """Reads eight bytes at any offset as a big-endian uint64, preserving lexicographic order."""

    _MASKS = np.array([2**64 - 2 ** (64 - 8 * size) for size in range(9)], np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._numbers = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Read the values at ``starts``, treating bytes at or after ``ends`` as zero."""
        starts = np.minimum(starts, ends)
        return self._numbers[starts] & self._MASKS[np.minimum(ends - starts, 8)]


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte slice of ``data``. Slices must be non-empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    num_chunks = (ends - starts + 7) >> 3
    pos = concat_ranges(0, num_chunks) * 8 + np.repeat(starts, num_chunks)
    end = np.repeat(ends, num_chunks)
    hashes = mix64(
        Uint64Reader(data).read(pos, end) + (end - pos).view(np.uint64) * GOLDEN
    )
    return np.add.reduceat(hashes, sizes_to_offsets(num_chunks)[:-1])


class WordSpans(NamedTuple):
    """Byte spans of words delimited by ASCII whitespace; ``bounds`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        data = texts.values
        in_word = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> RaggedArray:
        return RaggedArray(hash_slices(self.data, self.starts, self.ends), self.bounds)


def folded(texts: Iterable[bytes], digits: bool = True) -> RaggedArray:
    """Return case-folded code points without punctuation, with one space after each word."""
    decoded = [text.decode(errors="replace").casefold() + " " for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    in_word = _word_char_mask(digits).take(code_points)
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    offsets = sizes_to_offsets([len(text) for text in decoded])
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return RaggedArray(
        np.where(in_word, code_points, SPACE)[keep_mask], offsets - dropped_before
    )


def normalize_to_bytes(texts: Iterable[bytes], digits: bool = True) -> RaggedArray:
    """Normalise texts with :func:`folded` and encode the result as UTF-8."""
    rows = [
        row.tobytes().decode("utf-32-le").encode()
        for row in folded(texts, digits).rows()
    ]
    return RaggedArray(
        np.frombuffer(b"".join(rows), np.uint8),
        sizes_to_offsets([len(row) for row in rows]),
    )


@cache
def _word_char_mask(digits: bool) -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.char.isalnum(characters) if digits else np.char.isalpha(characters)
