"""Minimizer-based pruning of unique windows in a corpus, without shuffling every window.

A window's *seed* is its minimizer: the n-gram inside it with the smallest hash. Equal windows have
equal seeds, so a window whose seed occurs once in the corpus is unique. Consecutive windows
usually share a seed and form a *run*, and only one small row per run is shuffled. A hash collision
can keep a unique run as a candidate, but never prunes a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    run_start_mask,
    hash_ngrams,
    concat_ranges,
)
from cdcflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    BatchColumns,
    take_doc_keys,
    map_batches,
    slice_text_batches,
)
from cdcflow.sources.scratch import Scratch

# Number of windows hashed at a time, small enough to fit in the CPU cache.
TILE = 2**15
# The low bits of a hash are replaced with its position, so the minimum also gives the argmin.
POSITION_MASK = np.uint64(2**24 - 1)


class WindowRuns(NamedTuple):
    """Runs of windows in a batch. Positions are token offsets from the start of the batch."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seed_at: np.ndarray
    seed: np.ndarray

    def pick(self, selector: np.ndarray | slice) -> WindowRuns:
        return WindowRuns(*(column[selector] for column in self))


class SeededWindows(NamedTuple):
    """Sliding windows of ``length`` tokens, with seeds of ``seed_length`` tokens."""

    length: int
    seed_length: int

    @classmethod
    def of(cls, length: int) -> SeededWindows:
        """Use seeds a third of the window length, which keeps chance matches rare and runs long."""
        if length < 1:
            raise ValueError("a window needs at least one token")
        return cls(length, -(-length // 3))

    def runs(self, tokens: RaggedArray) -> WindowRuns:
        """Return each row's runs in order. A row's runs depend only on its own tokens."""
        run_starts, seed_pos, seeds = self._seed_changes(tokens.values)
        lows = tokens.bounds[:-1]
        highs = tokens.bounds[1:] - self.length + 1
        first_run = np.searchsorted(run_starts, lows, "right") - 1
        counts = np.where(
            highs > lows, np.searchsorted(run_starts, highs) - first_run, 0
        )
        run = concat_ranges(first_run, counts)
        row = np.repeat(np.arange(len(counts)), counts)
        stops = np.minimum(
            np.append(run_starts, len(tokens.values))[run + 1], highs[row]
        )
        start = np.maximum(run_starts[run], lows[row])
        end = stops + self.length - 1
        return WindowRuns(
            row, run - first_run[row], start, end, seed_pos[run], seeds[run]
        )

    def mark_unique(
        self,
        corpus: DataFrame,
        tokenize: Callable[[pa.Array], RaggedArray],
        scratch: Scratch,
    ) -> DataFrame:
        """Add ``unique`` to a keyed corpus: a bitmap of the runs whose seed occurs only once.

        The count aggregation also keeps each unique seed's location, which avoids a join on seed.
        Partial aggregation reduces a frequent seed to one row per task before the shuffle.
        """

        def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            for batch in slice_text_batches(batches):
                runs = self.runs(tokenize(batch["text"]))
                yield [*take_doc_keys(batch, runs.row), runs.number, runs.seed]

        bitmaps = (
            map_batches(
                corpus, extract_seeds, f"{DOC_KEY_SCHEMA}, number int, seed long"
            )
            .groupBy("seed")
            .agg(
                F.count("*").alias("runs"),
                *(F.min(c).alias(c) for c in (*DOC_KEY, "number")),
            )
            .filter("runs = 1")
            .groupBy(*DOC_KEY, F.shiftright("number", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, number % 64))").alias("bits"))
            .groupBy(*DOC_KEY)
            .agg(F.collect_list(F.struct("word", "bits")).alias("unique"))
        )
        return corpus.join(scratch.save(bitmaps), DOC_KEY, "left")

    def shared_runs(
        self, tokens: RaggedArray, unique: pa.Array, batch_size: int
    ) -> Iterator[WindowRuns]:
        """Yield the runs not marked by :meth:`mark_unique`, in batches of up to ``batch_size``."""
        runs = self.runs(tokens)
        offsets = sizes_to_offsets(
            (np.bincount(runs.row, minlength=len(unique)) + 63) >> 6
        )
        row_offsets = np.repeat(
            offsets[:-1], pc.list_value_length(unique).fill_null(0).to_numpy()
        )
        word_indices, bits = (
            column.to_numpy() for column in unique.flatten().flatten()
        )
        bitmap = np.zeros(offsets[-1], np.int64)
        bitmap[row_offsets + word_indices] = bits
        unique_bits = bitmap[offsets[runs.row] + (runs.number >> 6)] >> (
            runs.number & 63
        )
        candidates = runs.pick(unique_bits & 1 == 0)
        for start in range(0, len(candidates.row), batch_size):
            yield candidates.pick(slice(start, start + batch_size))

    def _seed_changes(self, values: np.ndarray) -> np.ndarray:
        """Return the window offsets where the seed changes, with the seed positions and hashes."""
        chunks = [np.zeros((3, 0), np.int64)]
        prev_seed_pos = -1
        for offset in range(0, len(values) - self.length + 1, TILE):
            hashes = hash_ngrams(
                values[offset : offset + TILE + self.length - 1], self.seed_length
            )
            packed = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
            minima = _sliding_minimum(packed, self.length - self.seed_length + 1)
            starts = np.flatnonzero(run_start_mask(minima))
            seed_pos = (minima[starts] & POSITION_MASK).view(np.int64)
            changes = np.stack(
                [starts + offset, seed_pos + offset, hashes[seed_pos].view(np.int64)]
            )
            chunks.append(changes[:, changes[1] != prev_seed_pos])
            prev_seed_pos = changes[1, -1]
        return np.concatenate(chunks, axis=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
