"""Benchmark contamination detection using approximate string matching.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` character q-grams with the matching text, all on ``k + 1`` adjacent
diagonals. Shared q-grams are counted in overlapping diagonal bands for every sliding window of a
benchmark item, and only windows that reach this threshold are aligned. The filter has no false
negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    distinct,
    run_start_mask,
    folded,
    hash_ngrams,
    merge_intervals,
    concat_ranges,
)
from cdcflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    BatchColumns,
    to_keyed_corpus,
    take_doc_keys,
    map_batches,
    slice_text_batches,
    select_texts,
    exclude_documents,
)
from cdcflow.sources.frames import create_local_df
from cdcflow.sources.scratch import Scratch, materialize

# Characters per search tile, and the q-gram hit count above which a tile is split in half.
TILE_CHARS, TILE_HITS = 2**16, 2**21
WINDOWS_AT_A_TIME = 2**17
WINDOWS_PER_ALIGNMENT = 2048
# Long items are indexed in sections, each covering this many window start offsets.
SECTION_OFFSETS = 2048


class MatchThresholds(NamedTuple):
    """Thresholds for a contamination match. Case, punctuation and spacing are ignored.

    A document matches an item if it contains any ``excerpt_chars`` or ``passage_chars`` window of
    it; an item shorter than a window is matched in full. A window allows ``error_rate`` edits per
    character, capped so that the q-gram lemma still guarantees a shared q-gram. The short window
    detects brief quotes, and the long window tolerates clustered edits. Items shorter than
    ``min_chars`` are not evidence of contamination and are skipped.
    """

    error_rate: float = 0.1
    q: int = 7
    passage_chars: int = 120
    min_chars: int = 24
    excerpt_chars: int = 64

    @property
    def windows(self) -> tuple[int, int]:
        return self.excerpt_chars, self.passage_chars

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        edit_budget = np.floor(length * self.error_rate + 1e-9).astype(int)
        return np.minimum(edit_budget, length // self.q - 1)

    def sections(self, item: np.ndarray) -> Iterator[np.ndarray]:
        """Split an item into overlapping sections so that every window fits entirely in one."""
        overlap = max(self.windows) - 1
        if len(item) >= max(self.min_chars, self.q):
            for start in range(0, max(1, len(item) - overlap), SECTION_OFFSETS):
                yield item[start : start + SECTION_OFFSETS + overlap]


class PassageIndex:
    """An inverted q-gram index over passages, each given as the bytes of its uint32 code points.

    Passages are matched in full, or by sliding windows if ``window_sizes`` is given.
    """

    def __init__(
        self,
        passages: Sequence[bytes],
        tolerance: MatchThresholds,
        window_sizes: Sequence[int] = (),
    ) -> None:
        self.q, self.edits = tolerance.q, tolerance.edits
        self.lengths = np.array([len(passage) // 4 for passage in passages])
        self.windows = np.minimum.outer(
            window_sizes or [self.lengths.max()], self.lengths
        )
        self.needed = self.windows + 1 - self.q * (self.edits(self.windows) + 1)
        self.least_needed = self.needed.min(axis=0)
        self.longest, self.step = self.windows.max(), self.edits(self.windows).max() + 1
        self.points = np.frombuffer(b"".join(passages), np.uint32)
        self.bounds = sizes_to_offsets(self.lengths)

        # A location packs (passage, band, offset within the passage) into one integer.
        self.offset_bits = int(self.lengths.max() + self.longest).bit_length()
        self.band_bits = 62 - self.offset_bits - len(passages).bit_length()
        qgram_counts = self.lengths - self.q + 1
        self.slot_bits = min(24, int(qgram_counts.sum()).bit_length() + 5)
        slots = self._slots(self.points)[concat_ranges(self.bounds[:-1], qgram_counts)]
        order = np.argsort(slots)
        self.directory = sizes_to_offsets(
            np.bincount(slots, minlength=2**self.slot_bits)
        ).astype(np.int32)
        self.used = np.diff(self.directory) > 0
        self.passage_of = np.repeat(np.arange(len(passages)), qgram_counts)[order]
        self.offset_of = concat_ranges(0, qgram_counts)[order]

    def search(self, texts: RaggedArray) -> np.ndarray:
        """Return (text index, passage index, edit distance) matches, including each pair's best."""
        # Pad between texts by one alignment band width, so that a band covers only one text.
        gap = 4 * self.step
        margin = self.lengths.max() + gap
        starts = margin + sizes_to_offsets(texts.sizes + gap)
        buffer = np.zeros(starts[-1] + margin, np.uint32)
        for start, text in zip(starts.tolist(), texts.rows()):
            buffer[start : start + len(text)] = text

        matches, pending, boundaries = (
            [np.zeros((3, 0), np.int64)],
            [],
            starts[1:] - gap // 2,
        )
        for tile_start in range(0, starts[-1], TILE_CHARS):
            for locations in self._shared(buffer, tile_start, TILE_CHARS):
                pending.extend(self._candidates(locations))
                if (
                    sum(candidates.shape[1] for candidates in pending)
                    >= WINDOWS_AT_A_TIME
                ):
                    matches.append(
                        self._closest(buffer, boundaries, np.hstack(pending))
                    )
                    pending = []
        if pending:
            matches.append(self._closest(buffer, boundaries, np.hstack(pending)))
        return np.hstack(matches)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (hash_ngrams(code_points, self.q) >> (64 - self.slot_bits)).view(
            np.int64
        )

    def _split(
        self, locations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        band_keys, offsets = np.divmod(locations, 2**self.offset_bits)
        return *np.divmod(band_keys, 2**self.band_bits), offsets

    def _shared(
        self, buffer: np.ndarray, start: int, size: int
    ) -> Iterator[np.ndarray]:
        """Yield sorted locations of a tile's q-gram hits, in bands with enough hits for a match.

        Band ``b`` covers the ``2 * step`` diagonals starting at ``b * step``.
        """
        slots = self._slots(buffer[start : start + size + self.longest + self.step])
        positions = np.flatnonzero(self.used.take(slots))
        posting_starts = self.directory.take(slots[positions])
        posting_counts = self.directory.take(slots[positions] + 1) - posting_starts
        if posting_counts.sum() > TILE_HITS and size > self.longest:
            for tile_start in (start, start + size // 2):
                yield from self._shared(buffer, tile_start, size // 2)
            return
        hits = concat_ranges(posting_starts, posting_counts)
        offsets = self.offset_of.take(hits)
        diagonals = np.repeat(positions + start, posting_counts) - offsets
        half_bands = (self.passage_of.take(hits) << self.band_bits) + diagonals.clip(
            0
        ) // self.step
        locations = np.sort((half_bands << self.offset_bits) + offsets)
        half_bands = locations >> self.offset_bits
        run_starts = np.flatnonzero(run_start_mask(half_bands))
        half_bands, hit_counts = half_bands[run_starts], np.diff(
            run_starts, append=len(half_bands)
        )
        hit_counts[:-1] += hit_counts[1:] * (np.diff(half_bands) == 1)
        if len(
            eligible := np.flatnonzero(
                hit_counts >= self.least_needed[half_bands >> self.band_bits]
            )
        ):
            offsets = (
                locations[concat_ranges(run_starts[eligible], hit_counts[eligible])]
                % 2**self.offset_bits
            )
            yield distinct(
                np.repeat(
                    half_bands[eligible] << self.offset_bits, hit_counts[eligible]
                )
                + offsets
            )

    def _candidates(self, locations: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the location, length and edit distance lower bound of windows with enough hits."""
        passages, _, offsets = self._split(locations)
        origins = locations - offsets
        for window_sizes, min_hits in zip(self.windows, self.needed):
            # Windows containing a hit and the next min_hits - 1 hits form a contiguous range.
            lengths = window_sizes[passages]
            last_hits = np.arange(len(locations)) + min_hits[passages] - 1
            lower = np.maximum(
                locations.take(last_hits, mode="clip") + self.q - lengths, origins
            )
            upper = (
                np.minimum(locations, origins + self.lengths[passages] - lengths) + 1
            )
            is_valid = (last_hits < len(locations)) & (lower < upper)
            lower, upper = merge_intervals(lower[is_valid], upper[is_valid])
            starts = concat_ranges(lower, upper - lower)
            lengths = window_sizes[self._split(starts)[0]]
            qgram_counts = lengths - self.q + 1
            hit_counts = np.searchsorted(
                locations, starts + qgram_counts
            ) - np.searchsorted(locations, starts)
            yield np.stack([starts, lengths, -((hit_counts - qgram_counts) // self.q)])

    def _closest(
        self, buffer: np.ndarray, boundaries: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the text index, passage index and minimum edit distance of each matching pair.

        For each (text, passage) pair, windows with the smallest lower bound are aligned first.
        The rest are pruned once the q-gram lemma shows that they cannot improve the distance.
        """
        locations, lengths, lower_bounds = candidates
        passages, bands, offsets = self._split(locations)
        window_starts = self.bounds[passages] + offsets
        band_starts = (bands - 1) * self.step + offsets
        rows = np.searchsorted(boundaries, band_starts + 2 * self.step + lengths // 2)
        pairs, pair_ids = np.unique(
            rows * len(self.lengths) + passages, return_inverse=True
        )
        min_edits = np.full(len(pairs), self.step)
        pending = np.lexsort((lower_bounds, pair_ids))
        top_k = 1
        while len(pending):
            in_top_k = concat_ranges(0, np.bincount(pair_ids[pending])) < top_k
            selected = pending[in_top_k]
            pending = pending[~in_top_k]
            top_k = 16 * top_k
            for start in range(0, len(selected), WINDOWS_PER_ALIGNMENT):
                batch = selected[start : start + WINDOWS_PER_ALIGNMENT]
                distances = self._align(
                    buffer, window_starts[batch], lengths[batch], band_starts[batch]
                )
                is_match = distances <= self.edits(lengths[batch])
                np.minimum.at(min_edits, pair_ids[batch[is_match]], distances[is_match])
            pending = pending[lower_bounds[pending] < min_edits[pair_ids[pending]]]
        return np.stack([*np.divmod(pairs, len(self.lengths)), min_edits])[
            :, min_edits < self.step
        ]

    def _align(
        self,
        buffer: np.ndarray,
        window_starts: np.ndarray,
        lengths: np.ndarray,
        band_starts: np.ndarray,
    ) -> np.ndarray:
        """Compute the minimum banded edit distance of each window.

        The band is widened by one step on each side to allow for edits outside the shared q-grams.
        """
        width, max_length = 4 * self.step, lengths.max()
        band_starts = band_starts.clip(0, len(buffer) - max_length - width)
        text = sliding_window_view(buffer, max_length + width)[band_starts].T.copy()
        gap_costs = np.arange(width, dtype=np.int16)[:, None]
        costs, final_costs = np.zeros((2, width, len(window_starts)), np.int16)
        for row in range(max_length):
            next_costs = costs + (
                text[row : row + width]
                != self.points.take(window_starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = _running_minimum(next_costs - gap_costs, self.step) + gap_costs
            final_costs[:, lengths == row + 1] = costs[:, lengths == row + 1]
        return final_costs.min(axis=0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchThresholds = MatchThresholds(),
    block_passages: int = 8192,
) -> DataFrame:
    """Search every document for every item (``item_id``, ``text``) of a benchmark.

    The benchmark is broadcast in blocks sized for about ``block_passages`` passages, with one scan
    of the documents per block. Null texts on either side never match.

    Returns ``doc_id``, ``contaminated``, the sorted matching ``item_ids``, and ``min_edits`` (the
    edit distance of the best window, or null). See :mod:`cdcflow.llm` for edge cases.
    """
    matches = _find_benchmark_matches(docs, benchmark, tolerance, block_passages)
    return (
        to_keyed_corpus(docs)
        .join(matches, DOC_KEY, "left")
        .select(
            "doc_id",
            F.col("min_edits").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "min_edits",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchThresholds = MatchThresholds(),
    block_passages: int = 8192,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, _find_benchmark_matches(docs, benchmark, tolerance, block_passages)
    )


class _PassageBlock:
    """A broadcast block of passages. Each worker builds the index once, on first use."""

    def __init__(self, passages: pa.Table, tolerance: MatchThresholds) -> None:
        self.passages = passages
        self.tolerance = tolerance

    @cached_property
    def index(self) -> PassageIndex:
        passages = self.passages["passage"].to_pylist()
        return PassageIndex(passages, self.tolerance, self.tolerance.windows)

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[BatchColumns]:
        item_ids = self.passages["item_id"].combine_chunks()
        for batch in slice_text_batches(batches):
            rows, passages, distances = self.index.search(
                folded(batch["text"].to_pylist())
            )
            yield [*take_doc_keys(batch, rows), item_ids.take(passages), distances]


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchThresholds,
    block_passages: int,
) -> DataFrame:
    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slice_text_batches(batches):
            items = (row[:-1] for row in folded(batch["text"].to_pylist()).rows())
            item_sections = [
                [s.tobytes() for s in tolerance.sections(item)] for item in items
            ]
            rows = np.repeat(
                np.arange(len(batch)), [len(sections) for sections in item_sections]
            )
            yield [
                batch["doc_id"].take(rows),
                [s for sections in item_sections for s in sections],
            ]

    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = select_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
    schema = f"{DOC_KEY_SCHEMA}, item_id {id_type}, edits int"
    with Scratch(spark, "contamination") as scratch:
        passages = map_batches(
            items, split_items, f"item_id {id_type}, passage binary"
        ).distinct()
        passages, match_dfs = scratch.save(passages), [
            create_local_df(spark, [], schema)
        ]
        weight = F.greatest(
            F.length("passage") / (4 * tolerance.passage_chars), F.lit(1)
        )
        num_blocks = (
            passages.select(F.ceil(F.sum(weight) / block_passages)).first()[0] or 0
        )
        for block_id in range(num_blocks):
            in_block = (
                F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_blocks)) == block_id
            )
            if len(block_table := passages.filter(in_block).toArrow()):
                block = spark.sparkContext.broadcast(
                    _PassageBlock(block_table, tolerance)
                )
                matches = map_batches(
                    to_keyed_corpus(docs),
                    lambda batches: block.value.search(batches),
                    schema,
                )
                match_dfs.append(scratch.save(matches))
                block.unpersist()
        matches_by_doc = reduce(DataFrame.union, match_dfs).groupBy(*DOC_KEY)
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        return materialize(
            matches_by_doc.agg(item_ids, F.min("edits").alias("min_edits")), "leaks"
        )


def _running_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an in-place rolling minimum over at least ``window_size`` trailing rows."""
    width = 1
    while width < window_size:
        values[width:] = np.minimum(values[width:], values[:-width])
        width *= 2
    return values
