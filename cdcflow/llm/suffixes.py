"""Deduplicate long byte strings with a distributed suffix sort, keeping the first occurrence.

Only suffixes that may be repeated are sorted (see :mod:`cdcflow.llm.seeds`), and only their first
window is compared. The sort key is the *lead* (the bytes of the window's seed), the offset from
the suffix to that lead, the window's bytes and finally the position in the corpus. Equal windows
end up adjacent as in any suffix array, but consecutive suffixes of a text share their lead, so
they are shuffled as one *passage* instead of one window per suffix.

Sampled suffixes serve as splitters that range-partition the suffixes into similarly sized buckets,
splitting a frequent lead or window across buckets if needed. Each bucket is sorted by multikey
quicksort. A splitter is the last suffix of its bucket, and the next bucket also compares against
it to detect duplicates across the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import Uint64Reader, run_start_mask, concat_ranges, text_bytes
from cdcflow.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    BatchColumns,
    to_keyed_corpus,
    take_doc_keys,
    map_batches,
    map_groups,
    compute_num_splits,
    slice_text_batches,
)
from cdcflow.llm.quicksort import multikey_ranks
from cdcflow.llm.seeds import SeededWindows
from cdcflow.llm.spans import remove_spans, merge_spans_by_row
from cdcflow.sources.scratch import Scratch

SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"
PASSAGE_COLUMNS = [*DOC_KEY, "start", "lead", "passage"]
PASSAGES_PER_BATCH = 50_000
PASSAGES_PER_TASK = 500_000
SUFFIXES_PER_SORT = 400_000
SAMPLES_PER_BUCKET = 32
# Limits on the data collected and broadcast. Beyond them, bucket size grows instead of the count.
MAX_SAMPLES, MAX_BUCKETS = 2**20, 2**17


def remove_repeated_bytes(
    docs: DataFrame, window_bytes: int = 100, bucket_passages: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a window of UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document ID and then by offset, and the first one is kept.
    ``bucket_passages`` sets the bucket size and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``spans`` that were removed
    (half-open, in bytes) and the ``kept`` bytes, which may end mid-character. Nothing is removed
    from a text that is null or shorter than a window. See :mod:`cdcflow.llm` for how edge-case
    rows are handled.
    """
    spark = docs.sparkSession
    corpus = to_keyed_corpus(docs)
    windows = SeededWindows.of(window_bytes)
    with Scratch(spark, "suffixes") as scratch:
        marked = windows.mark_unique(corpus, text_bytes, scratch)
        schema = f"{SPAN_SCHEMA}, lead int, passage binary"
        extracted = scratch.save(
            map_batches(marked, partial(_extract_passages, windows), schema)
        )
        passages = extracted.filter("lead IS NOT NULL").select(*PASSAGE_COLUMNS)

        total = passages.count()
        num_buckets = min(
            MAX_BUCKETS, compute_num_splits(spark, total, bucket_passages)
        )
        num_tasks = min(
            num_buckets, compute_num_splits(spark, total, PASSAGES_PER_TASK)
        )
        splitters = spark.sparkContext.broadcast(
            _sample_splitters(passages, total, windows, num_buckets)
        )
        schema = f"bucket int, {DOC_KEY_SCHEMA}, start long, lead int, passage binary"
        bucketed = map_batches(
            passages, partial(_assign_buckets, windows, splitters), schema
        )
        sort_bucket = partial(_sort_bucket, windows, splitters)
        duplicates = map_groups(bucketed, "bucket", num_tasks, sort_bucket, SPAN_SCHEMA)
        spans = duplicates.union(
            extracted.filter("lead IS NULL").select(*duplicates.columns)
        )
        result = remove_spans(corpus, spans, bytes, b"".join)
        splitters.unpersist()
    return result.withColumnsRenamed({"n_tokens": "n_bytes", "text": "kept"})


class Passages:
    """Runs of suffixes that share a lead. ``lows``, ``highs`` and ``leads`` index into ``data``.

    Adding a passage's ``shift`` converts an offset in ``data`` to an offset in the document.
    """

    def __init__(
        self,
        windows: SeededWindows,
        data: np.ndarray,
        keys: list[np.ndarray],
        shift: np.ndarray,
        positions: tuple[np.ndarray, np.ndarray, np.ndarray],
    ) -> None:
        self.windows = windows
        self.data = data
        self.keys = keys
        self.shift = shift
        self.lows, self.highs, self.leads = positions
        self.text = Uint64Reader(data)
        order = np.lexsort(keys[::-1])
        is_new_doc = run_start_mask(keys[0][order]) | run_start_mask(keys[1][order])
        self._example_of_document = order[is_new_doc]
        self._document = np.empty(len(order), np.int64)
        self._document[order] = np.cumsum(is_new_doc) - 1

    @classmethod
    def of(cls, windows: SeededWindows, batch: pa.RecordBatch) -> Passages:
        data, bounds = text_bytes(batch["passage"])
        lows = bounds[:-1]
        keys = [batch[name].to_numpy() for name in DOC_KEY]
        positions = lows, bounds[1:], lows + batch["lead"].to_numpy()
        return cls(windows, data, keys, batch["start"].to_numpy() - lows, positions)

    def columns(
        self, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> BatchColumns:
        """Return byte ranges of the given passages as :data:`PASSAGE_COLUMNS`."""
        data = memoryview(self.data)
        texts = [
            bytes(data[low:high]) for low, high in zip(lows.tolist(), highs.tolist())
        ]
        keys = (key[rows] for key in self.keys)
        return [*keys, lows + self.shift[rows], self.leads[rows] - lows, texts]

    def spans(
        self, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte ranges of the given passages to merged document spans."""
        shift = self.shift[rows]
        documents, starts, ends = merge_spans_by_row(
            self._document[rows], lows + shift, highs + shift
        )
        return [
            *(key[self._example_of_document[documents]] for key in self.keys),
            starts,
            ends,
        ]

    def lead_keys(self) -> np.ndarray:
        return _as_strings(
            sliding_window_view(self.data, self.windows.seed_length)[self.leads]
        )

    def suffix_keys(self, rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Return byte-string sort keys for the suffixes at the given positions."""
        location = [*(key[rows] for key in self.keys), pos + self.shift[rows]]
        fields = [
            sliding_window_view(self.data, self.windows.seed_length)[self.leads[rows]],
            _sortable_bytes(self.leads[rows] - pos),
            sliding_window_view(self.data, self.windows.length)[pos],
            *map(_sortable_bytes, location),
        ]
        return _as_strings(np.hstack(fields))

    def repeats_whole(self) -> np.ndarray:
        """Flag exact duplicates of an earlier passage. All their suffixes are duplicates too."""
        ranks = multikey_ranks(self.text, self.lows, self.highs, self.highs - self.lows)
        return self._follows_equal(ranks, np.arange(len(ranks)), self.lows)

    def repeated_suffixes(self, rows: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield byte ranges covered by windows that also occur earlier in the given passages."""
        length, seed_length = self.windows
        lead_ranks = multikey_ranks(
            self.text, self.leads[rows], self.leads[rows] + seed_length
        )
        has_shared_lead = np.bincount(lead_ranks)[lead_ranks] > 1
        rows = rows[has_shared_lead]
        lead_ranks = np.unique(lead_ranks[has_shared_lead], return_inverse=True)[1]
        step = min(length, max(1, SUFFIXES_PER_SORT // max(1, len(rows))))
        for min_lead_offset in range(0, length - seed_length + 1, step):
            last = self.leads[rows] - min_lead_offset
            first = np.maximum(last - step + 1, self.lows[rows])
            counts = np.maximum(
                np.minimum(last, self.highs[rows] - length) - first + 1, 0
            )
            suffix_rows = np.repeat(rows, counts)
            pos = concat_ranges(first, counts)
            groups = np.repeat(lead_ranks * step + last, counts) - pos
            ranks = multikey_ranks(self.text, pos, pos + length, groups)
            is_dup = self._follows_equal(ranks, suffix_rows, pos)
            yield merge_spans_by_row(
                suffix_rows[is_dup], pos[is_dup], pos[is_dup] + length
            )

    def _follows_equal(
        self, ranks: np.ndarray, rows: np.ndarray, pos: np.ndarray
    ) -> np.ndarray:
        locations = (self._document[rows] << 32) + pos + self.shift[rows]
        earliest = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(earliest, ranks, locations)
        return locations > earliest[ranks]


class Splitters:
    """Range boundaries spaced evenly over a sorted sample. Bucket ``i`` ends with splitter ``i``."""

    def __init__(
        self, windows: SeededWindows, sample: pa.Table, num_buckets: int
    ) -> None:
        self.rows = None
        self.keys = np.zeros(0, "S1")
        self.leads = np.zeros(0, "S1")
        if len(sample):
            (batch,) = sample.combine_chunks().to_batches()
            suffixes = Passages.of(windows, batch)
            keys = suffixes.suffix_keys(np.arange(len(batch)), suffixes.lows)
            indices = np.argsort(keys)[
                np.unique(np.arange(1, num_buckets) * len(batch) // num_buckets)
            ]
            self.rows = batch.take(indices)
            self.keys = keys[indices]
            self.leads = suffixes.lead_keys()[indices]


def _extract_passages(
    windows: SeededWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    """Yield passages deduplicated per batch. Duplicates are emitted as spans, without bytes."""
    for batch in slice_text_batches(batches, 4 * 1024**2):
        texts = text_bytes(batch["text"])
        for runs in windows.shared_runs(texts, batch["unique"], PASSAGES_PER_BATCH):
            keys = take_doc_keys(batch, runs.row)
            shift = -texts.bounds[runs.row]
            positions = runs.start, runs.end, runs.seed_at
            passages = Passages(windows, texts.values, keys, shift, positions)
            is_dup = passages.repeats_whole()
            dup_rows = np.flatnonzero(is_dup)
            distinct_rows = np.flatnonzero(~is_dup)
            spans = passages.spans(dup_rows, runs.start[dup_rows], runs.end[dup_rows])
            yield [*spans, pa.nulls(len(spans[0])), pa.nulls(len(spans[0]))]
            *location, lead, text = passages.columns(
                distinct_rows, runs.start[distinct_rows], runs.end[distinct_rows]
            )
            yield [*location, pa.nulls(len(distinct_rows)), lead, text]


def _sample_splitters(
    passages: DataFrame, total: int, windows: SeededWindows, num_buckets: int
) -> Splitters:
    fraction = min(MAX_SAMPLES, SAMPLES_PER_BUCKET * num_buckets) / max(total, 1)
    offset = F.pmod(F.hash(*DOC_KEY, "start"), F.length("passage") - windows.length + 1)
    suffix_cols = {
        "start": F.col("start") + offset,
        "lead": F.col("lead") - offset,
        "passage": F.substring("passage", offset + 1, windows.length),
    }
    sample = passages.sample(min(1.0, fraction), seed=0).withColumns(suffix_cols)
    return Splitters(windows, sample.toArrow(), num_buckets)


def _assign_buckets(
    windows: SeededWindows, splitters: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    """Assign passages to buckets. Those sharing a splitter's lead are split at bucket boundaries."""
    for batch in filter(len, batches):
        passages = Passages.of(windows, batch)
        leads = passages.lead_keys()
        buckets = np.searchsorted(splitters.value.leads, leads)
        on_boundary = buckets < np.searchsorted(splitters.value.leads, leads, "right")
        rows = np.flatnonzero(~on_boundary)
        yield [
            buckets[rows],
            *passages.columns(rows, passages.lows[rows], passages.highs[rows]),
        ]

        on_boundary = np.flatnonzero(on_boundary)
        for rows in np.array_split(on_boundary, len(on_boundary) // 2_000 + 1):
            counts = passages.highs[rows] - passages.lows[rows] - windows.length + 1
            rows, pos = np.repeat(rows, counts), concat_ranges(
                passages.lows[rows], counts
            )
            buckets = np.searchsorted(
                splitters.value.keys, passages.suffix_keys(rows, pos)
            )
            is_start = run_start_mask(rows) | run_start_mask(buckets)
            highs = pos[np.roll(is_start, -1)] + windows.length
            yield [
                buckets[is_start],
                *passages.columns(rows[is_start], pos[is_start], highs),
            ]


def _sort_bucket(
    windows: SeededWindows, splitters: Broadcast, bucket: pa.RecordBatch
) -> BatchColumns:
    """Return spans of windows that repeat an earlier one in the bucket or the previous splitter."""
    bucket_id = bucket["bucket"][0].as_py()
    bucket = bucket.select(PASSAGE_COLUMNS)
    if bucket_id:
        boundary = splitters.value.rows.slice(bucket_id - 1, 1)
        bucket = pa.concat_batches([boundary.cast(bucket.schema), bucket])
    passages = Passages.of(windows, bucket)
    is_dup = passages.repeats_whole()
    full_matches = [
        np.flatnonzero(is_dup),
        passages.lows[is_dup],
        passages.highs[is_dup],
    ]
    partial_matches = passages.repeated_suffixes(np.flatnonzero(~is_dup))
    return passages.spans(*np.concatenate([full_matches, *partial_matches], axis=1))


def _sortable_bytes(numbers: np.ndarray) -> np.ndarray:
    return (numbers.view(np.uint64) ^ 2**63).astype(">u8").view(np.uint8).reshape(-1, 8)


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()
