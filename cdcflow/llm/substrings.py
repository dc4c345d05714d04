"""Remove repeated word sequences using relative Lempel-Ziv factorization.

The corpus serves as its own reference. Documents are split into overlapping passages, one per run
of windows with a common seed (see :mod:`cdcflow.llm.seeds`), and the distinct passages are
hash-partitioned by seed into reference blocks. Every occurrence of a window is therefore in the
same block, so a passage only needs to be factorized against its own block.

Each block is indexed by a suffix array, and its passages are factorized greedily against it. A
greedy factor can hide a match that starts inside it and extends past its end, so the windows that
cross each factor's end are looked up as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
)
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
from cdcflow.llm.seeds import SeededWindows
from cdcflow.llm.spans import remove_spans, merge_spans_by_row
from cdcflow.operators.joins import salted_join
from cdcflow.sources.scratch import Scratch

PASSAGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int, seed long, passage binary"
PASSAGES_PER_BATCH = 20_000
PASSAGES_PER_TASK = 500_000


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, block_passages: int = 4_000
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, so no tie-breaking is needed. Words are split on ASCII whitespace
    and compared exactly. ``block_passages`` sets the reference block size and does not affect
    the result.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (half-open, in words)
    and ``text``, the remaining words joined by single spaces. Nothing is removed from a text that
    is null or shorter than a window. See :mod:`cdcflow.llm` for how edge-case rows are handled.
    """
    spark = docs.sparkSession
    corpus = to_keyed_corpus(docs)
    windows = SeededWindows.of(window_words)
    with Scratch(spark, "substrings") as scratch:
        marked = windows.mark_unique(corpus, _word_hashes, scratch)
        extracted = map_batches(
            marked, partial(_extract_passages, windows), PASSAGE_SCHEMA
        )
        passages = _split_hot_seeds(
            scratch.save(extracted), window_words, block_passages, scratch
        )

        location_hash = F.xxhash64(*DOC_KEY, "start")
        total = passages.count()
        num_blocks, num_tasks = (
            compute_num_splits(spark, total, size)
            for size in (block_passages, PASSAGES_PER_TASK)
        )
        reference = (
            passages.groupBy("seed", "passage_id", "passage")
            .agg((F.min(location_hash) != F.max(location_hash)).alias("repeated"))
            .withColumn(
                "block", F.pmod(F.xxhash64("seed"), F.lit(num_blocks)).cast("int")
            )
        )
        factorize = partial(_factorize_block, window_words)
        schema = "seed long, passage_id long, first int, last int"
        factors = scratch.save(
            map_groups(reference, "block", num_tasks, factorize, schema)
        )
        spans = salted_join(
            passages, factors, ["seed", "passage_id"], "inner"
        ).selectExpr(*DOC_KEY, "start + first AS start", "start + last AS end")
        result = remove_spans(
            corpus, spans, bytes.split, lambda segments: b" ".join(chain(*segments))
        )
    return result.withColumnRenamed("n_tokens", "n_words").withColumn(
        "text", F.col("text").cast("string")
    )


class ReferenceBlock:
    """A suffix array over passages of positive word IDs, omitting suffixes shorter than a window."""

    def __init__(self, passages: RaggedArray, window: int) -> None:
        sizes = passages.sizes
        max_size = passages.sizes.max()
        self.window = window
        self.starts = sizes_to_offsets(sizes + 1)[:-1]
        self.ends = self.starts + sizes
        words = np.zeros(self.ends[-1] + max_size + 1, np.int32)
        words[concat_ranges(self.starts, sizes)] = passages.values
        self._suffixes = sliding_window_view(words, max_size + 1)
        suffix_starts = concat_ranges(self.starts, sizes - window + 1)
        keys = (
            self._suffixes[suffix_starts]
            .view(f"S{words.itemsize * (max_size + 1)}")
            .ravel()
        )
        # The last position is padding that matches nothing. Use it as a sentinel at both ends.
        self._sorted = np.pad(
            suffix_starts[np.argsort(keys)], 1, constant_values=self.ends[-1]
        )
        self._rank = np.zeros(len(words), np.int64)
        self._rank[self._sorted] = np.arange(len(self._sorted))

    def longest_match(self, rows: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        suffixes = self._suffixes[pos]
        rank = self._rank[pos]
        lengths = []
        for neighbour in (self._sorted[rank - 1], self._sorted[rank + 1]):
            mismatches = suffixes != self._suffixes[neighbour]
            mismatches[:, -1] = True
            lengths.append(mismatches.argmax(axis=1))
        return np.minimum(np.maximum(*lengths), self.ends[rows] - pos)

    def long_factors(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return the passage index, start and end of merged matches at least one window long.

        The loop is vectorized: each iteration advances every unfinished passage.
        """
        matches, pos = [], self.starts[rows]
        while len(rows):
            lengths = self.longest_match(rows, pos)
            is_long = lengths >= self.window
            factors = np.stack([rows, pos, pos + lengths])[:, is_long]
            matches += [factors, self._crossing(factors[0], factors[2])]
            pos = pos + np.where(is_long, lengths, 1)
            unfinished = pos + self.window <= self.ends[rows]
            rows, pos = rows[unfinished], pos[unfinished]
        rows, starts, ends = np.concatenate(matches, axis=1)
        return merge_spans_by_row(
            rows, starts - self.starts[rows], ends - self.starts[rows]
        )

    def _crossing(self, rows: np.ndarray, factor_ends: np.ndarray) -> np.ndarray:
        """Return matches at least one window long whose first window crosses a factor's end."""
        counts = np.minimum(self.window - 1, self.ends[rows] - factor_ends)
        rows = np.repeat(rows, counts)
        pos = concat_ranges(factor_ends - self.window + 1, counts)
        lengths = self.longest_match(rows, pos)
        return np.stack([rows, pos, pos + lengths])[:, lengths >= self.window]


def _word_hashes(texts: pa.Array) -> RaggedArray:
    return WordSpans.of(text_bytes(texts)).hashes()


def _extract_passages(
    windows: SeededWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    for batch in slice_text_batches(batches):
        words = WordSpans.of(text_bytes(batch["text"]))
        data = words.data.tobytes()
        for runs in windows.shared_runs(
            words.hashes(), batch["unique"], PASSAGES_PER_BATCH
        ):
            byte_ranges = zip(
                words.starts[runs.start].tolist(), words.ends[runs.end - 1].tolist()
            )
            yield [
                *take_doc_keys(batch, runs.row),
                runs.start - words.bounds[runs.row],
                runs.end - runs.start - windows.length + 1,
                runs.seed,
                [b" ".join(data[start:end].split()) for start, end in byte_ranges],
            ]


def _split_hot_seeds(
    passages: DataFrame, window: int, limit: int, scratch: Scratch
) -> DataFrame:
    """Split hot seeds (those with more than ``limit`` distinct passages) and add ``passage_id``.

    A hot seed's passages are exploded into single windows, each using its own hash as the seed.
    """
    distinct_count = F.count_distinct(F.xxhash64("passage")).alias("variety")
    hot_seeds = scratch.save(
        passages.groupBy("seed").agg(distinct_count).filter(F.col("variety") > limit)
    )
    if not hot_seeds.isEmpty():
        prefix_sql = f"substring_index(string(passage), ' ', skipped + {window})"
        window_text = F.substring_index(F.expr(prefix_sql), " ", -window).cast("binary")
        is_hot = F.col("variety").isNotNull()
        num_splits = F.when(is_hot, F.col("windows")).otherwise(1)
        passages = scratch.save(
            salted_join(passages, hot_seeds, ["seed"], "left")
            .withColumn("skipped", F.explode(F.sequence(F.lit(0), num_splits - 1)))
            .select(
                *DOC_KEY,
                (F.col("start") + F.col("skipped")).alias("start"),
                F.when(is_hot, F.xxhash64(window_text))
                .otherwise(F.col("seed"))
                .alias("seed"),
                F.when(is_hot, window_text)
                .otherwise(F.col("passage"))
                .alias("passage"),
            )
        )
    return passages.withColumn("passage_id", F.xxhash64("passage"))


def _factorize_block(window: int, block: pa.RecordBatch) -> BatchColumns:
    """Factorize a block's passages. Repeated passages are indexed twice so they match in full."""
    words = pc.split_pattern(block["passage"], " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
    sizes = pc.list_value_length(words).to_numpy()
    block_rows = np.arange(len(block))
    ref_rows = np.concatenate(
        [block_rows, block_rows[block["repeated"].to_numpy(zero_copy_only=False)]]
    )
    values = word_ids[concat_ranges(sizes_to_offsets(sizes)[ref_rows], sizes[ref_rows])]
    reference = ReferenceBlock(
        RaggedArray(values, sizes_to_offsets(sizes[ref_rows])), window
    )
    rows, starts, ends = reference.long_factors(block_rows)
    return [block["seed"].take(rows), block["passage_id"].take(rows), starts, ends]
