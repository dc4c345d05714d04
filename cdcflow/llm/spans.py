"""Join matched spans back to their documents and remove them from the text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import to_list_array, merge_intervals
from cdcflow.llm.corpus import DOC_KEY, BatchColumns, map_texts
from cdcflow.sources.scratch import materialize

# Spark strings are under 2 GiB, so a row index and a position can be packed into one int64.
POSITION_BITS = 32


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping spans within each row, and return their rows, starts and ends."""
    base = rows.astype(np.int64) << POSITION_BITS
    starts, ends = merge_intervals(base + starts, base + ends)
    return [starts >> POSITION_BITS, starts % 2**POSITION_BITS, ends % 2**POSITION_BITS]


def remove_spans(
    corpus: DataFrame,
    spans: DataFrame,
    tokenize: Callable[[bytes], Sequence],
    detokenize: Callable[[list[Sequence]], bytes],
) -> DataFrame:
    """Remove the token spans ``[start, end)`` from the texts of a keyed corpus.

    ``tokenize`` splits a text into tokens, and ``detokenize`` joins the remaining segments into a
    text. Returns ``doc_id``, ``n_tokens``, ``n_removed``, the merged ``spans`` that were removed
    and the remaining ``text``.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> BatchColumns:
        counts = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        span_cols = (column.to_numpy() for column in batch["spans"].flatten().flatten())
        rows, starts, ends = merge_spans_by_row(
            np.repeat(np.arange(len(batch)), counts), *span_cols
        )
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        token_counts, cleaned_texts = [], []
        for text, low, high in zip(batch["text"].to_pylist(), bounds, bounds[1:]):
            tokens = tokenize(text)
            gaps = zip([0, *ends[low:high]], [*starts[low:high], len(tokens)])
            token_counts.append(len(tokens))
            cleaned_texts.append(detokenize([tokens[start:end] for start, end in gaps]))
        removed_counts = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return [
            token_counts,
            removed_counts,
            to_list_array(merged_spans, bounds),
            cleaned_texts,
        ]

    doc_spans = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    schema = "n_tokens long, n_removed long, spans array<struct<start:long,end:long>>, text binary"
    return map_texts(
        corpus.join(materialize(doc_spans, "spans"), DOC_KEY, "left"),
        remove_from_batch,
        schema,
    )
