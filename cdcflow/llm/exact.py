"""Exact deduplication with counting quotient filters.

Each partition counts its text fingerprints in one filter per fingerprint range. The filters for a
range are merged losslessly, and only documents whose fingerprint occurs more than once are compared
byte for byte. A fingerprint collision causes an extra comparison but never drops a document.

Each task pre-aggregates identical texts before they are compared, and group results are joined back
by digest. This avoids shuffling all duplicates of a very frequent text to one partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import run_start_mask
from cdcflow.llm.corpus import (
    DOC_KEY,
    BatchColumns,
    to_keyed_corpus,
    map_batches,
    select_one_row_per_key,
    compute_num_splits,
)
from cdcflow.llm.quotient_filter import QuotientFilter
from cdcflow.operators.joins import salted_join
from cdcflow.sources.scratch import Scratch, materialize

WHITE_SPACE = "\t\n\x0b\x0c\r "
# Number of fingerprints that a task buffers at a time, and the target size of a merged filter.
FILTER_CAPACITY = 2_000_000
MAX_RANGE_BITS = 20
FILTERS_PER_MERGE = 256


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the document with the most characters, breaking ties by smallest id.
    Null, empty and blank texts form one group.

    Returns ``doc_id``, ``keep_id`` (the retained document), ``group_size`` (in rows), ``kept`` and
    ``text_sha256`` (of the text without whitespace). See :mod:`cdcflow.llm` for edge cases.
    """
    return _flag_exact_duplicates(docs).drop(*DOC_KEY)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return one row per document kept by :func:`exact_copies`, preserving all columns."""
    return select_one_row_per_key(docs, _flag_exact_duplicates(docs).filter("kept"))


def find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the values of the 64-bit ``fingerprint`` column that occur more than once."""
    num_partitions = compute_num_splits(df.sparkSession, df.count(), FILTER_CAPACITY)
    range_bits = min(MAX_RANGE_BITS, num_partitions.bit_length())
    build = partial(_build_filters, range_bits)
    merge = partial(_merge_filters, range_bits)
    filters = map_batches(df.select("fingerprint"), build, "range int, filter binary")
    return map_batches(
        filters.repartition(num_partitions, "range"), merge, "fingerprint long"
    )


def _flag_exact_duplicates(docs: DataFrame) -> DataFrame:
    corpus = to_keyed_corpus(docs)
    text = F.col("text").cast("string")
    stripped_text = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )
    columns = [
        "doc_id",
        *DOC_KEY,
        F.length(text).alias("size"),
        stripped_text.alias("bare"),
    ]
    digests = {
        "text_sha256": F.sha2("bare", 256),
        "fingerprint": _fingerprint(F.col("bare")),
    }
    with Scratch(docs.sparkSession, "exact") as scratch:
        hashed_df = scratch.save(
            corpus.select(*columns).withColumns(digests).drop("size", "bare")
        )
        duplicate_fingerprints = scratch.save(find_duplicate_fingerprints(hashed_df))
        candidate_keys = salted_join(
            hashed_df, duplicate_fingerprints, ["fingerprint"], "left_semi"
        ).select(*DOC_KEY)
        candidates = corpus.join(
            candidate_keys.distinct().hint("merge"), DOC_KEY
        ).select(*columns)

        canonical = F.min(F.struct(-F.col("size"), *DOC_KEY, "doc_id"))
        groups = candidates.groupBy("bare").agg(
            canonical.alias("best"), F.count("*").alias("group_size")
        )
        canonical_df = scratch.save(groups.withColumns(digests).drop("bare"))
        result = salted_join(hashed_df, canonical_df, list(digests), "left")
        is_canonical = (F.col("best.doc") == F.col("doc")) & (
            F.col("best.variant") == F.col("variant")
        )
        is_unique = F.col("best").isNull()
        return materialize(
            result.select(
                "doc_id",
                F.when(is_unique, F.col("doc_id"))
                .otherwise(F.col("best.doc_id"))
                .alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (is_unique | is_canonical).alias("kept"),
                "text_sha256",
                *DOC_KEY,
            ),
            "exact-copies",
        )


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(text)


def _build_filters(
    range_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    suffix_bits = 64 - range_bits
    for fingerprints in _buffer_fingerprints(batches):
        fingerprints = np.sort(fingerprints)
        range_starts = np.flatnonzero(run_start_mask(fingerprints >> suffix_bits))
        buckets = np.split(fingerprints & (2**suffix_bits - 1), range_starts[1:])
        filters = [
            QuotientFilter.of(bucket, suffix_bits).to_bytes() for bucket in buckets
        ]
        yield [fingerprints[range_starts] >> suffix_bits, filters]


def _buffer_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in chunks of about :data:`FILTER_CAPACITY`."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= FILTER_CAPACITY:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _merge_filters(
    range_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[BatchColumns]:
    filters_by_range = defaultdict(list)
    for batch in batches:
        for range_id, data in zip(
            batch["range"].to_pylist(), batch["filter"].to_pylist()
        ):
            filters_by_range[range_id].append(QuotientFilter.from_bytes(data))
            if len(filters_by_range[range_id]) == FILTERS_PER_MERGE:
                filters_by_range[range_id] = [
                    QuotientFilter.merged(filters_by_range[range_id])
                ]
    for range_id, filters in filters_by_range.items():
        fingerprints, counts = QuotientFilter.merged(filters).items()
        yield [
            (fingerprints[counts > 1] | range_id << (64 - range_bits)).view(np.int64)
        ]
