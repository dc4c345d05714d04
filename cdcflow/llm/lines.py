"""Deduplication of repeated blocks of lines, implemented entirely in Spark SQL.

A sliding window produces a chunk of a few lines starting at each non-blank line. Because chunks
overlap, a block shared by several documents is fully covered by identical chunks, regardless of
its position or context. Chunks are counted by hash; only those with a duplicate hash are fetched
and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.corpus import DOC_KEY, to_keyed_corpus
from cdcflow.operators.joins import salted_join
from cdcflow.sources.scratch import Scratch, materialize


def remove_repeated_line_chunks(
    docs: DataFrame, min_lines: int = 2, *, keep_first: bool = True
) -> DataFrame:
    """Remove the blocks of lines that occur more than once in the corpus.

    Lines are split on line feeds. A block has at least ``min_lines`` non-blank lines, so a text
    with fewer is unchanged. Blank lines next to a removed block are also removed, unless they are
    adjacent to retained text. With ``keep_first``, the first occurrence of each block is kept,
    ordered by document id and then by position.

    Returns ``doc_id``, ``n_lines``, ``n_removed`` (lines), the removed ``chunks`` (maximal,
    zero-based, half-open line ranges) and the remaining ``text``. A null or empty text has no lines
    and is returned as an empty string. For edge cases, see :mod:`cdcflow.llm`.
    """
    text = F.col("text").cast("string")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    corpus = to_keyed_corpus(docs).select("doc_id", *DOC_KEY, lines.alias("lines"))
    with Scratch(docs.sparkSession, "lines") as scratch:
        hashed_chunks = F.transform(
            line_chunks(F.col("lines"), min_lines),
            lambda chunk: F.struct(
                chunk.alias("chunk"), _chunk_hash(chunk).alias("hash")
            ),
        )
        chunks = scratch.save(_explode_chunks(corpus, hashed_chunks).drop("doc_id"))
        duplicate_hashes = scratch.save(
            chunks.groupBy("hash").count().filter("count > 1")
        )
        candidates = _collect_chunks_per_document(
            salted_join(chunks, duplicate_hashes, ["hash"], "left_semi"), "suspects"
        )
        candidates = materialize(candidates, "line-chunks")

    # The per-document lists grow with the corpus, so they are never broadcast. Both uses of
    # annotated_docs need the same columns, so they reuse one shuffle of the texts.
    annotated_docs = corpus.join(candidates.hint("merge"), DOC_KEY, "left")
    retained_chunks = _collect_chunks_per_document(
        _select_retained_candidates(annotated_docs, keep_first), "staying"
    )
    return _remove_line_ranges(
        annotated_docs.join(retained_chunks.hint("merge"), DOC_KEY, "left")
    )


def line_chunks(lines: Column, min_lines: int) -> Column:
    """Return the ``start`` and ``end`` of each sliding window of ``min_lines`` non-blank lines."""

    def build_chunks(non_blank_indices: Column) -> Column:
        last_indices = F.slice(non_blank_indices, min_lines, F.size(non_blank_indices))
        return F.transform(
            last_indices,
            lambda last_index, i: _span(non_blank_indices[i], last_index + 1),
        )

    line_indices = F.transform(lines, lambda line, i: F.when(_is_non_blank(line), i))
    return _evaluate_once(F.array_compact(line_indices), build_chunks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Spark from recomputing ``value`` per element in lambdas."""
    return F.transform(F.array(value), func)[0]


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _lines_between(start: Column, end: Column) -> Column:
    return F.slice("lines", start + 1, end - start)


def _chunk_text(chunk: Column) -> Column:
    return F.array_join(_lines_between(chunk.start, chunk.end), "\n")


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(_chunk_text(chunk))


def _explode_chunks(docs: DataFrame, chunks: Column) -> DataFrame:
    """Return one row per chunk. ``inline_outer`` stops Spark recomputing the array in a filter."""
    return docs.select("doc_id", *DOC_KEY, F.inline_outer(chunks)).filter(
        "chunk IS NOT NULL"
    )


def _collect_chunks_per_document(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("chunk")).alias(name)
    )


def _select_retained_candidates(
    annotated_docs: DataFrame, keep_first: bool
) -> DataFrame:
    """Select the candidate chunks to retain by comparing their exact content.

    Partial aggregation reduces identical chunks to one row per task.
    """
    chunks_with_content = F.transform(
        "suspects",
        lambda chunk: F.struct(
            chunk.alias("chunk"), _chunk_text(chunk).alias("content")
        ),
    )
    location = F.struct(*DOC_KEY, "chunk", "doc_id")
    groups = _explode_chunks(annotated_docs, chunks_with_content).groupBy("content")
    groups = groups.agg(F.min(location).alias("first"), F.max(location).alias("last"))
    return (groups if keep_first else groups.filter("first = last")).select("first.*")


def _complement_ranges(starts: Column, ends: Column) -> Column:
    """Return the uncovered line ranges. Inputs may overlap, but starts and ends must be sorted."""
    gaps = F.zip_with(
        F.array_prepend(ends, 0), F.array_append(starts, F.size("lines")), _span
    )
    return F.filter(gaps, lambda gap: gap.start < gap.end)


def _remove_line_ranges(docs: DataFrame) -> DataFrame:
    def get_removed_bounds(field: str) -> Column:
        # Either bound identifies a chunk; array_except hashes numbers but compares structs pairwise.
        bounds = (
            F.coalesce(f"{name}.{field}", F.array()) for name in ("suspects", "staying")
        )
        return F.array_except(*bounds)

    def should_keep(gap: Column) -> Column:
        is_whole_document = gap.end - gap.start == F.size("lines")
        return is_whole_document | F.exists(
            _lines_between(gap.start, gap.end), _is_non_blank
        )

    starts = F.col("left.start")
    ends = F.col("left.end")
    return (
        docs.withColumn(
            "left",
            F.filter(
                _complement_ranges(
                    get_removed_bounds("start"), get_removed_bounds("end")
                ),
                should_keep,
            ),
        )
        .withColumn("kept", F.flatten(F.zip_with(starts, ends, _lines_between)))
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
            _complement_ranges(starts, ends).alias("chunks"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
