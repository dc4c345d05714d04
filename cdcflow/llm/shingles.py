"""Word shingling and exact Jaccard similarity matching."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    distinct,
    hash_ngrams,
    to_list_array,
    text_bytes,
)
from cdcflow.llm.components import connected_components, add_component_roots
from cdcflow.llm.corpus import (
    BatchColumns,
    map_batches,
    map_texts,
    get_shuffle_partitions,
)
from cdcflow.operators.joins import salted_join
from cdcflow.sources.scratch import Scratch

# Initial number of probes from outside a group's largest component, and growth factor per round.
FIRST_PROBES, PROBE_GROWTH = 4, 64
# Target members per salt bucket. Salting spreads a large group's probe join across tasks.
MEMBERS_PER_PIECE = 1024


class Similarity(NamedTuple):
    """Matches texts whose ``words``-word shingle sets have Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``words`` words is one shingle. A ``texts`` DataFrame has ``node`` and ``text`` columns.
    """

    words: int = 5
    percent: int = 75

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        data, bounds = text_bytes(texts)
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
        rows = WordSpans.of(RaggedArray(lowercased, bounds)).hashes().rows()
        return [distinct(hash_ngrams(row, min(self.words, len(row)))) for row in rows]

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether two texts meet the threshold, comparing words rather than hashes."""
        left = self._full_set(left_text)
        right = self._full_set(right_text)
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def confirmed(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the rows of ``pairs`` whose ``node`` and ``partner`` have similar texts."""
        columns = pairs.columns

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
            for batch in batches:
                text_pairs = zip(batch["text"], batch["partner_text"])
                is_similar = [
                    self.holds(left.as_py(), right.as_py())
                    for left, right in text_pairs
                ]
                yield batch.select(columns).filter(pa.array(is_similar, "bool")).columns

        partners = texts.selectExpr("node AS partner", "text AS partner_text")
        with_partner_text = salted_join(pairs, partners, ["partner"], "inner")
        with_both_texts = salted_join(with_partner_text, texts, ["node"], "inner")
        return map_batches(
            with_both_texts, verify_pairs, pairs.schema.toNullable().toDDL()
        )

    def settled(
        self, texts: DataFrame, components: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Merge the ``components`` that are connected by a similar pair in ``texts``.

        Documents are grouped by their rarest shingles. Each round compares a group against a set
        of probes: its most representative member (among variants of one text, close to the
        original) and a growing sample of the members outside its largest component. A group of
        near-duplicates therefore merges early, and its remaining pairs are never generated.
        """
        entries = self._rare_shingles(texts, scratch)
        num_probes = FIRST_PROBES
        while not entries.isEmpty():
            entries = scratch.save(
                self._in_play(add_component_roots(entries, components), num_probes)
            )
            edges = self.confirmed(self._within_reach(entries), texts)
            if not (
                edges := scratch.save(edges.select("root", "partner_root"))
            ).isEmpty():
                components = connected_components(components.union(edges), scratch)
            entries = entries.filter("waiting").select(
                "node", "size", "shingle", "rest"
            )
            num_probes *= PROBE_GROWTH
        return components

    def _full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def _rare_shingles(self, texts: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each set's rarest shingles for prefix filtering.

        Prefixes are long enough that any two similar sets share a prefix shingle. Shingles unique
        to one set are dropped, so a text that shares only boilerplate produces no rows. ``rest``
        is the number of the set's shingles from this one onward, in ascending frequency order.
        """

        def extract_shingles(batch: pa.RecordBatch) -> BatchColumns:
            sets = self.hashed_sets(batch["text"])
            sizes = [len(shingles) for shingles in sets]
            return [
                sizes,
                to_list_array(
                    np.concatenate(sets).view(np.int64), sizes_to_offsets(sizes)
                ),
            ]

        sets = map_texts(
            texts, extract_shingles, "size long, shingles array<long>", keep=["node"]
        )
        exploded = sets.select("node", "size", F.explode("shingles").alias("shingle"))
        shared_counts = exploded.groupBy("shingle").count().filter("count > 1")
        min_overlap = F.expr(f"(size * {self.percent} + 99) div 100")
        prefix = F.slice(
            "shared.shingle", 1, (F.size("shared") - min_overlap + 1).cast("int")
        )
        return scratch.save(
            salted_join(exploded, shared_counts, ["shingle"], "inner")
            .groupBy("node", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias(
                    "shared"
                )
            )
            .filter(F.size("shared") >= min_overlap)
            .select(
                "node", "size", F.size("shared").alias("shared"), F.posexplode(prefix)
            )
            .selectExpr("node", "size", "col AS shingle", "shared - pos AS rest")
        )

    def _in_play(self, entries: DataFrame, num_probes: int) -> DataFrame:
        """Return the entries that could still match another component.

        ``probing`` flags this round's probes, and ``waiting`` flags the entries deferred to a later
        round. ``pieces`` is the number of salt buckets for the entry's group.
        """
        group_stats = (
            entries.withColumn("typical", F.col("rest") / F.col("size"))
            .groupBy("shingle", "root")
            .agg(F.count("*").alias("members"), *_representative_aggregates())
            .groupBy("shingle")
            .agg(
                F.max(F.struct("members", "root"))["root"].alias("main"),
                (F.sum("members") - F.max("members")).alias("outsiders"),
                F.ceil(F.sum("members") / MEMBERS_PER_PIECE).alias("pieces"),
                *_representative_aggregates(),
            )
            .withColumnsRenamed({"node": "model", "size": "smallest"})
        )
        hash_rank = (
            F.pmod(F.xxhash64("node"), F.lit(2**32)) / 2**32 * F.col("outsiders")
        )
        is_probe = F.expr("node = model") | F.expr("root != main") & (
            hash_rank < num_probes
        )
        return (
            salted_join(
                entries, group_stats.filter("outsiders > 0"), ["shingle"], "inner"
            )
            .filter(self._suffices("rest", "size + smallest"))
            .withColumns(
                {
                    "probing": is_probe,
                    "waiting": ~is_probe & (F.col("outsiders") > num_probes),
                }
            )
            .select(*entries.columns, "probing", "waiting", "pieces")
        )

    def _within_reach(self, entries: DataFrame) -> DataFrame:
        """Pair probes with sets in other components, if both have enough shingles left to match.

        The join is salted: each member is assigned to one bucket of its group and the probes are
        replicated to every bucket, so no task processes an entire large group.
        """
        join_keys = ["shingle", "piece"]
        num_partitions = get_shuffle_partitions(entries.sparkSession)
        all_salts = F.expr("explode(sequence(0, pieces - 1))")
        probes = entries.filter("probing").withColumn("piece", all_salts).alias("probe")
        members = entries.withColumn(
            "piece", F.pmod(F.xxhash64("node"), "pieces")
        ).alias("other")
        return (
            probes.join(
                members.repartition(num_partitions, *join_keys).hint("merge"), join_keys
            )
            .filter(
                "probe.root != other.root AND (NOT other.probing OR probe.node < other.node)"
            )
            .filter(
                self._suffices(
                    "least(probe.rest, other.rest)", "probe.size + other.size"
                )
            )
            .select("other.node", "other.root", "probe.node", "probe.root")
            .toDF("node", "root", "partner", "partner_root")
            .distinct()
        )

    def _suffices(self, overlap_sql: str, total_size_sql: str) -> Column:
        """Build the Jaccard threshold predicate from two sets' overlap and the sum of their sizes."""
        return (
            F.expr(overlap_sql) * (100 + self.percent)
            >= F.expr(total_size_sql) * self.percent
        )


def _representative_aggregates() -> list[Column]:
    """Return aggregates for the most ``typical`` node and minimum size, keeping column names."""
    representative = F.max_by("node", "typical").alias("node")
    return [
        representative,
        F.max("typical").alias("typical"),
        F.min("size").alias("size"),
    ]
