"""Near-duplicate detection using MinHash LSH with tensored banding.

Instead of one band of minhashes per hash table, each document gets two small collections of
*half keys*, and each (left, right) pair forms its key in one table. The defaults produce
484 tables with 6-minhash keys from 132 minhashes, where standard banding would need 2,904.
A half key unique to one document cannot be part of a shared key, so most documents are never
inserted into a table.

Buckets are never expanded into all pairs. Documents with identical shingle sets are collapsed into
one node. Each node is compared with its bucket leaders, which finds nearly all connections, and
buckets that still span multiple components are resolved exactly. Every edge is verified against
the full shingle sets.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.arrays import GOLDEN, to_list_array, mix64
from cdcflow.llm.components import connected_components, add_component_roots
from cdcflow.llm.corpus import (
    DOC_KEY,
    BatchColumns,
    to_keyed_corpus,
    map_texts,
    select_one_row_per_key,
)
from cdcflow.llm.shingles import Similarity
from cdcflow.operators.joins import salted_join
from cdcflow.sources.scratch import Scratch, materialize

SHINGLES_PER_STEP = 1024


class Banding(NamedTuple):
    """Two collections of ``half_keys`` half keys, each made of ``hashes`` minhashes."""

    half_keys: int = 22
    hashes: int = 3

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket.

        With the defaults, this is 0.99999 at a similarity of 0.75.
        """
        return (1 - (1 - similarity**self.hashes) ** self.half_keys) ** 2

    def halves(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set of shingle hashes: the left half keys, then the right ones."""
        n_half_keys = 2 * self.half_keys
        seeds = mix64(
            np.arange(1, n_half_keys * self.hashes + 1, dtype=np.uint64) * GOLDEN
        )[:, None]
        multipliers = seeds.astype(np.uint32) | 1
        offsets = (seeds >> 32).astype(np.uint32)
        minhashes = np.full((len(shingle_sets), len(seeds)), 2**32 - 1, np.uint32)
        for signature, shingles in zip(minhashes, shingle_sets):
            shingles = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                permuted = multipliers * shingles[start : start + SHINGLES_PER_STEP]
                permuted += offsets
                np.minimum(signature, permuted.min(axis=1), out=signature)
        half_keys = seeds[:n_half_keys, 0]
        for block in np.split(minhashes, self.hashes, axis=1):
            half_keys = mix64(half_keys + block)
        return half_keys.view(np.int64)


def near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), banding: Banding = Banding()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``,
    which is true for that document. A null or blank text has no shingles and forms a singleton
    component. For edge cases, see :mod:`cdcflow.llm`.
    """
    return _flag_near_duplicates(docs, similarity, banding).drop(*DOC_KEY)


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), banding: Banding = Banding()
) -> DataFrame:
    """Return the documents :func:`near_copies` keeps, with all columns and no duplicate rows."""
    return select_one_row_per_key(
        docs, _flag_near_duplicates(docs, similarity, banding).filter("kept")
    )


def _flag_near_duplicates(
    docs: DataFrame, similarity: Similarity, banding: Banding
) -> DataFrame:
    corpus = to_keyed_corpus(docs)
    sketch_batch = partial(_sketch, similarity, banding)
    schema = "n_shingles long, digest binary, halves array<long>"
    with Scratch(docs.sparkSession, "minhash") as scratch:
        sketches = scratch.save(
            map_texts(corpus, sketch_batch, schema, keep=["doc_id", *DOC_KEY])
        )
        unique_sketches = sketches.filter("n_shingles > 0").dropDuplicates(["digest"])
        unique_sketches = scratch.save(
            unique_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        candidate_pairs = _find_candidate_pairs(unique_sketches, banding, scratch)

        candidates = unique_sketches.select("node", *DOC_KEY).join(
            _get_candidate_nodes(candidate_pairs), "node"
        )
        texts = (
            corpus.join(candidates, DOC_KEY)
            .dropDuplicates(DOC_KEY)
            .select("node", "text")
        )
        texts = scratch.save(texts)
        edges = similarity.confirmed(_select_top_candidates(candidate_pairs), texts)
        components = connected_components(edges, scratch)
        unresolved = scratch.save(
            texts.join(
                _find_unresolved_bucket_members(candidate_pairs, components), "node"
            )
        )
        components = similarity.settled(unresolved, components, scratch)

        roots = add_component_roots(
            unique_sketches.select("node", "digest"), components
        ).drop("node")
        members = salted_join(sketches.drop("halves"), roots, ["digest"], "left").drop(
            "digest"
        )
        return materialize(
            _assign_representatives(scratch.save(members)), "near-copies"
        )


def _sketch(
    similarity: Similarity, banding: Banding, batch: pa.RecordBatch
) -> BatchColumns:
    shingle_sets = similarity.hashed_sets(batch["text"])
    half_keys = banding.halves(shingle_sets)
    return [
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        to_list_array(
            half_keys.ravel(), np.arange(len(shingle_sets) + 1) * half_keys.shape[1]
        ),
    ]


def _find_candidate_pairs(
    sketches: DataFrame, banding: Banding, scratch: Scratch
) -> DataFrame:
    """Pair each node with the leaders of its LSH buckets.

    Returns ``node``, ``partner`` (the leader), the leader's ``rank`` and ``tables``, the number of
    hash tables in which that partner leads the node's bucket.

    A bucket's leader is the member with the most frequent half keys. In a cluster of variants
    that member is close to the original, so a few leaders cover all of the cluster's buckets.
    """
    half_keys = sketches.select("node", F.posexplode("halves").alias("number", "half"))
    is_left = F.col("number") < banding.half_keys
    tiebreak = F.xxhash64("node") / 2.0**64
    shared_half_keys = scratch.save(
        salted_join(
            half_keys,
            half_keys.groupBy("half").count().filter("count > 1"),
            ["half"],
            "inner",
        )
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
            (F.sum("count") + tiebreak).alias("rank"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    bucket_entries = (
        shared_half_keys.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .select("node", "rank", F.xxhash64("left", "right").alias("bucket"))
    )
    leader_aggs = F.max_by("node", "rank").alias("partner"), F.max("rank").alias("rank")
    leaders = bucket_entries.groupBy("bucket").agg(
        *leader_aggs, F.count("*").alias("n")
    )
    return scratch.save(
        salted_join(
            bucket_entries.drop("rank"), leaders.filter("n > 1"), ["bucket"], "inner"
        )
        .filter("node != partner")
        .groupBy("node", "partner", "rank")
        .agg(F.count("*").alias("tables"))
    )


def _get_candidate_nodes(candidate_pairs: DataFrame) -> DataFrame:
    return (
        candidate_pairs.select("node")
        .union(candidate_pairs.select("partner"))
        .distinct()
    )


def _select_top_candidates(candidate_pairs: DataFrame) -> DataFrame:
    """Select up to two partners per node: the one with the most collisions and the highest-ranked.

    Selecting by rank gives the members of a cluster a common partner.
    """
    partners = F.array_distinct(
        F.array(F.max_by("partner", "tables"), F.max_by("partner", "rank"))
    )
    top_partners = candidate_pairs.groupBy("node").agg(partners.alias("partners"))
    return top_partners.select("node", F.explode("partners").alias("partner"))


def _find_unresolved_bucket_members(
    candidate_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the leaders with a candidate in another component, plus all of their candidates."""
    root_ranges = (
        add_component_roots(candidate_pairs, components)
        .groupBy("partner")
        .agg(F.min("root"), F.max("root"))
    )
    leaders = add_component_roots(
        root_ranges.toDF("node", "least", "greatest"), components
    )
    unresolved_leaders = leaders.filter("least != root OR greatest != root").selectExpr(
        "node AS partner"
    )
    return _get_candidate_nodes(
        salted_join(candidate_pairs, unresolved_leaders, ["partner"], "inner")
    )


def _assign_representatives(members: DataFrame) -> DataFrame:
    member_key = F.struct(*DOC_KEY, "doc_id")
    grouped = members.filter("root IS NOT NULL").groupBy("root")
    representatives = grouped.agg(
        F.min(member_key).alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    representative_key = F.coalesce("first", member_key)
    return salted_join(members, representatives, ["root"], "left").select(
        "doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == member_key).alias("kept"),
        *DOC_KEY,
    )
