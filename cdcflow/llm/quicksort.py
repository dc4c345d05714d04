"""Vectorized multikey quicksort of byte strings that splits all unsorted partitions at once."""

from __future__ import annotations

import numpy as np

from cdcflow.llm.arrays import Uint64Reader, sizes_to_offsets

# Index of the equal-to-pivot partition in a three-way split (less, equal, greater).
EQUAL = 1


def multikey_ranks(
    reader: Uint64Reader,
    starts: np.ndarray,
    ends: np.ndarray,
    group_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return the rank of each slice of ``reader``: the number of slices that sort before it.

    Slices are ordered by ``group_ids`` (small integers) and then by their bytes, as if
    zero-padded. Each partition is split three ways on the next eight bytes of a random pivot, and
    only the slices that match the pivot advance to their next eight bytes.
    """
    group_ids = np.zeros(len(starts), np.int64) if group_ids is None else group_ids
    sizes = np.bincount(group_ids)
    partition_starts = sizes_to_offsets(sizes)[:-1]
    ranks = partition_starts[group_ids]
    slice_ids = np.random.default_rng(0).permutation(
        np.flatnonzero(sizes[group_ids] > 1)
    )
    partition_ids = group_ids[slice_ids]
    positions = starts[slice_ids]
    ends = ends[slice_ids]
    while len(slice_ids):
        keys = reader.read(positions, ends)
        pivots = np.empty(len(partition_starts), np.uint64)
        pivots[partition_ids] = keys
        pivot = pivots[partition_ids]
        sides = (keys >= pivot).view(np.int8) + (keys > pivot)
        positions = positions + 8 * (sides == EQUAL)
        partition_ids = 3 * partition_ids + sides

        sizes = np.bincount(partition_ids, minlength=3 * len(partition_starts)).reshape(
            -1, 3
        )
        partition_starts = (
            partition_starts[:, None] + sizes.cumsum(axis=1) - sizes
        ).ravel()
        ranks[slice_ids] = partition_starts[partition_ids]
        is_unsorted = np.zeros(len(partition_starts), bool)
        is_unsorted[partition_ids[positions < ends]] = True
        is_unsorted &= sizes.ravel() > 1
        active = np.flatnonzero(is_unsorted[partition_ids])
        partition_starts = partition_starts[is_unsorted]
        partition_ids = (np.cumsum(is_unsorted) - 1)[partition_ids[active]]
        slice_ids = slice_ids[active]
        positions = positions[active]
        ends = ends[active]
    return ranks
