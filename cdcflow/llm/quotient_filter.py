"""A counting quotient filter in rank-and-select form (Pandey et al., SIGMOD 2017)."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cdcflow.llm.arrays import sizes_to_offsets, run_start_mask, concat_ranges

MAX_LOAD = 0.95
HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run that starts at the home slot, unless earlier
    runs shift it right. ``occupied`` marks the home slots that have a run, and ``run_ends`` marks
    the last slot of each run. A count above one is stored in the slot after its remainder and
    flagged in ``counters``.
    """

    fingerprint_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int = 64) -> QuotientFilter:
        """Build a filter from unsigned fingerprints that are ``bits`` wide (at least 40)."""
        return cls._from_sorted(
            np.sort(fingerprints), np.ones(len(fingerprints), np.uint64), bits
        )

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing counts. Each yields sorted items, so no rehashing is needed."""
        filters = list(filters)
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        return cls._from_sorted(
            fingerprints[order], counts[order], filters[0].fingerprint_bits
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.concatenate([[0], ends])[:-1])
        used = concat_ranges(starts, ends - starts)
        is_remainder = ~self.counters[used]
        pos = used[is_remainder]
        quotients = np.repeat(home_slots, ends - starts)[is_remainder]
        counts = np.where(self.counters[pos + 1], self.slots[pos + 1], 1)
        return (
            quotients.astype(np.uint64) << self.remainder_bits | self.slots[pos],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter, storing three flag bits and a byte-aligned remainder per slot."""
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)
        header = HEADER.pack(self.fingerprint_bits, self.remainder_bits, len(slots))
        return (
            header
            + flags.tobytes()
            + slots[:, : -(-self.remainder_bits // 8)].tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        bits, remainder_bits, size = HEADER.unpack_from(data)
        flags, payload = np.split(
            np.frombuffer(data, np.uint8)[HEADER.size :], [-(-3 * size // 8)]
        )
        slots = np.zeros((size, 8), np.uint8)
        slots[:, : len(payload) // size] = payload.reshape(size, -1)
        flags = np.unpackbits(flags, count=3 * size).view(bool).reshape(3, size)
        return cls(bits, remainder_bits, *flags, slots.view("<u8").ravel())

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        first_indices = np.flatnonzero(run_start_mask(fingerprints))
        fingerprints = fingerprints[first_indices]
        counts = np.add.reduceat(counts, first_indices)
        has_counter = counts > 1
        offsets = sizes_to_offsets(1 + has_counter)
        quotient_bits = max(1, int(offsets[-1] / MAX_LOAD).bit_length())
        remainder_bits = bits - quotient_bits
        if counts.max(initial=0) >> remainder_bits:
            raise OverflowError(
                "a count does not fit into a slot; use longer fingerprints"
            )
        home_slots = (fingerprints >> remainder_bits).astype(np.int64)
        pos = np.maximum.accumulate(home_slots - offsets[:-1]) + offsets[:-1]

        size = max(2**quotient_bits, pos.max(initial=0) + 2)
        occupied, run_ends, counters = np.zeros((3, size), bool)
        slots = np.zeros(size, np.uint64)
        occupied[home_slots] = True
        run_ends[(pos + has_counter)[np.roll(run_start_mask(home_slots), -1)]] = True
        counters[pos[has_counter] + 1] = True
        slots[pos] = fingerprints & (2**remainder_bits - 1)
        slots[pos[has_counter] + 1] = counts[has_counter]
        return cls(bits, remainder_bits, occupied, run_ends, counters, slots)
