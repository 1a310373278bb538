"""A counting quotient filter that supports bulk construction and lossless merging.

See Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter: Making Every Bit Count", 2017. A
fingerprint's high bits (the quotient) select a slot, and only the remainder is stored. Remainders with the same
quotient form a sorted run, shifted right if earlier runs occupy its slots. The n-th occupied quotient maps to the
n-th run.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from vacantia.llm import arrays

FILTER_SCHEMA = "remainder_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


class CountingQuotientFilter(NamedTuple):
    """A filter stored as two bitmaps and two slot arrays. A count of 0 marks an empty slot."""

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> Self:
        """Build a filter with a load factor of at most 90% from unsorted fingerprints, summing duplicates' counts."""
        # A stable sort takes advantage of already sorted runs by merging them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = arrays.get_run_offsets(fingerprints[order])[:-1]
        fingerprints = fingerprints[order[run_starts]]
        counts = np.add.reduceat(counts[order], run_starts)

        quotient_bits = min(
            (len(fingerprints) * 10 // 9).bit_length(), fingerprint_bits
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        ordinals = np.arange(len(fingerprints))
        slots = ordinals + np.maximum.accumulate(quotients - ordinals)
        num_slots = max(2**quotient_bits, slots.max(initial=0) + 1)

        def scatter(indices: np.ndarray, values, dtype) -> np.ndarray:
            slot_array = np.zeros(num_slots, dtype)
            slot_array[indices] = values
            return slot_array

        return cls(
            remainder_bits,
            np.packbits(scatter(quotients, True, bool)).tobytes(),
            np.packbits(
                scatter(slots[arrays.get_run_offsets(quotients)[1:] - 1], True, bool)
            ).tobytes(),
            scatter(
                slots,
                fingerprints & (2**remainder_bits - 1),
                _get_remainder_dtype(remainder_bits),
            ).tobytes(),
            scatter(slots, counts, np.int64).tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable[Self], fingerprint_bits: int) -> Self:
        """Merge filters of any size. This is lossless because each filter yields its full fingerprints in order."""
        fingerprints, counts = zip(*(cqf.items() for cqf in filters), strict=True)
        return cls.build(
            np.concatenate(fingerprints), np.concatenate(counts), fingerprint_bits
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        counts = np.frombuffer(self.counts, np.int64)
        slots = np.flatnonzero(counts)
        quotients, run_ends = (
            np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
            for bitmap in (self.occupied, self.run_ends)
        )
        remainders = np.frombuffer(
            self.remainders, _get_remainder_dtype(self.remainder_bits)
        )[slots].astype(np.int64)
        return (
            quotients[np.searchsorted(run_ends, slots)] << self.remainder_bits
            | remainders,
            counts[slots],
        )


def _get_remainder_dtype(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type(2**remainder_bits - 1)
