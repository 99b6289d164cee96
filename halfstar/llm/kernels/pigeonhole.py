"""Partition-based signatures for exact set-similarity joins (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most ``d`` elements, where ``d`` depends on their sizes. Elements are
hash-partitioned into segments, and a budget of ``d + 1`` units is allocated across the segments,
0, 1 or 2 to each. By the pigeonhole principle, some segment differs in fewer elements than it has
units: with one unit it is identical in both sets, and with two it is identical after deleting at
most one element.
"""

from fractions import Fraction
from math import ceil

import numpy as np

from halfstar.llm.kernels.arrays import (
    hash_to_bucket,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    runs,
    mix64,
    sum_per_list,
)

# An index entry: the signature of one segment of a set, either whole or with one element deleted.
ENTRY_DTYPE = np.dtype([("key", "<u8"), ("segment", "<i4"), ("deleted", "?")])

# Set sizes in a band differ by up to this factor. Narrower bands replicate more sets to two bands.
BAND_WIDTH = Fraction(8, 5)

# Having more segments than units lets the allocation skip segments shared by many sets.
SEGMENTS_PER_UNIT = 1.2

_MAX_SET_SIZE = 2**31


class SizeBands:
    """Ranges of set sizes, each with its own partitioning of elements into segments.

    Candidate pairs are generated in the band of the smaller set.
    """

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("A Jaccard threshold lies above 0 and at most at 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(BAND_WIDTH, 1 / self.threshold))
            )
        self._tops = np.array(upper_bounds)
        max_units = self.units(self._tops, np.arange(len(upper_bounds)))
        self.n_segments = np.ceil(max_units * SEGMENTS_PER_UNIT).astype(np.int64) + 1

    def memberships(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and band of each membership.

        A set belongs to its own band, and also to the band below if a match could fall there.
        """
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        own_bands, min_bands = np.searchsorted(self._tops, [sizes, min_match_sizes])
        n_bands = own_bands - min_bands + 1
        return counts_to_parent_indices(n_bands), concat_ranges(min_bands, n_bands)

    def is_own(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return a mask of the memberships that are in the set's own band."""
        return sizes <= self._tops[bands]

    def units(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return each set's budget: its maximum Hamming distance to a match in the band, plus 1."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            np.minimum(sizes, self._tops[bands])
            * (denominator - numerator)
            // numerator
            + 1
        )

    def are_similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """The test of the threshold, in whole numbers."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps * denominator >= (size_sums - overlaps) * numerator


class SegmentedSets:
    """Sets of sorted hashes, each partitioned into segments once per band it belongs to."""

    def __init__(self, size_bands: SizeBands, hashes: np.ndarray, sizes: np.ndarray):
        self.sets, self.bands = size_bands.memberships(sizes)
        self.sizes, self.counts = sizes[self.sets], size_bands.n_segments[self.bands]
        self._elements = hashes[
            concat_ranges(counts_to_offsets(sizes)[self.sets], self.sizes)
        ]
        self._numbers = concat_ranges(0, self.counts)
        buckets = hash_to_bucket(self._elements, np.repeat(self.counts, self.sizes))
        self._homes = (
            np.repeat(counts_to_offsets(self.counts)[:-1], self.sizes) + buckets
        )
        self._fill = np.bincount(self._homes, minlength=len(self._numbers))
        # A segment is represented by the sum of its hashes, so deleting an element is a subtraction.
        self._sums = sum_per_list(self._elements.view(np.int64), self._fill).view(
            np.uint64
        )
        self._sums += mix64(np.repeat(self.bands << 40, self.counts) + self._numbers)

    def filled_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the non-empty segments and their count per membership."""
        return mix64(self._sums[self._fill > 0]), sum_per_list(
            self._fill > 0, self.counts
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all whole-segment and one-deletion entries, and their count per membership."""
        counts = self.counts + self.sizes
        starts = counts_to_offsets(counts)[:-1]
        entries = np.zeros(counts.sum(), ENTRY_DTYPE)
        whole_idx = concat_ranges(starts, self.counts)
        deletion_idx = concat_ranges(starts + self.counts, self.sizes)
        entries["key"][whole_idx], entries["segment"][whole_idx] = (
            mix64(self._sums),
            self._numbers,
        )
        entries["key"][deletion_idx] = mix64(self._sums[self._homes] - self._elements)
        entries["segment"][deletion_idx] = self._numbers[self._homes]
        entries["deleted"][deletion_idx] = True
        return entries, counts


def allocate_signature_budget(
    owners: np.ndarray,
    segments: np.ndarray,
    deleted: np.ndarray,
    n_whole: np.ndarray,
    n_deleted: np.ndarray,
    n_spare: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each set's units to the segments that generate the fewest candidates.

    Each argument has one value per colliding index entry. ``n_whole`` and ``n_deleted`` count the
    whole-segment and one-deletion entries with that key, and ``n_spare`` is the number of units
    the set may leave unallocated. Returns, for each entry, whether to probe its key and the total
    probe cost of its set.
    """
    order = np.lexsort((segments, owners))
    deleted, n_whole = deleted[order], n_whole[order]
    first_unit_costs = np.where(deleted, 0, n_whole - 1)
    second_unit_costs = np.where(deleted, n_whole, n_deleted[order])
    starts, lengths = runs(owners[order], segments[order])
    costs = np.column_stack(
        [
            sum_per_list(first_unit_costs, lengths),
            sum_per_list(second_unit_costs, lengths),
        ]
    )

    # Units on non-colliding segments are free, so drop the most expensive units here. A segment's
    # second unit is always dropped before its first.
    unit_owners = np.repeat(owners[order[starts]], 2)
    unit_costs = np.maximum.accumulate(costs, axis=1).ravel()
    cost_desc_order = np.lexsort(
        (-np.arange(len(unit_costs)), -unit_costs, unit_owners)
    )
    is_allocated = np.empty(len(unit_costs), bool)
    is_allocated[cost_desc_order] = concat_ranges(0, runs(unit_owners)[1]) >= np.repeat(
        n_spare[order[starts]], 2
    )

    is_allocated = np.repeat(is_allocated.reshape(-1, 2), lengths, axis=0)
    entry_costs = (
        is_allocated[:, 0] * first_unit_costs + is_allocated[:, 1] * second_unit_costs
    )
    _, entry_counts = runs(owners[order])
    should_probe = np.empty(len(order), bool)
    total_costs = np.empty(len(order), np.int64)
    should_probe[order], total_costs[order] = entry_costs > 0, np.repeat(
        sum_per_list(entry_costs, entry_counts), entry_counts
    )
    return should_probe, total_costs
