"""PartEnum signatures for exact set-similarity joins (Arasu, Ganti and Kaushik, 2006).

Any two sufficiently similar sets share a signature. Sets are banded by size, and a similar pair is
matched in the band of its smaller set, which bounds their Hamming distance. For a bound of k, the
band partitions the domain into more than k / 2 groups of three parts. At least one group then
contains at most one difference, so the sets agree on two of its parts. Each pair of parts within a
group forms a signature.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple, TypeVar

import numpy as np

from deedmark.llm.arrays import RaggedArray, mix64, sizes_to_offsets, concat_ranges

Counts = TypeVar("Counts")

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))
MIN_BAND_WIDTH = Fraction(5, 4)
# Using more than the required 0.5 groups per difference makes similar sets share several signatures,
# so the most frequent ones, such as those of empty parts and boilerplate, can be skipped.
GROUPS_PER_DIFFERENCE = 0.575
SPARE_GROUPS = 6


class Signatures(NamedTuple):
    """Each set's signatures in one band, and the maximum number of them that a similar set can be missing."""

    values: RaggedArray
    dispensable: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity threshold.

    A set has signatures in its own size band and, if it could have a match there, in the band below (`lower_band`).
    """

    threshold: Fraction

    def is_similar(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def excess(self, distance: Counts, size: Counts) -> Counts:
        """Return how far `distance` exceeds the limit for `size`, scaled to an integer. The result is additive.

        Two sets are similar if and only if this is at most zero for their Hamming distance and combined size.
        """
        num, denom = self.threshold.as_integer_ratio()
        return distance * (denom + num) - size * (denom - num)

    def _band_tops(self, sizes: np.ndarray) -> np.ndarray:
        """Return the inclusive upper bound of the band containing each size."""
        upper_bounds = [1]
        width = max(1 / self.threshold, MIN_BAND_WIDTH)
        while upper_bounds[-1] < sizes.max(initial=0):
            upper_bounds.append(int((upper_bounds[-1] + 1) * width))
        return np.take(upper_bounds, np.searchsorted(upper_bounds, sizes))

    def _layout(
        self, sizes: np.ndarray, lower_band: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's band upper bound, group count (0 if not in the band) and maximum unshared signatures."""
        num, denom = self.threshold.as_integer_ratio()
        upper_bounds = self._band_tops(sizes)
        in_band = sizes > 0
        max_distance = sizes * (denom - num) // num
        if lower_band:
            own_bounds = upper_bounds
            upper_bounds = self._band_tops(-(-sizes * num // denom))
            in_band = upper_bounds < own_bounds
            max_distance = (sizes + upper_bounds) * (denom - num) // (denom + num)
        n_groups = (upper_bounds * (denom - num) // num * GROUPS_PER_DIFFERENCE).astype(
            np.int64
        ) + SPARE_GROUPS
        # The first difference in a group changes two of its signatures, and a second can change the third.
        return (
            upper_bounds,
            n_groups * in_band,
            np.minimum(2 * max_distance, n_groups + max_distance),
        )

    def signatures(self, sets: RaggedArray, lower_band: bool) -> Signatures:
        upper_bounds, n_groups, max_unshared = self._layout(sets.sizes, lower_band)
        group_offsets = sizes_to_offsets(n_groups)
        sizes = sets.sizes * (n_groups > 0)
        elements = sets.values[concat_ranges(sets.offsets[:-1], sizes)]
        part_indices = (elements >> 1).view(np.int64) % np.repeat(
            n_groups * PARTS, sizes
        )
        part_sums = np.zeros(group_offsets[-1] * PARTS, np.uint64)
        np.add.at(
            part_sums,
            np.repeat(group_offsets[:-1] * PARTS, sizes) + part_indices,
            elements,
        )
        n_signatures = n_groups * len(SUBSETS)
        salts = mix64(
            np.repeat(mix64(upper_bounds), n_signatures)
            + concat_ranges(0, n_signatures).view(np.uint64)
        )
        hashes = part_sums.reshape(-1, PARTS)[:, SUBSETS].sum(axis=2).ravel()
        return Signatures(
            RaggedArray(
                (hashes + salts).view(np.int64), sizes_to_offsets(n_signatures)
            ),
            max_unshared,
        )

    def can_have_partner(
        self, sizes: np.ndarray, lower_band: bool, n_unshared: np.ndarray
    ) -> np.ndarray:
        """Return whether each set can still have a match in the band, given `n_unshared` signatures unique to it."""
        _, n_groups, max_unshared = self._layout(sizes, lower_band)
        return (n_groups > 0) & (n_unshared <= max_unshared)
