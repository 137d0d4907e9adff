"""Plan how to pack chunks into windows, using only the histogram of chunk lengths.

All ways to fill a window with up to three lengths are enumerated, and non-negative least squares
finds the repeat counts that best match the histogram (Krell, Kosec, Perez and Fitzgibbon, 2021).
Running time and plan size are bounded by the window size, regardless of the number of chunks.
"""

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# For least squares, lengths are rounded up into at most this many buckets.
LENGTH_CLASSES = 256

# The number of chunks of each length in a window, and the number of windows using that pattern.
Pattern = tuple[Counter, int]


class Slot(NamedTuple):
    """The placement of `count` chunks of equal length, starting at index `first` in length order.

    `address` is a global token offset across all concatenated windows. Starting there, each window
    holds `per_window` of these chunks.
    """

    length: int
    first: int
    count: int
    per_window: int
    address: int


def enumerate_packings(capacity: int) -> list[tuple[int, ...]]:
    """Return all integer partitions of `capacity` into one, two or three positive parts."""
    return [
        tuple(part for part in (capacity - small - middle, middle, small) if part)
        for small in range(capacity // 3 + 1)
        for middle in range(small, (capacity - small) // 2 + 1)
    ]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise `||matrix @ x - target||` subject to `x >= 0`, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(10 * len(target)):
        neg_gradient = np.where(
            is_free, 0, (target - matrix[:, is_free] @ solution[is_free]) @ matrix
        )
        if neg_gradient.max() <= tolerance:
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            columns = matrix[:, is_free]
            current = solution[is_free]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            if (optimum >= 0).all():
                solution[is_free] = optimum
                break
            # Move towards the unconstrained optimum until the first variable reaches zero, and fix it there.
            step = np.divide(
                current,
                current - optimum,
                out=np.full(len(optimum), np.inf),
                where=optimum < 0,
            )
            solution[is_free] = np.where(
                step == step.min(),
                0,
                np.maximum(current + step.min() * (optimum - current), 0),
            )
            is_free &= solution > 0
    return solution


def _take_pattern(
    remaining: np.ndarray, length_counts: Counter, max_repeats: float = math.inf
) -> Pattern:
    """Repeat a pattern as often as possible, up to `max_repeats`, subtracting its chunks from `remaining` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
    )
    for length, count in length_counts.items():
        remaining[length] -= repeats * count
    return length_counts, repeats


def _least_squares_patterns(remaining: np.ndarray, window: int) -> Iterator[Pattern]:
    """Yield exact-length patterns from the rounded least-squares solution, limited to the available chunks."""
    bucket_width = math.ceil(window / LENGTH_CLASSES)
    capacity = window // bucket_width
    packings = enumerate_packings(capacity)
    packing_matrix = np.array(
        [np.bincount(packing, minlength=capacity + 1)[1:] for packing in packings],
        float,
    ).T
    histogram = (
        remaining[1 : capacity * bucket_width + 1]
        .reshape(capacity, bucket_width)
        .sum(axis=1)
    )
    repeats = np.rint(
        non_negative_least_squares(packing_matrix, histogram.astype(float))
    )
    for pending_repeats, packing in sorted(
        zip(repeats.tolist(), packings), reverse=True
    ):
        while pending_repeats > 0:
            length_counts = Counter()
            for bucket in packing:
                lengths = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
                length_counts.update(
                    [
                        length
                        for length in lengths
                        if remaining[length] > length_counts[length]
                    ][:1]
                )
            if length_counts.total() < len(packing):
                break
            pattern = _take_pattern(remaining, length_counts, pending_repeats)
            pending_repeats -= pattern[1]
            yield pattern


def _greedy_patterns(
    remaining: np.ndarray, window: int, max_padding: int
) -> Iterator[Pattern]:
    """Fill windows greedily with the longest chunks that fit, skipping patterns that exceed `max_padding`."""
    for longest in range(window, 0, -1):
        while remaining[longest]:
            length_counts = Counter()
            free_space = window
            length = longest + 1
            while len(
                candidate_lengths := np.flatnonzero(
                    remaining[: min(free_space + 1, length)]
                )
            ):
                length = int(candidate_lengths[-1])
                length_counts[length] = min(
                    int(remaining[length]), free_space // length
                )
                free_space -= length_counts[length] * length
            if free_space > max_padding:
                break
            yield _take_pattern(remaining, length_counts)


def plan_slots(histogram: np.ndarray, max_padding: int) -> list[Slot]:
    """Assign every chunk to a slot, given the chunk count for each length from 0 to the window size.

    Chunks left over by least squares are packed greedily. Those that would still leave more than
    `max_padding` tokens of a window unused are concatenated at the end and may span window boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    next_index = (np.cumsum(histogram) - histogram).tolist()
    slots, end_address = [], 0

    def add_slot(length: int, count: int, per_window: int, address: int) -> None:
        slots.append(Slot(length, next_index[length], count, per_window, address))
        next_index[length] += count

    for length_counts, repeats in [
        *_least_squares_patterns(remaining, window),
        *_greedy_patterns(remaining, window, max_padding),
    ]:
        address = end_address
        for length, count in length_counts.items():
            add_slot(length, count * repeats, count, address)
            address += length * count
        end_address += repeats * window
    for length, count in enumerate(remaining.tolist()):
        if count:
            add_slot(length, count, count, end_address)
            end_address += length * count
    return slots
