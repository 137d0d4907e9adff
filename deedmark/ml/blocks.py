"""Executor-side operations on blocks of training rows: binning, tree traversal and histogram aggregation.

Workers run this code thousands of times per fit, so NumPy is its only third-party dependency.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from deedmark.ml.latency import answer_promptly
from deedmark.ml.routes import LeafRouter, LeafFilter, TreeSplits, take_unchecked

# Distinct values in ascending order, and the number of rows each represents.
QuantileSketch = tuple[np.ndarray, np.ndarray]
# Sparse histogram: the indices of non-empty cells in ascending order, and their totals.
HistogramCells = tuple[np.ndarray, np.ndarray]


class Block(NamedTuple):
    """A block of training rows for one `fit`. `inputs` has shape `(n_features, n_rows)`.

    `place` identifies the block within its training set, regardless of which task processes it.
    `sample` is a bitmap of sampled rows, so sampling runs once per tree rather than once per level.
    """

    place: tuple[int, int]
    inputs: np.ndarray
    values: np.ndarray
    fit: int = 0
    sample: np.ndarray | None = None


class TreeLevel(NamedTuple):
    """The tree leaves to build histograms for, each defined by its minimum and maximum bin per feature.

    `draw` returns the number of times each row appears in the tree's sample.
    """

    fit: int
    bounds: np.ndarray
    draw: Callable[[Block], np.ndarray]
    n_bins: int


class BoostingStep(NamedTuple):
    """A fitted tree, each node's contribution to the prediction, and the row sampler for the next tree."""

    splits: TreeSplits
    added: np.ndarray
    draw: Callable[[Block], np.ndarray]


def subsample(seed: Sequence[int], share: float, block: Block) -> np.ndarray:
    """Return a mask that samples each row with probability `share`, always selecting at least one."""
    random_values = np.random.default_rng([*seed, *block.place]).random(
        len(block.values), np.float32
    )
    return random_values <= max(share, random_values.min())


def kept_sample(block: Block) -> np.ndarray:
    return np.unpackbits(block.sample, count=len(block.values))


def bootstrap(seed: Sequence[int], block: Block) -> np.ndarray:
    return (
        np.random.default_rng([*seed, *block.place])
        .poisson(1, len(block.values))
        .astype(np.uint8)
    )


def merge_sketches(sketches: Iterable[QuantileSketch], max_size: int) -> QuantileSketch:
    """Merge quantile sketches, downsampling to at most `max_size` values at evenly spaced ranks."""
    values, counts = map(np.concatenate, zip(*sketches))
    values, positions = np.unique(values, return_inverse=True)
    ranks = np.bincount(positions, counts).cumsum()
    if len(values) > max_size:
        selected = np.unique(
            np.searchsorted(ranks, np.linspace(0, ranks[-1], max_size + 1)[1:])
        )
        values, ranks = values[selected], ranks[selected]
    return values, np.diff(ranks, prepend=0)


def bin_features(inputs: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's bin edges that are below it."""
    return np.array(
        [*map(np.searchsorted, bin_edges, inputs)],
        np.min_scalar_type(max(map(len, bin_edges))),
    )


class Histogram:
    """Sampled row counts and target sums for one tree level, by leaf, feature and bin.

    Counts and sums are stored as the real and imaginary parts of a complex number, so one addition updates both.
    """

    def __init__(self, level: TreeLevel) -> None:
        n_leaves, n_features, _ = level.bounds.shape
        self._level = level
        self._sieve = LeafFilter(level.bounds, level.n_bins)
        self._totals = np.zeros(n_leaves * n_features * level.n_bins, complex)

    def add(self, block: Block) -> None:
        sample_counts = self._level.draw(block)
        n_bins = self._level.n_bins
        for rows, leaves in self._sieve.rows_of(block.inputs, sample_counts > 0):
            # Allocate a new array: `np.add.at` is about 30x slower with the dtype of an unpickled array.
            updates = np.empty(len(rows), complex)
            weights = take_unchecked(sample_counts, rows)
            updates.real, updates.imag = (
                weights,
                take_unchecked(block.values, rows) * weights,
            )
            leaf_offsets = leaves * (len(block.inputs) * n_bins)
            for feature, bins in enumerate(block.inputs):
                np.add.at(
                    self._totals[feature * n_bins :],
                    leaf_offsets + take_unchecked(bins, rows),
                    updates,
                )

    def filled(self) -> HistogramCells:
        cells = np.flatnonzero(self._totals.real > 0)
        return cells.astype(np.min_scalar_type(len(self._totals))), self._totals.take(
            cells
        )


def histograms(
    levels: Sequence[TreeLevel], blocks: Iterable[Block]
) -> Iterator[dict[int, HistogramCells]]:
    """Yield one dict of sparse histograms keyed by index in `levels`, omitting levels whose fit has no blocks."""
    answer_promptly()
    histograms_by_level = {}
    for block in blocks:
        for index, level in enumerate(levels):
            if level.fit == block.fit:
                if index not in histograms_by_level:
                    histograms_by_level[index] = Histogram(level)
                histograms_by_level[index].add(block)
    yield {
        index: histogram.filled() for index, histogram in histograms_by_level.items()
    }


def residuals(
    steps: Mapping[int, BoostingStep], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Yield blocks with updated residuals and the next tree's sample, dropping those whose fit is not in `steps`."""
    answer_promptly()
    get_router = cache(lambda fit: LeafRouter(steps[fit].splits, steps[fit].added))
    for block in blocks:
        if block.fit in steps:
            values = block.values - get_router(block.fit).labels_of(block.inputs)
            yield block._replace(
                values=values, sample=np.packbits(steps[block.fit].draw(block))
            )
