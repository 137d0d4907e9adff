"""Distributed regression tree training.

Rows are binned once and cached in blocks. A single shuffle-free Spark job then adds a level to any
number of trees: tasks build histograms from their blocks, and the driver merges them and selects splits.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from deedmark.errors import DataCheckError
from deedmark.ml.blocks import (
    Block,
    HistogramCells,
    TreeLevel,
    QuantileSketch,
    bin_features,
    histograms,
    merge_sketches,
)
from deedmark.ml.passes import RepeatedPass, write_checkpoint
from deedmark.ml.routes import TreeSplits
from deedmark.sources.shipping import ship_package
from deedmark.sources.storage import get_checkpoint_dir

ROWS_PER_BLOCK = 32_768
# Below this row count, the overhead of an extra task outweighs the added parallelism.
ROWS_PER_TASK = 120_000
SKETCH_VALUES_PER_BIN = 8
# A serialised storage level would compress the blocks, forcing every pass to decompress them.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def to_blocks(df: DataFrame, value_col: str) -> RDD:
    """Batch the `features` and `value_col` columns of each partition into blocks."""

    def batch_partition(partition_id: int, records: Iterable[Row]) -> Iterator[Block]:
        records = iter(records)
        for block_index, batch in enumerate(
            iter(lambda: list(islice(records, ROWS_PER_BLOCK)), [])
        ):
            inputs, values = map(np.array, zip(*batch))
            yield Block((partition_id, block_index), inputs.T, values)

    ship_package(df.sparkSession)
    return df.select(vector_to_array("features"), value_col).rdd.mapPartitionsWithIndex(
        batch_partition
    )


def _compute_bin_edges(blocks: RDD, max_bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges: between distinct values, or at quantiles if values outnumber bins."""
    sketch_size = max_bins * SKETCH_VALUES_PER_BIN

    def sketch_partition(
        partition: Iterable[Block],
    ) -> Iterator[tuple[int, QuantileSketch]]:
        by_block = [
            [
                merge_sketches([(col, np.ones(len(col)))], sketch_size)
                for col in block.inputs
            ]
            for block in partition
        ]
        return enumerate(
            merge_sketches(sketches, sketch_size) for sketches in zip(*by_block)
        )

    def compute_edges(sketches: Iterable[QuantileSketch]) -> np.ndarray:
        values, counts = merge_sketches(sketches, sketch_size)
        bin_maxima = merge_sketches([(values, counts)], max_bins)[0][:-1]
        return bin_maxima / 2 + values[np.searchsorted(values, bin_maxima) + 1] / 2

    return [
        edges
        for _, edges in sorted(
            blocks.mapPartitions(sketch_partition)
            .groupByKey()
            .mapValues(compute_edges)
            .collect()
        )
    ]


@dataclass(frozen=True)
class TrainingSet:
    """Blocks of binned rows, with prices quantised to multiples of `unit`. `source` is cached until unpersisted.

    `unit` is roughly the rounding error of the sum of all prices. This makes sums exact in any order,
    so tie-breaking between splits does not depend on the number of tasks or on retries.
    """

    source: RDD
    limits: Sequence[np.ndarray]
    block_sizes: dict[tuple[int, int], int]
    unit: float

    @classmethod
    def of(cls, train_df: DataFrame, max_bins: int) -> Self:
        def compute_block_stats(block: Block) -> tuple:
            return (
                block.place,
                len(block.values),
                np.abs(block.values).sum(),
                np.isfinite(block.inputs).all(),
            )

        source = to_blocks(train_df, "actual_value").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        block_stats = source.map(compute_block_stats).collect()
        if not block_stats:
            raise DataCheckError("There are no rows to train on.")
        block_ids, sizes, totals, is_finite = zip(*block_stats)
        if not (all(is_finite) and math.isfinite(sum(totals))):
            raise DataCheckError("Trees need finite features and prices.")
        return cls(
            source,
            _compute_bin_edges(source, max_bins),
            dict(zip(block_ids, sizes)),
            2 * math.ulp(sum(totals) or 1),
        )

    @property
    def shape(self) -> tuple[int, int]:
        """The number of features and the maximum number of bins per feature."""
        return len(self.limits), max(map(len, self.limits)) + 1

    def blocks(self, fit_id: int) -> RDD:
        bin_edges, unit = self.limits, self.unit

        def encode_block(block: Block) -> Block:
            return Block(
                block.place,
                bin_features(block.inputs, bin_edges),
                np.rint(block.values / unit),
                fit_id,
            )

        return self.source.map(encode_block)


def spread(blocks: RDD, sets: Mapping[int, TrainingSet]) -> RDD:
    """Repartition the blocks of `sets` (keyed by `fit`) evenly, choosing the task count from the row count.

    The driver merges task histograms serially, so the optimal count grows with the square root of the row count.
    """
    sizes = {
        (fit_id, block_id): size
        for fit_id, dataset in sets.items()
        for block_id, size in dataset.block_sizes.items()
    }
    size_ranks = {
        key: rank for rank, key in enumerate(sorted(sizes, key=sizes.get, reverse=True))
    }
    n_full_tasks = sum(sizes.values()) / ROWS_PER_TASK
    n_tasks = max(
        math.ceil(
            min(
                n_full_tasks,
                2 * math.sqrt(n_full_tasks),
                blocks.context.defaultParallelism,
            )
        ),
        2,
    )
    return (
        blocks.keyBy(lambda block: size_ranks[block.fit, block.place])
        .partitionBy(n_tasks, int)
        .values()
    )


def distribute_blocks(spark: SparkSession, sets: Sequence[TrainingSet]) -> RDD:
    """Rebalance, cache and checkpoint all blocks, then unpersist their sources. A set's index is its `fit`."""
    get_checkpoint_dir(spark)
    blocks = spark.sparkContext.union(
        [dataset.blocks(fit_id) for fit_id, dataset in enumerate(sets)]
    )
    balanced_blocks = spread(blocks, dict(enumerate(sets))).persist(BLOCK_STORAGE)
    write_checkpoint(balanced_blocks)
    for dataset in sets:
        dataset.source.unpersist()
    return balanced_blocks


def split_gains(left: np.ndarray, whole: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Compute the squared error reduction from left-child and parent counts and sums; 0 if a child is too small."""
    (n_left, left_sum), (n_rows, total) = left, whole
    n_right = n_rows - n_left
    diff = left_sum * n_rows - total * n_left
    return (
        diff
        * diff
        * (np.minimum(n_left, n_right) >= min_leaf_rows)
        / np.maximum(n_left * n_right * n_rows, 1)
    )


class Tree:
    """A tree grown level-wise until `max_depth`, or until both sibling leaves have at most `small_node_rows` rows.

    Uses histogram subtraction: only the smaller sibling is counted, and the other is derived from the parent.
    """

    def __init__(
        self,
        fit_id: int,
        shape: tuple[int, int],
        draw: Callable[[Block], np.ndarray],
        max_depth: int,
        min_leaf_rows: int = 1,
        small_node_rows: int = 1,
        feature_share: float = 1.0,
        seed: Sequence[int] = (0,),
    ) -> None:
        self._fit = fit_id
        self._shape = shape
        self._draw = draw
        self._random = np.random.default_rng(seed)
        self._max_depth = max_depth
        self._min_leaf_rows = min_leaf_rows
        self._small_rows = small_node_rows
        self._n_candidates = math.ceil(feature_share * shape[0])
        self.splits = TreeSplits(np.array([0]), np.array([shape[1]]), np.array([0]), 0)
        # Per node: the count and target sum of its sampled rows, its depth, and its split gain.
        self.totals = np.zeros((2, 1))
        self.depths = np.array([0])
        self.gains = np.array([0.0])
        self._bounds = np.full(
            (1, shape[0], 2), [0, shape[1] - 1], np.min_scalar_type(shape[1] - 1)
        )
        self._counted = np.array([0])
        self._sisters = np.array([], int)
        self._parents = None

    @property
    def means(self) -> np.ndarray:
        return self.totals[1] / np.maximum(self.totals[0], 1)

    @property
    def is_growing(self) -> bool:
        return len(self._counted) > 0

    def next_level(self) -> TreeLevel:
        return TreeLevel(
            self._fit, self._bounds[self._counted], self._draw, self._shape[1]
        )

    def _newest_cells(
        self, task_histograms: Iterable[HistogramCells]
    ) -> HistogramCells:
        """Return the non-empty histogram cells of the counted leaves, followed by those of their siblings."""
        merged = np.zeros(len(self._counted) * math.prod(self._shape), complex)
        for cells, stats in task_histograms:
            merged[cells] += stats
        if self._parents is None:
            cells, stats = np.arange(len(merged)), merged
        else:
            cells, parent_stats = self._parents
            child_stats = merged.take(cells)
            cells = np.concatenate([cells, cells + len(merged)])
            stats = np.concatenate([child_stats, parent_stats - child_stats])
        non_empty = np.flatnonzero(stats.real > 0)
        return cells.take(non_empty), stats.take(non_empty)

    def add_level(self, task_histograms: Iterable[HistogramCells]) -> None:
        """Split the frontier leaves using the task histograms for `next_level`. Ties go to the first feature and bin.

        Histograms at deep levels are sparse, so only non-empty cells are evaluated.
        """
        cells, stats = self._newest_cells(task_histograms)
        if not len(cells):
            self._counted = self._counted[:0]
            return
        leaves, (n_features, n_bins) = (
            np.concatenate([self._counted, self._sisters]),
            self._shape,
        )
        first_cells = np.arange(len(leaves) * n_features + 1) * n_bins
        # A segment holds the cells of one (leaf, feature) pair. Integers keep cumulative sums exact across segments.
        offsets = np.searchsorted(cells, first_cells)
        segment_sizes = np.diff(offsets)
        leaf_sizes = np.diff(offsets[::n_features])
        leaf_starts = offsets[:-1:n_features]
        cumsums = np.zeros((2, len(cells) + 1), np.int64)
        cumsums[0, 1:], cumsums[1, 1:] = stats.real, stats.imag
        cumsums.cumsum(axis=1, out=cumsums)
        left_totals = (
            cumsums[:, 1:]
            - np.repeat(cumsums.take(offsets[:-1], axis=1), segment_sizes, axis=1)
        ).astype(float)
        self.totals[:, leaves] = node_totals = left_totals.take(
            leaf_starts + leaf_sizes - 1, axis=1
        )

        gains = split_gains(
            left_totals, np.repeat(node_totals, leaf_sizes, axis=1), self._min_leaf_rows
        )
        is_candidate = (
            self._random.random((len(leaves), n_features)).argsort(axis=1)
            < self._n_candidates
        )
        gains *= np.repeat(is_candidate, segment_sizes)
        best_gains = np.maximum.reduceat(gains, leaf_starts)
        to_split = np.flatnonzero(
            (best_gains > 0) & (self.depths[leaves] < self._max_depth)
        )
        best_indices = np.flatnonzero(gains == np.repeat(best_gains, leaf_sizes))
        split_indices = best_indices[
            np.searchsorted(best_indices, leaf_starts[to_split])
        ]
        features, split_bins = np.divmod(
            cells[split_indices] % (n_features * n_bins), n_bins
        )
        left = left_totals[:, split_indices]
        right = node_totals[:, to_split] - left
        self.gains[leaves[to_split]] = best_gains[to_split]
        left_ids = self._add_children(
            leaves[to_split], features, split_bins, np.stack([left, right], axis=2)
        )

        can_grow = (np.maximum(left[0], right[0]) > self._small_rows) & (
            self.depths[left_ids] < self._max_depth
        )
        self._counted, self._sisters = (left_ids + (left[0] > right[0]))[can_grow], (
            left_ids + (left[0] <= right[0])
        )[can_grow]
        parents = to_split[can_grow]
        is_parent_cell = np.repeat(
            np.bincount(parents, minlength=len(leaves)) > 0, leaf_sizes
        )
        cell_shifts = (parents - np.arange(len(parents))) * n_features * n_bins
        self._parents = (
            cells[is_parent_cell] - np.repeat(cell_shifts, leaf_sizes[parents]),
            stats[is_parent_cell],
        )

    def _add_children(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        split_bins: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Record each node's split, append its two child leaves, and return the left child IDs."""
        children = len(self.depths) + np.arange(2 * len(nodes))
        leaf_defaults = (
            np.zeros_like(children),
            np.full_like(children, self._shape[1]),
            children,
        )
        feature, last_bin, left = (
            np.concatenate(pair) for pair in zip(self.splits, leaf_defaults)
        )
        feature[nodes], last_bin[nodes], left[nodes] = (
            features,
            split_bins,
            children[::2],
        )
        self.totals = np.concatenate(
            [self.totals, totals.reshape(2, len(children))], axis=1
        )
        self.depths = np.concatenate(
            [self.depths, np.repeat(self.depths[nodes] + 1, 2)]
        )
        self.gains = np.concatenate([self.gains, np.zeros(len(children))])
        self.splits = TreeSplits(feature, last_bin, left, int(self.depths[-1]))
        self._bounds = np.concatenate(
            [self._bounds, np.repeat(self._bounds[nodes], 2, axis=0)]
        )
        (
            self._bounds[children[::2], features, 1],
            self._bounds[children[1::2], features, 0],
        ) = (split_bins, split_bins + 1)
        return children[::2]


def grow(blocks: RDD, trees: Iterable[Tree]) -> None:
    """Grow the trees to completion, with one pass over the blocks per level."""
    histogram_pass = RepeatedPass(blocks, histograms)
    while trees := [tree for tree in trees if tree.is_growing]:
        task_results = histogram_pass.ask([tree.next_level() for tree in trees])
        for tree_index, tree in enumerate(trees):
            tree.add_level(
                result[tree_index] for result in task_results if tree_index in result
            )
