"""Fully grown trees on bootstrap samples, which score held-out rows without being collected to the driver.

The top of each tree is grown from histograms until its nodes are small. Each such node's training rows
are then shuffled to a task that grows the remaining subtree (Panda et al., 2009), cogrouped with the
held-out rows that reach the node. The driver holds only the top levels, and each task a few subtrees.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from deedmark.ml.blocks import Block, bin_features, bootstrap
from deedmark.ml.routes import take_unchecked
from deedmark.ml.trees import TrainingSet, Tree, grow, split_gains
from deedmark.sources.storage import checkpoint_dataframe

MAX_TREE_DEPTH = 30
ROWS_PER_BRANCH = 50_000
BRANCHES_PER_TASK = 10


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 200
    min_leaf_rows: int = 2
    max_bins: int = 256
    seed: int = 42


class PartialPrediction(NamedTuple):
    """A tree batch's contribution (`share`) to the prediction for each `row_id`, and the depth of each tree."""

    shares: DataFrame
    depths: list[int]


def _best_splits(
    bins: np.ndarray,
    row_stats: np.ndarray,
    sort_orders: Sequence[np.ndarray],
    node_ids: np.ndarray,
    totals: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per node, whether any split has positive gain, and the best split's feature and threshold bin.

    Ties go to the first candidate. `sort_orders` holds each feature's row indices sorted by node
    and bin, and `node_ids` gives the node at each sorted position.
    """
    prefix_totals = totals.cumsum() - totals
    is_same_node = node_ids[:-1] == node_ids[1:]
    best_gains = np.zeros(len(totals))
    features = np.zeros(len(totals), int)
    thresholds = np.zeros(len(totals), int)
    for feature, (feature_bins, order) in enumerate(zip(bins, sort_orders)):
        sorted_bins = take_unchecked(feature_bins, order)
        cuts = np.flatnonzero((sorted_bins[:-1] != sorted_bins[1:]) & is_same_node)
        cut_nodes = take_unchecked(node_ids, cuts)
        left = take_unchecked(
            take_unchecked(row_stats, order).cumsum(), cuts
        ) - take_unchecked(prefix_totals, cut_nodes)
        parent = take_unchecked(totals, cut_nodes)
        gains = split_gains(
            (left.real, left.imag), (parent.real, parent.imag), min_leaf_rows
        )
        improved = np.flatnonzero(gains > take_unchecked(best_gains, cut_nodes))
        cuts = take_unchecked(cuts, improved)
        cut_nodes = take_unchecked(cut_nodes, improved)
        gains = take_unchecked(gains, improved)
        np.maximum.at(best_gains, cut_nodes, gains)
        best_indices = np.flatnonzero(gains == take_unchecked(best_gains, cut_nodes))
        cut_nodes = cut_nodes[best_indices]
        best_bins = sorted_bins[cuts[best_indices]].astype(int)
        features[cut_nodes], thresholds[cut_nodes] = feature, best_bins
        np.minimum.at(thresholds, cut_nodes, best_bins)
    return best_gains > 0, features, thresholds


def _stable_partition(order: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Stably partition row indices into negative then positive sides, dropping rows whose side is zero."""
    ordered_sides = take_unchecked(sides, order)
    return take_unchecked(
        order,
        np.concatenate(
            [np.flatnonzero(ordered_sides < 0), np.flatnonzero(ordered_sides > 0)]
        ),
    )


def grow_subtree(
    bins: np.ndarray,
    weights: np.ndarray,
    values: np.ndarray,
    asked: np.ndarray,
    levels: int,
    min_leaf_rows: int,
) -> tuple[np.ndarray, int]:
    """Grow a subtree up to `levels` deep. Return the leaf mean for each query row in `asked`, and the depth.

    Rows are sorted once per feature. They stay sorted within their nodes because each level numbers
    all left children before the right ones. Counts and sums are packed into the real and imaginary
    parts of complex numbers.
    """
    bins = np.ascontiguousarray(bins)
    row_stats, sort_orders = weights + 1j * (weights * values), list(
        np.argsort(bins, kind="stable")
    )
    node_ids = np.zeros(len(values), int)
    sides = np.zeros(len(values), np.int8)
    totals = row_stats.sum(keepdims=True)
    active_queries = np.arange(asked.shape[1])
    query_nodes = np.zeros(asked.shape[1], int)
    predictions = totals.imag[query_nodes] / totals.real[query_nodes]
    for depth in range(levels):
        is_split, features, thresholds = _best_splits(
            bins, row_stats, sort_orders, node_ids, totals, min_leaf_rows
        )
        if not is_split.any():
            return predictions, depth
        row_indices = sort_orders[0]
        n_nodes = len(is_split)
        active_queries = active_queries[is_split[query_nodes]]
        query_nodes = query_nodes[is_split[query_nodes]]
        children = node_ids + n_nodes * (
            take_unchecked(
                bins, take_unchecked(features * len(values), node_ids) + row_indices
            )
            > take_unchecked(thresholds, node_ids)
        )
        query_nodes += n_nodes * (
            asked[features[query_nodes], active_queries] > thresholds[query_nodes]
        )
        child_sizes = np.bincount(children, minlength=2 * n_nodes)
        totals = np.zeros(2 * n_nodes, complex)
        np.add.at(totals, children, take_unchecked(row_stats, row_indices))
        predictions[active_queries] = (
            totals.imag[query_nodes] / totals.real[query_nodes]
        )

        can_split = (
            np.tile(is_split, 2)
            & (child_sizes > 1)
            & (totals.real >= 2 * min_leaf_rows)
        )
        sides[row_indices] = take_unchecked(
            np.repeat(np.int8([-1, 1]), n_nodes) * can_split, children
        )
        sort_orders = [_stable_partition(order, sides) for order in sort_orders]
        new_node_ids = can_split.cumsum() - 1
        is_active = can_split[query_nodes]
        node_ids = np.repeat(new_node_ids, child_sizes * can_split)
        totals = totals[can_split]
        active_queries = active_queries[is_active]
        query_nodes = new_node_ids[query_nodes[is_active]]
    return predictions, levels


def _group_by_leaf(
    leaves: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    rows = rows[np.argsort(leaves[rows])]
    unique_leaves, offsets = np.unique(leaves[rows], return_index=True)
    return zip(unique_leaves.tolist(), np.split(rows, offsets[1:]))


def fit_part(
    spark: SparkSession,
    rows: TrainingSet,
    blocks: RDD,
    asked: RDD,
    settings: ForestSettings,
    numbers: range,
) -> PartialPrediction:
    """Fit the trees indexed by `numbers` on the cached `blocks`, and score `asked`, whose block values are row IDs."""
    samplers = [
        partial(bootstrap, (settings.seed % 2**64, tree_number))
        for tree_number in numbers
    ]
    trees = [
        Tree(
            0,
            rows.shape,
            sampler,
            MAX_TREE_DEPTH,
            settings.min_leaf_rows,
            ROWS_PER_BRANCH,
        )
        for sampler in samplers
    ]
    grow(blocks, trees)
    # Leaves still above the size limit cannot be split, so their training rows are not shuffled.
    is_subtree_root = [tree.totals[0] <= ROWS_PER_BRANCH for tree in trees]
    splits, means, depths = zip(
        *((tree.splits, tree.means, tree.depths) for tree in trees)
    )
    bin_edges = rows.limits
    target_unit = rows.unit
    n_sampled = sum(tree.totals[0, 0] for tree in trees)

    def key_training_rows(block: Block) -> Iterator[tuple]:
        for tree_id, sampler in enumerate(samplers):
            leaves = splits[tree_id].leaves_of(block.inputs)
            weights = sampler(block)
            for leaf, indices in _group_by_leaf(
                leaves, np.flatnonzero(is_subtree_root[tree_id][leaves] & (weights > 0))
            ):
                yield (tree_id, leaf), (
                    block.inputs[:, indices],
                    weights[indices],
                    block.values[indices],
                )

    def key_query_rows(block: Block) -> Iterator[tuple]:
        bins = bin_features(block.inputs, bin_edges)
        for tree_id, top_splits in enumerate(splits):
            for leaf, indices in _group_by_leaf(
                top_splits.leaves_of(bins), np.arange(len(block.values))
            ):
                yield (tree_id, leaf), (
                    bins[:, indices],
                    block.values[indices],
                    block.place,
                )

    def fit_and_score_subtree(group: tuple) -> tuple[int, int, list]:
        (tree_id, leaf), (training_chunks, query_chunks) = group
        bins = np.hstack(
            [
                np.zeros((len(bin_edges), 0), np.uint8),
                *(chunk_bins for chunk_bins, _, _ in query_chunks),
            ]
        )
        predictions = np.full(bins.shape[1], means[tree_id][leaf])
        depth = int(depths[tree_id][leaf])
        if training_arrays := [np.hstack(arrays) for arrays in zip(*training_chunks)]:
            predictions, subtree_depth = grow_subtree(
                *training_arrays, bins, MAX_TREE_DEPTH - depth, settings.min_leaf_rows
            )
            depth += subtree_depth
        price_chunks = np.split(
            predictions * target_unit,
            np.cumsum([len(ids) for _, ids, _ in query_chunks], dtype=int),
        )
        return (
            tree_id,
            depth,
            [
                (block_id, (tree_id, ids, prices))
                for (_, ids, block_id), prices in zip(query_chunks, price_chunks)
            ],
        )

    def sum_contributions(
        tree_predictions: Iterable[tuple],
    ) -> Iterator[tuple[int, float]]:
        """Sum each row's contributions in tree order, so identical rows get identical floating-point results."""
        _, ids, prices = zip(*sorted(tree_predictions, key=itemgetter(0)))
        ids, positions = np.unique(np.concatenate(ids), return_inverse=True)
        return zip(
            ids.tolist(),
            (np.bincount(positions, np.concatenate(prices)) / settings.trees).tolist(),
        )

    n_tasks = 2 + int(n_sampled // (ROWS_PER_BRANCH * BRANCHES_PER_TASK))
    subtree_results = (
        blocks.flatMap(key_training_rows)
        .cogroup(asked.flatMap(key_query_rows), n_tasks)
        .map(fit_and_score_subtree)
    )
    subtree_results.persist(StorageLevel.MEMORY_AND_DISK)
    contributions = (
        subtree_results.flatMap(itemgetter(2))
        .groupByKey(math.ceil(n_tasks / len(trees)))
        .values()
        .flatMap(sum_contributions)
    )
    contributions_df = checkpoint_dataframe(
        spark.createDataFrame(
            contributions, "row_id bigint, share double", verifySchema=False
        )
    )
    max_depths = dict(sorted(subtree_results.map(itemgetter(0, 1)).collect()))
    subtree_results.unpersist()
    contributions.cleanShuffleDependencies()
    return PartialPrediction(
        contributions_df,
        [
            max(max_depths.get(tree_id, 0), top_splits.depth)
            for tree_id, top_splits in enumerate(splits)
        ],
    )
