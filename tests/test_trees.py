"""Correctness and performance tests for fitting a single tree on blocks."""

import pickle
import time
from functools import partial
from threading import get_ident
from timeit import repeat

import numpy as np
import pytest

from deedmark.ml import trees
from deedmark.ml.blocks import (
    Block,
    BoostingStep,
    histograms,
    kept_sample,
    residuals,
    subsample,
)
from deedmark.ml.trees import Tree

ALL_ROWS = partial(subsample, (0,), 1.0)


def random_block(n_rows: int, n_bins: int = 256) -> Block:
    rng = np.random.default_rng(11)
    bins = rng.integers(0, n_bins, (5, n_rows)).astype(np.min_scalar_type(n_bins - 1))
    return Block(
        (0, 0), bins, np.rint(1e6 * (bins.sum(axis=0) + rng.normal(size=n_rows)))
    )


def fit_tree_on_block(
    block: Block, depth: int, n_bins: int = 256, draw=ALL_ROWS
) -> Tree:
    tree = Tree(0, (5, n_bins), draw, depth)
    while tree.is_growing:
        tree.add_level([next(histograms([tree.next_level()], [block]))[0]])
    return tree


def test_cached_block_histogram_speed_is_comparable_to_bincount():
    block = pickle.loads(pickle.dumps(random_block(30_000)))
    level = Tree(0, (5, 256), ALL_ROWS, 1).next_level()

    def run_baseline():
        return [
            (np.bincount(feature_bins), np.bincount(feature_bins, block.values))
            for feature_bins in block.inputs
        ]

    def measure_cpu_time(func) -> float:
        return min(repeat(func, timer=time.thread_time, number=10, repeat=5))

    assert measure_cpu_time(
        lambda: next(histograms([level], [block]))
    ) < 8 * measure_cpu_time(run_baseline)


@pytest.mark.parametrize(
    ("depth", "n_bins"), [(0, 256), (3, 2), (4, 256), (8, 256), (11, 300)]
)
def test_leaf_lookup_matches_tree_traversal(depth, n_bins):
    block = random_block(3_000, n_bins)
    tree = fit_tree_on_block(block, depth, n_bins)
    row_indices = np.arange(3_000)
    node_ids = np.zeros(3_000, int)
    feature, threshold_bin, left_child, actual_depth = tree.splits
    for _ in range(depth):
        node_ids = left_child[node_ids] + (
            block.inputs[feature[node_ids], row_indices] > threshold_bin[node_ids]
        )
    assert (
        actual_depth == depth
        and tree.splits.leaves_of(block.inputs).tolist() == node_ids.tolist()
    )
    leaves = np.unique(node_ids)
    totals = np.array([np.bincount(node_ids), np.bincount(node_ids, block.values)])
    assert tree.totals[:, leaves].tolist() == totals[:, leaves].tolist()


def test_residuals_include_sample_mask_for_next_tree():
    block = random_block(1_001)
    sampler = partial(subsample, (3,), 0.8)
    tree = fit_tree_on_block(block, 2)
    (residual_block,) = residuals(
        {0: BoostingStep(tree.splits, tree.means, sampler)}, [block]
    )
    assert kept_sample(residual_block).tolist() == sampler(block).tolist()


def test_split_gains_are_computed_only_for_non_empty_bins(monkeypatch):
    sizes = []
    original_split_gains = trees.split_gains
    test_thread_id = get_ident()

    def split_gains_spy(left, *args):
        if get_ident() == test_thread_id:
            sizes.append(left[0].size)
        return original_split_gains(left, *args)

    monkeypatch.setattr(trees, "split_gains", split_gains_spy)
    block = random_block(500)
    fit_tree_on_block(block, 8)
    assert len(sizes) == 8 and max(sizes) <= block.inputs.size


def test_empty_sample_produces_single_leaf_tree():
    tree = fit_tree_on_block(
        random_block(3), 4, draw=lambda block: np.zeros(len(block.values), np.uint8)
    )
    assert tree.means.tolist() == [0]
