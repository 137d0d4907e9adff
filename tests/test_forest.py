"""Tests for forest trees against brute force, and across the switch from histogram splits to subtree training."""

import numpy as np
import pytest

from deedmark.ml import forest
from deedmark.ml.forest import ForestSettings, grow_subtree
from deedmark.ml.models import predict_forest
from deedmark.ml.splits import Holdout


def exhaustive_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the fitted values of a tree that evaluates every split with at least two rows on each side."""
    splits = [
        feature <= threshold for feature in features for threshold in np.unique(feature)
    ]
    splits = [split for split in splits if 2 <= split.sum() <= len(split) - 2]
    fitted = np.full(len(targets), targets.mean())
    if depth and splits:
        left = min(
            splits,
            key=lambda split: sum(
                targets[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for mask in (left, ~left):
            fitted[mask] = exhaustive_tree(features[:, mask], targets[mask], depth - 1)
    return fitted


@pytest.mark.parametrize("levels", [0, 3, 30])
def test_weighted_subtree_matches_brute_force_on_repeated_rows(levels):
    rng = np.random.default_rng(3)
    bins = rng.integers(244, 256, (3, 200)).astype(np.uint8)
    weights = rng.integers(1, 4, 200).astype(np.uint8)
    targets = np.rint(1e6 * (bins[0] / 4 + rng.normal(size=200)))
    repeated_bins = np.repeat(bins, weights, axis=1)
    predictions, depth = grow_subtree(
        bins, weights, targets, repeated_bins, levels, min_leaf_rows=2
    )
    assert predictions == pytest.approx(
        exhaustive_tree(repeated_bins, np.repeat(targets, weights), levels), rel=1e-12
    )
    assert min(levels, 7) <= depth <= levels


def test_subtree_evaluates_splits_only_between_distinct_bins(monkeypatch):
    candidate_counts = []
    original_split_gains = forest.split_gains
    rng = np.random.default_rng(4)

    def split_gains_spy(left, *args):
        candidate_counts.append(left[0].size)
        return original_split_gains(left, *args)

    monkeypatch.setattr(forest, "split_gains", split_gains_spy)
    bins = rng.integers(0, 4, (2, 1_000)).astype(np.uint8)
    targets = np.rint(1e6 * rng.normal(size=1_000))
    predictions, _ = grow_subtree(
        bins, np.ones(1_000, np.uint8), targets, bins, 30, min_leaf_rows=2
    )
    assert len(set(predictions)) == 16 and max(candidate_counts) < 16


def test_subtree_breaks_ties_by_first_feature_and_bin():
    bins = np.array([[0, 1, 2], [2, 1, 0]], np.uint8)
    targets = np.array([0.0, 6.0, 0.0])
    predictions, depth = grow_subtree(
        bins, np.full(3, 2, np.uint8), targets, bins, 1, min_leaf_rows=2
    )
    assert (predictions.tolist(), depth) == ([0, 3, 3], 1)


def test_predictions_are_independent_of_subtree_row_threshold(spark, monkeypatch):
    features = [
        "double(30 + id % 97) AS built_area",
        "string(id % 7) AS cep4",
        "id % 3 AS pattern_code",
    ]
    features += ["id % 41 AS age", "0.01D AS ideal_fraction", "id % 10 AS deal_month"]
    price = "5e3 * (30 + id % 97) + pmod(xxhash64(id), 100000) AS actual_value"
    df = spark.range(0, 500, numPartitions=2).selectExpr(
        "id AS row_id", *features, price
    )
    holdout = Holdout(df.filter("row_id < 400"), df.filter("row_id >= 400"), 400, 100)
    predictions = []
    for row_threshold in (1_000, 40):
        monkeypatch.setattr(forest, "ROWS_PER_BRANCH", row_threshold)
        predictions.append(
            sorted(predict_forest(holdout, ForestSettings(trees=3)).collect())
        )
    assert len(predictions[0]) == 100 and predictions[0] == predictions[1]
