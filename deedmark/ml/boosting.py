"""Gradient-boosted regression trees with squared error loss, fitting one tree per boosting round.

Each tree level requires a pass over the cached rows, and the overhead of launching a pass exceeds the
cost of aggregating a few hundred thousand rows. Multiple models therefore train in lockstep and share
passes. Models are stored in MLlib's format and, as in MLlib, the first tree has no shrinkage and
serves as the initial prediction.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from deedmark.errors import ConfigurationError
from deedmark.ml.blocks import Block, BoostingStep, kept_sample, residuals, subsample
from deedmark.ml.ensemble import Ensemble, Nodes
from deedmark.ml.passes import write_checkpoint
from deedmark.ml.trees import (
    BLOCK_STORAGE,
    TrainingSet,
    Tree,
    distribute_blocks,
    grow,
    spread,
)
from deedmark.session import run_concurrently
from deedmark.sources.storage import drop_checkpoint

# Bounds the lineage: trees since the last checkpoint ship with every task and are reapplied after executor loss.
TREES_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `rate` is the learning rate applied to each leaf's mean residual."""

    depth: int
    trees: int
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42
    max_bins: int = 256

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 < self.rate <= 1:
            raise ConfigurationError(
                "Boosting needs at least one tree, and a rate above 0 and up to 1."
            )
        if (
            self.depth < 0
            or self.max_bins < 2
            or not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1)
        ):
            raise ConfigurationError(
                "Boosting needs a depth from 0, two bins or more, and shares above 0 and up to 1."
            )

    @property
    def step_size(self) -> float:
        """Half the learning rate, because MLlib fits the squared error gradient, which is twice the residual."""
        return self.rate / 2

    @property
    def tree_weights(self) -> list[float]:
        return [1.0] + [self.step_size] * (self.trees - 1)

    def params(self) -> dict[str, Any]:
        """Return the settings keyed by MLlib parameter name."""
        return {
            "lossType": "squared",
            "maxDepth": self.depth,
            "maxBins": self.max_bins,
            "maxIter": self.trees,
            "stepSize": self.step_size,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
        }


def _make_row_sampler(
    settings: BoostingSettings, number: int
) -> Callable[[Block], np.ndarray]:
    return partial(subsample, (0, settings.seed % 2**64, number), settings.row_share)


def _next_tree(
    model_id: int, training_set: TrainingSet, settings: BoostingSettings, number: int
) -> Tree:
    sampler = kept_sample if number else _make_row_sampler(settings, 0)
    feature_seed = (1, settings.seed % 2**64, number)
    return Tree(
        model_id,
        training_set.shape,
        sampler,
        settings.depth,
        feature_share=settings.feature_share,
        seed=feature_seed,
    )


def _make_boosting_step(
    tree: Tree, settings: BoostingSettings, number: int
) -> BoostingStep:
    return BoostingStep(
        tree.splits,
        np.rint(tree.means * (settings.rate if number else 1)),
        _make_row_sampler(settings, number + 1),
    )


def _iter_boosting_rounds(
    spark: SparkSession,
    sets: Sequence[TrainingSet],
    settings: Sequence[BoostingSettings],
) -> Iterator[dict[int, Tree]]:
    """Yield each round's trees: one per unfinished model, fitted to that model's current residuals."""
    blocks = checkpointed_blocks = distribute_blocks(spark, sets)
    previous_blocks = None
    try:
        for iteration in range(max(config.trees for config in settings)):
            active_ids = (
                model_id
                for model_id, config in enumerate(settings)
                if iteration < config.trees
            )
            trees = {
                model_id: _next_tree(
                    model_id, sets[model_id], settings[model_id], iteration
                )
                for model_id in active_ids
            }
            if (
                should_checkpoint := iteration > 0
                and iteration % TREES_PER_CHECKPOINT == 0
            ):
                write_checkpoint(blocks)
            grow(blocks, trees.values())
            if previous_blocks:
                previous_blocks.unpersist()
            if should_checkpoint:
                drop_checkpoint(spark, checkpointed_blocks)
                checkpointed_blocks = blocks
            yield trees
            steps = {
                model_id: _make_boosting_step(tree, settings[model_id], iteration)
                for model_id, tree in trees.items()
                if iteration + 1 < settings[model_id].trees
            }
            previous_blocks, blocks = blocks, blocks.mapPartitions(
                partial(residuals, steps)
            )
            if 0 < len(steps) < len(trees):
                blocks = spread(
                    blocks, {model_id: sets[model_id] for model_id in steps}
                )
            blocks.persist(BLOCK_STORAGE)
    finally:
        for cached_rdd in filter(None, (previous_blocks, blocks)):
            cached_rdd.unpersist()
        drop_checkpoint(spark, checkpointed_blocks)


def boost_many(
    examples: Sequence[DataFrame], settings: Sequence[BoostingSettings]
) -> list[Ensemble]:
    """Fit one model per DataFrame and settings pair using shared passes. Equivalent to calling `boost` on each."""
    spark = examples[0].sparkSession
    loaders = [
        partial(TrainingSet.of, df, config.max_bins)
        for df, config in zip(examples, settings)
    ]
    training_sets = run_concurrently(spark, loaders)
    fitted_trees = [[] for _ in training_sets]
    for iteration, trees in enumerate(
        _iter_boosting_rounds(spark, training_sets, settings)
    ):
        for model_id, tree in trees.items():
            scale = (
                settings[model_id].rate / settings[model_id].step_size
                if iteration
                else 1
            )
            fitted_trees[model_id].append(
                Nodes.of(tree, scale * training_sets[model_id].unit)
            )

    def build_ensemble(model_id: int) -> Ensemble:
        estimator = GBTRegressor(
            labelCol="actual_value",
            predictionCol="predicted_value",
            **settings[model_id].params(),
        )
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        return Ensemble(
            estimator.uid,
            params,
            training_sets[model_id].limits,
            fitted_trees[model_id],
            settings[model_id].tree_weights,
        )

    return [build_ensemble(model_id) for model_id in range(len(training_sets))]


def boost(examples: DataFrame, settings: BoostingSettings) -> Ensemble:
    """Fit boosted trees on `features` and `actual_value`. A model with fewer trees is a prefix of a larger one."""
    return boost_many([examples], [settings])[0]
