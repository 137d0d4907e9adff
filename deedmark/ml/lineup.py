"""Candidate hyperparameters for model selection, and the final selected configuration."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from deedmark.ml.boosting import BoostingSettings
from deedmark.ml.models import ForestSettings


@dataclass(frozen=True)
class ModelConfigs:
    """Model configurations. Only the selected one, `frozen`, is evaluated on the test month and used in production."""

    forest: ForestSettings
    initial: BoostingSettings
    grid: tuple[BoostingSettings, ...]
    finalists: Mapping[str, BoostingSettings]
    frozen: BoostingSettings


DEFAULT_MODEL_CONFIGS = ModelConfigs(
    forest=ForestSettings(),
    initial=BoostingSettings(depth=6, trees=500),
    grid=tuple(
        BoostingSettings(depth=depth, rate=learning_rate, trees=n_trees)
        for depth, learning_rate, n_trees in product(
            (4, 6, 8), (0.03, 0.05), (500, 800)
        )
    ),
    finalists={
        "A": BoostingSettings(depth=8, trees=800),
        "B": BoostingSettings(depth=8, trees=500),
        "C": BoostingSettings(depth=6, trees=800),
    },
    frozen=BoostingSettings(depth=8, trees=800),
)
