"""Small ensemble configs for testing the job logic around model training."""

from deedmark.ml.boosting import BoostingSettings
from deedmark.ml.lineup import ModelConfigs
from deedmark.ml.models import ForestSettings


def make_boosting_settings(
    depth: int, n_trees: int, learning_rate: float = 0.2
) -> BoostingSettings:
    return BoostingSettings(depth=depth, trees=n_trees, rate=learning_rate)


FAST_LINEUP = ModelConfigs(
    forest=ForestSettings(trees=12, min_leaf_rows=20),
    initial=make_boosting_settings(3, 10),
    grid=(
        make_boosting_settings(1, 5),
        make_boosting_settings(1, 10),
        make_boosting_settings(4, 5),
        make_boosting_settings(4, 10),
    ),
    finalists={"A": make_boosting_settings(3, 5), "B": make_boosting_settings(3, 2)},
    frozen=make_boosting_settings(4, 15),
)
