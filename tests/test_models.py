"""Test the models against brute-force implementations and on degenerate training sets."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.ml.boosting import BoostingSettings, boost
from deedmark.ml.encoding import PriceTargetEncoder
from deedmark.ml.importance import rank_features, permute_features
from deedmark.ml.models import predict_linear
from deedmark.ml.splits import Holdout
from deedmark.sources.tables import read_table
from tests.comparison import figures
from tests.lineups import make_boosting_settings


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    features = rng.integers(1, 12, size=(300, 3)).astype(float)
    return features, 10_000 * (
        features[:, 0] * features[:, 1]
        + 20 * np.sin(features[:, 2])
        + rng.normal(size=300)
    )


@pytest.fixture(scope="module")
def examples(spark, points):
    rows = [
        (Vectors.dense(features), float(target)) for features, target in zip(*points)
    ]
    return (
        spark.createDataFrame(rows, ["features", "actual_value"])
        .coalesce(3)
        .checkpoint()
    )


def collect_predictions(predictions_df) -> list[float]:
    return [row.predicted_value for row in predictions_df.collect()]


def exhaustive_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the fitted values of a regression tree built by exhaustive split search."""
    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    fitted = np.full(len(targets), targets.mean())
    if depth and splits:
        left_mask = min(
            splits,
            key=lambda split: sum(
                targets[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = exhaustive_tree(features[mask], targets[mask], depth - 1)
    return fitted


def test_boosting_matches_brute_force_with_one_tree_per_update(examples, points):
    features, targets = points
    settings = BoostingSettings(2, 25, row_share=1, feature_share=1)
    expected = exhaustive_tree(features, targets, settings.depth)
    for _ in range(settings.trees - 1):
        expected += 0.05 * exhaustive_tree(features, targets - expected, settings.depth)
    assert collect_predictions(
        boost(examples, settings).transform(examples)
    ) == pytest.approx(expected, rel=1e-9)


def test_invalid_boosting_settings_are_rejected():
    with pytest.raises(ConfigurationError):
        BoostingSettings(depth=4, trees=100, rate=1.3)


def priced_sales(spark, sales):
    schema = "cep4 string, pattern_code bigint, built_area double, actual_value double, age bigint"
    df = spark.createDataFrame([(*sale, age) for age, sale in enumerate(sales)], schema)
    return df.withColumn("ideal_fraction", F.lit(0.01))


def test_target_encoder_pools_rare_and_unseen_categories(spark):
    sales = [("0430", 22, 10.0, 1000.0)] * 10 + [
        ("0100", 22, 1.0, 10.0),
        ("0200", 22, 1.0, 40.0),
    ]
    encoder = PriceTargetEncoder.fit(
        priced_sales(spark, [*sales, ("0430", 22, 0.0, 5.0)])
    )
    test_df = spark.createDataFrame(
        [("0430", 22), ("0100", 22), ("9999", 7)], "cep4 string, pattern_code bigint"
    )
    actual = encoder.apply(test_df).collect()
    assert [row.cep4_level for row in actual] == pytest.approx(np.log([100, 20, 20]))
    assert [row.cep4_support for row in actual] == [11, 1, None]
    assert actual[2].pattern_code_level == pytest.approx(
        np.log([100] * 10 + [10, 40]).mean()
    )


@pytest.mark.parametrize("prefix", ["0430", "0100"])
def test_encoding_training_rows_avoids_target_leakage(spark, prefix):
    other_sales = [("0430", 22, 1.0, 100.0)] * 20 + [("0200", 22, 1.0, 100.0)] * 9
    train_df = priced_sales(spark, [(prefix, 22, 1.0, 1e9), *other_sales])
    outlier = (
        PriceTargetEncoder.fit(train_df)
        .apply(train_df, as_training_rows=True)
        .where("age = 0")
        .first()
    )
    assert [outlier.cep4_level, outlier.pattern_code_level] == pytest.approx(
        np.log([100, 100])
    )


def test_least_squares_is_accurate_beyond_direct_solver_feature_limit(spark):
    rng, n_prefixes = np.random.default_rng(6), 4_500
    prefix = np.concatenate([np.tile(np.arange(n_prefixes), 10), np.zeros(20_000, int)])
    area = rng.lognormal(4.5, 0.5, len(prefix)) + prefix / 50
    price = (
        8_000 * area
        + rng.uniform(2e5, 2e6, n_prefixes)[prefix]
        + rng.normal(0, 5e4, len(prefix))
    )
    sales = pd.DataFrame(
        {"row_id": range(len(prefix)), "cep4": prefix.astype(str), "built_area": area}
    )
    sales = sales.assign(pattern_code=22, actual_value=price)
    # With one-hot encoded prefixes, least squares is equivalent to regressing on deviations from per-prefix means.
    means = sales.groupby("cep4")[["built_area", "actual_value"]].transform("mean")
    centered_area = area - means.built_area
    expected = means.actual_value + centered_area * (centered_area @ price) / (
        centered_area @ centered_area
    )

    train_df = spark.createDataFrame(sales).coalesce(2).checkpoint()
    holdout = Holdout(
        train_df, train_df.where(F.col("row_id") < n_prefixes), len(sales), n_prefixes
    )
    actual = collect_predictions(
        predict_linear(holdout, ["built_area", "cep4"]).orderBy("row_id")
    )
    assert actual == pytest.approx(list(expected[:n_prefixes]), rel=1e-4)


def test_different_seeds_produce_different_trees(examples):
    model_a, model_b = (
        boost(examples, replace(make_boosting_settings(2, 5), seed=seed))
        for seed in (1, 2)
    )
    assert collect_predictions(model_a.transform(examples)) != collect_predictions(
        model_b.transform(examples)
    )


@pytest.fixture(scope="module")
def numbered_rows(spark):
    columns = [
        "id AS row_id",
        "id AS used",
        "-id AS unused",
        "double(id) AS actual_value",
    ]
    return spark.range(0, 400, numPartitions=4).selectExpr(*columns)


def test_permute_features_permutes_one_feature_across_all_rows(numbered_rows):
    permuted = permute_features(
        numbered_rows, 400, ["used", "unused"], repeats=3, seed=1
    ).toPandas()
    permutations = set()
    for _, group in (
        permuted[permuted.feature == "used"].sort_values("row_id").groupby("repeat")
    ):
        assert (
            sorted(group.used)
            == list(group.row_id)
            == list(-group.unused)
            == list(range(400))
        )
        assert abs(np.corrcoef(group.used, group.row_id)[0, 1]) < 0.2
        permutations.add(tuple(group.used))
    assert len(permutations) == 3


def test_permutation_importance_equals_mae_increase(numbered_rows):
    def predict(df):
        return df.withColumn("predicted_value", F.col("used") + 1)

    permuted = permute_features(
        numbered_rows, 400, ["used"], repeats=4, seed=1
    ).toPandas()
    mae_increases = (permuted.used + 1 - permuted.actual_value).abs().groupby(
        permuted["repeat"]
    ).mean() - 1
    used, unused = (
        rank_features(predict, numbered_rows, ["unused", "used"], 4, seed=1)
        .orderBy("place")
        .collect()
    )
    assert used == (
        "used",
        400,
        pytest.approx(mae_increases.mean()),
        pytest.approx(mae_increases.std(ddof=0)),
        1,
    )
    assert unused == ("unused", 400, 0, 0, 2)
