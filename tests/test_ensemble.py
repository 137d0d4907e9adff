"""Tests for boosted tree scoring and persistence, using MLlib as the reference."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel

from deedmark.errors import ConfigurationError
from deedmark.functions.metrics import mae
from deedmark.ml.boosting import BoostingSettings, boost


@pytest.fixture(scope="module")
def examples(spark):
    inputs = np.random.default_rng(8).integers(0, 9, size=(400, 3)).astype(float)
    rows = [
        (Vectors.dense(a, b, c, 1), float(1e4 * (9 + a * b + np.sin(c))))
        for a, b, c in inputs
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), ["features", "actual_value"]
    ).checkpoint()


@pytest.fixture(scope="module")
def asked(spark):
    """Return rows to score, with values between, at and beyond the split thresholds, plus a sparse vector."""
    inputs = np.random.default_rng(9).integers(-2, 20, size=(300, 4)) / 2
    vectors = [
        *map(Vectors.dense, inputs),
        Vectors.sparse(4, {1: 3.0}),
        Vectors.dense(np.inf, -np.inf, 0, 0),
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(zip(vectors)), 2), ["features"]
    ).checkpoint()


@pytest.fixture(scope="module")
def model(examples):
    return boost(examples, BoostingSettings(6, 3, rate=0.3))


def collect_predictions(model, df) -> list[float]:
    return [row.predicted_value for row in model.transform(df).collect()]


def test_batch_scoring_matches_mllib_without_calling_it(
    spark, model, asked, monkeypatch
):
    expected = collect_predictions(model.as_mllib(spark), asked)
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    assert collect_predictions(model, asked) == pytest.approx(expected, rel=1e-12)
    assert collect_predictions(model, asked.filter("rand() > 2")) == []


def test_staged_prediction_errors_match_mllib(spark, model, examples):
    first_mae, _, last_mae = model.as_mllib(spark).evaluateEachIteration(
        examples, "absolute"
    )
    mae_df = model.transform_in_stages(examples, [3, 1, 3]).groupBy("trees").agg(mae())
    assert dict(mae_df.collect()) == pytest.approx(
        {1: first_mae, 3: last_mae}, rel=1e-9
    )
    with pytest.raises(ConfigurationError, match="from 1 to 3 trees"):
        model.transform_in_stages(examples, [4])


def test_saves_model_in_mllib_format_without_round_trip(
    spark, model, asked, out, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(GBTRegressionModel, "read", None)
        model.save(spark, out)
    assert collect_predictions(GBTRegressionModel.load(out), asked) == pytest.approx(
        collect_predictions(model, asked), rel=1e-12
    )
    with pytest.raises(ConfigurationError, match="already exists"):
        model.save(spark, out)
