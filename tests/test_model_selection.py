"""Tests for model selection and evaluation jobs: reporting with small ensembles, accuracy with full-size ones."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel

from deedmark.errors import DataCheckError
from deedmark.ml.lineup import DEFAULT_MODEL_CONFIGS
from deedmark.plans.modelling import evaluation
from tests.comparison import figures
from tests.lineups import FAST_LINEUP, make_boosting_settings
from tests.tables import make_guide, read_rows, write_tables


def compute_reference_metrics(actual, predicted) -> tuple:
    errors = actual - predicted
    return (
        errors.abs().mean(),
        np.sqrt((errors**2).mean()),
        1 - (errors**2).mean() / actual.var(ddof=0),
    )


def test_default_model_configs():
    grid = [
        (settings.depth, settings.rate, settings.trees)
        for settings in DEFAULT_MODEL_CONFIGS.grid
    ]
    assert len(set(grid)) == 12 and grid == sorted(grid)
    assert (
        DEFAULT_MODEL_CONFIGS.frozen
        == DEFAULT_MODEL_CONFIGS.finalists["A"]
        == DEFAULT_MODEL_CONFIGS.grid[-1]
    )
    assert grid[-1] == (8, 0.05, 800)


def test_error_analysis_matches_final_predictions(spark, odd_tables, out):
    predictions = evaluation.final_evaluation(
        spark, odd_tables, lineup=FAST_LINEUP
    ).toPandas()
    errors = predictions.signed_error.abs()
    errors_by_band = errors.groupby(
        np.digitize(predictions.actual, [3e5, 5e5, 1e6, 2e6, 5e6]) + 1
    )

    bands = (
        evaluation.final_error_analysis(spark, odd_tables, out, FAST_LINEUP)
        .orderBy("error_band")
        .collect()
    )
    assert bands == [
        (band, len(group), pytest.approx(group.mean()))
        for band, group in errors_by_band
    ]
    (metrics,) = read_rows(f"{out}/reports/regression_metrics")
    assert (metrics["mae"], metrics["median_abs_error"]) == pytest.approx(
        (errors.mean(), errors.median())
    )
    (direction,) = read_rows(f"{out}/reports/error_direction")
    assert direction["n_above"] == (predictions.predicted > predictions.actual).sum()
    worst_errors = sorted(
        row["abs_error"] for row in read_rows(f"{out}/reports/worst_errors")
    )
    assert worst_errors == sorted(errors)[-20:]
    assert len(read_rows(f"{out}/reports/error_quantiles")) == 7
    assert sum(
        row["n_rows"] for row in read_rows(f"{out}/reports/error_by_pattern")
    ) == len(predictions)


def test_error_analysis_does_not_build_mllib_model(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(GBTRegressionModel, "read", None)
    data_dir = write_tables(
        tmp_path,
        guides=[
            make_guide(1),
            make_guide(2, deal_date=date(2025, 12, 5), declared_value=7e5),
        ],
    )
    bands = evaluation.final_error_analysis(
        spark,
        data_dir,
        lineup=replace(FAST_LINEUP, frozen=make_boosting_settings(1, 2)),
    )
    assert bands.collect() == [(3, 1, 1e5)]


@pytest.mark.parametrize(
    ("job", "figure"), [(evaluation.final_evaluation, "test_rows")]
)
def test_unexpected_row_count_fails_before_training(spark, odd_tables, job, figure):
    with pytest.raises(DataCheckError, match=f"{figure} is .*, expected 1"):
        job(spark, odd_tables, expected={figure: 1})
