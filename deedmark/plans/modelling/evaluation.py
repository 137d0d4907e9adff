"""One-time evaluation on the December test set, using frozen hyperparameters and training on January to November."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.audit import ExpectedMetrics, raise_on_failures, check_expectations
from deedmark.functions.metrics import accuracy, signed_error
from deedmark.ml.boosting import BoostingSettings
from deedmark.ml.features import read_model_rows
from deedmark.ml.importance import rank_features
from deedmark.ml.lineup import DEFAULT_MODEL_CONFIGS, ModelConfigs
from deedmark.ml.models import PriceModel
from deedmark.ml.splits import ModelData, require_valid_split
from deedmark.operators import scores
from deedmark.plans.modelling.candidates import prediction_columns
from deedmark.scope import DEFAULT_SCOPE, TEST_MONTH, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.storage import checkpoint_dataframe


def read_year_data(
    spark: SparkSession, data_dir: str, scope: Scope, processed_path: str | None = None
) -> ModelData:
    """Read the model rows for the full year, including the test month."""
    return ModelData.of(
        read_model_rows(spark, data_dir, scope, scope.whole_year, processed_path)
    )


def score_test_month(data: ModelData, settings: BoostingSettings) -> DataFrame:
    """Score the test month with a model trained on all earlier months, and checkpoint the result for reuse."""
    holdout = data.hold_out(TEST_MONTH)
    return checkpoint_dataframe(
        PriceModel.fit(holdout.train, holdout.n_train, settings).predict(
            holdout.held_out
        )
    )


def evaluation_sizes(data: ModelData) -> dict[str, int]:
    return dict(zip(("train_rows", "test_rows"), data.sizes_at(TEST_MONTH)))


def evaluate(
    data: ModelData,
    settings: BoostingSettings,
    output: JobOutput,
    scope: Scope,
    expected: ExpectedMetrics | None = None,
) -> DataFrame:
    """Validate the split, score the test month, and report the row counts and metrics as `final_evaluation`."""
    require_valid_split(data.rows, scope.splits)
    raise_on_failures(
        check_expectations(evaluation_sizes(data), expected), "final evaluation"
    )
    scored_df = score_test_month(data, settings)
    metrics = scored_df.agg(*accuracy()).first().asDict()
    output.report_figures("final_evaluation", **evaluation_sizes(data), metrics=metrics)
    return scored_df


def final_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: ExpectedMetrics | None = None,
    lineup: ModelConfigs = DEFAULT_MODEL_CONFIGS,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Score every December sale using the frozen hyperparameters and report the final metrics.

    `expected` can specify the required `train_rows` and `test_rows` counts.
    """
    data = read_year_data(spark, data_dir, scope, processed_path)
    scored_df = evaluate(
        data, lineup.frozen, JobOutput.at(spark, output_dir), scope, expected
    )
    return scored_df.select(*prediction_columns(), signed_error().alias("signed_error"))


def final_error_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lineup: ModelConfigs = DEFAULT_MODEL_CONFIGS,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Compute the frozen model's December MAE by price band.

    Also reports the mean and median absolute error, price and error quantiles, MAE per
    pattern, the largest errors with their features and areas, the direction of the errors, and
    the errors on high-value sales.
    """
    predictions_df = score_test_month(
        read_year_data(spark, data_dir, scope, processed_path), lineup.frozen
    )
    scored_df = predictions_df.withColumnRenamed("row_id", "score_id").withColumn(
        "model", F.lit("frozen")
    )
    with JobOutput.at(spark, output_dir).reporting(
        regression_metrics=lambda: scores.overall_metrics(scored_df),
        error_quantiles=lambda: scores.quantiles_of_errors(scored_df),
        error_by_pattern=lambda: scores.mae_by_pattern(scored_df),
        worst_errors=lambda: scores.largest_errors(scored_df),
        worst_error_areas=lambda: scores.areas_of_largest_errors(scored_df),
        error_direction=lambda: scores.direction_of_errors(scored_df),
        high_value_errors=lambda: scores.high_value_metrics(scored_df),
    ):
        return scores.mae_by_band(scored_df).select("error_band", "n_rows", "mae")


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    repeats: int = 10,
    lineup: ModelConfigs = DEFAULT_MODEL_CONFIGS,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Rank features by the increase in the frozen model's MAE when each is permuted in the December test set."""
    holdout = read_year_data(spark, data_dir, scope, processed_path).hold_out(
        TEST_MONTH
    )
    model = PriceModel.fit(holdout.train, holdout.n_train, lineup.frozen)
    return rank_features(
        model.predict, holdout.held_out, model.features, repeats, lineup.frozen.seed
    )
