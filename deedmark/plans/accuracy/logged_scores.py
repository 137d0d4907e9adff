"""Per-model reports on `holdout_scores`.

Only rows with a finite price and prediction are used, and the log is not deduplicated.
Error is defined as price minus prediction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions.metrics import accuracy, is_scorable
from deedmark.operators import scores
from deedmark.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores").filter(is_scorable())


def monthly_accuracy(scores_df: DataFrame) -> DataFrame:
    """Compute row count, MAE, RMSE and R² per model and month from a batch or streaming prediction log."""
    valid_df = scores_df.filter(is_scorable() & F.col("deal_date").isNotNull())
    month = F.trunc("deal_date", "month").alias("month_start")
    return valid_df.groupBy("model", month).agg(
        F.count("*").alias("n_rows"), *accuracy()
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, RMSE, R² and exact median absolute error, and count its unscorable rows."""
    return scores.overall_metrics(read_table(spark, data_dir, "holdout_scores"))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's monthly metrics, count its wins, and select the best model unless there is a tie."""
    monthly_metrics = monthly_accuracy(read_table(spark, data_dir, "holdout_scores"))
    return scores.summarise_backtest(
        scores.with_monthly_wins(monthly_metrics, "month_start"), "model"
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact upper quantiles of price and absolute error to show how heavy-tailed they are."""
    return scores.quantiles_of_errors(_read_scores(spark, data_dir))


def error_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE per actual price band, lowest MAE first."""
    return scores.mae_by_band(_read_scores(spark, data_dir))


def error_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE per building pattern, highest MAE first."""
    return scores.mae_by_pattern(_read_scores(spark, data_dir))


def worst_errors(
    spark: SparkSession, data_dir: str, length: int = scores.WORST_ERRORS_LISTED
) -> DataFrame:
    """List each model's largest errors with the features of those sales."""
    return scores.largest_errors(_read_scores(spark, data_dir), length)


def error_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model tends to overpredict or underpredict."""
    return scores.direction_of_errors(_read_scores(spark, data_dir))


def high_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics on the few sales priced at five million or more, which dominate RMSE."""
    return scores.high_value_metrics(_read_scores(spark, data_dir))


def worst_error_areas(
    spark: SparkSession, data_dir: str, length: int = scores.WORST_ERRORS_COMPARED
) -> DataFrame:
    """Compare the median area of each model's highest-error sales with that of all its scored sales.

    A large difference indicates that the model performs especially poorly on large apartments.
    """
    return scores.areas_of_largest_errors(_read_scores(spark, data_dir), length)
