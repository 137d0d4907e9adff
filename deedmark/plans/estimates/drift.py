"""Monitor feature drift between estimate requests and the production model's training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.ml.features import CATEGORIES, FEATURES, read_model_rows
from deedmark.operators.ranking import with_running_totals
from deedmark.operators.requests import ACCEPTED, checked_requests, once_per_request
from deedmark.operators.reshape import explode_records, union_by_name
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.storage import checkpoint_dataframe
from deedmark.sources.tables import read_table

COUNT_COLUMNS = ("n_train", "n_requests")


def _value_counts(train_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Count each `number` or `category` value per `feature` in the training data and in the requests."""
    feature_values = explode_records(
        {
            "feature": name,
            "number": None if name in CATEGORIES else F.col(name).cast("double"),
            "category": F.col(name).cast("string") if name in CATEGORIES else None,
        }
        for name in FEATURES
    )
    combined_df = union_by_name(
        df.select(feature_values, F.lit(count_column).alias("side"))
        for count_column, df in zip(COUNT_COLUMNS, (train_df, requests_df))
    )
    count_exprs = [
        F.count_if(F.col("side") == count_column).alias(count_column)
        for count_column in COUNT_COLUMNS
    ]
    return combined_df.groupBy("feature", "number", "category").agg(*count_exprs)


def request_feature_drift(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Measure each feature's drift between accepted requests and training sales as a distance from 0 to 1.

    The distance is exact: Kolmogorov-Smirnov for numeric features and total variation for categorical ones.
    It is null if either dataset is empty. Each dataset is scanned once, and only its value counts are sorted.
    """
    validated_df = checked_requests(
        read_table(spark, data_dir, "estimate_requests"), scope
    )
    requests_df = once_per_request(
        validated_df.filter(F.col("outcome") == ACCEPTED), *FEATURES
    )
    train_df = read_model_rows(spark, data_dir, scope, scope.whole_year, processed_path)
    counts_df = checkpoint_dataframe(_value_counts(train_df, requests_df))
    totals = (
        counts_df.filter(F.col("feature") == FEATURES[0])
        .agg(*(F.zeroifnull(F.sum(count_column)) for count_column in COUNT_COLUMNS))
        .first()
    )
    sample_sizes = [
        F.lit(total).cast("bigint").alias(count_column)
        for count_column, total in zip(COUNT_COLUMNS, totals)
    ]

    def abs_proportion_diff(suffix: str) -> Column:
        train_share, request_share = (
            F.try_divide(count_column + suffix, F.lit(total))
            for count_column, total in zip(COUNT_COLUMNS, totals)
        )
        return F.abs(train_share - request_share)

    distance = F.when(
        F.col("feature").isin(*CATEGORIES), F.sum(abs_proportion_diff("")) / 2
    ).otherwise(F.max(abs_proportion_diff("_so_far")))
    # Each preceding feature adds exactly 1 to both cumulative proportions, so it cancels out in the difference.
    distances_df = (
        with_running_totals(counts_df, ["feature", "number", "category"], COUNT_COLUMNS)
        .groupBy("feature")
        .agg(F.when(distance > 1, 1.0).otherwise(distance).alias("distance"))
    )
    features_df = spark.range(1).select(
        explode_records({"feature": name} for name in FEATURES), *sample_sizes
    )
    return features_df.join(distances_df, "feature", "left")
