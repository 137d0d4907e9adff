"""Encoded feature tables for inspection or external model training.

Encoders and scalers are fitted on the training split and applied to the training and validation splits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.ml.encoding import Scaler, CategoryOneHotEncoder, index_categories
from deedmark.ml.features import read_model_rows
from deedmark.ml.splits import split_name
from deedmark.scope import DEFAULT_SCOPE, Scope

SCALED_NAMES = {
    "built_area": "area_z",
    "age": "age_z",
    "ideal_fraction": "fraction_z",
    "deal_month": "month_z",
}


def _training_and_all_rows(
    spark: SparkSession, data_dir: str, scope: Scope, processed_path: str | None
) -> tuple[DataFrame, DataFrame]:
    model_df = read_model_rows(
        spark, data_dir, scope, scope.before_test, processed_path
    )
    periods = scope.selection_splits
    return model_df.filter(periods["train"].holds_deal()), model_df.withColumn(
        "split", split_name(periods)
    )


def category_vocabulary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """List which postal prefixes and patterns get their own one-hot index and which share the pooled index."""
    return index_categories(
        read_model_rows(spark, data_dir, scope, scope.splits["train"], processed_path)
    )


def one_hot_features(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Return each row's two active indices in a one-hot vector of size `width`: prefixes first, then patterns."""
    train_df, model_df = _training_and_all_rows(spark, data_dir, scope, processed_path)
    encoder = CategoryOneHotEncoder.fit(train_df)
    prefix_width = encoder.width("cep4")
    pattern_width = encoder.width("pattern_code")
    return encoder.apply(model_df).select(
        "row_id",
        "split",
        F.col("cep4_slot").alias("cep4_position"),
        (prefix_width + F.col("pattern_code_slot")).alias("pattern_position"),
        F.lit(prefix_width + pattern_width).alias("width"),
    )


def scaled_features(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Standardise the numeric features by their training mean and population standard deviation."""
    train_df, model_df = _training_and_all_rows(spark, data_dir, scope, processed_path)
    scaler = Scaler.fit(train_df, list(SCALED_NAMES))
    scaled_columns = [
        scaler.standardised(feature).alias(name)
        for feature, name in SCALED_NAMES.items()
    ]
    return model_df.select("row_id", "split", *scaled_columns)
