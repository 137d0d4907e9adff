"""Price models. Each is fitted on training data and adds a `predicted_value` column to the rows it scores."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmark.errors import DataCheckError
from deedmark.functions.metrics import accuracy
from deedmark.ml.boosting import BoostingSettings, boost, boost_many
from deedmark.ml.encoding import PriceTargetEncoder, Scaler, CategoryOneHotEncoder
from deedmark.ml.ensemble import Ensemble
from deedmark.ml.features import (
    CATEGORIES,
    FEATURES,
    FEATURES_WITH_MONTH,
    numeric_features,
    check_no_leakage,
)
from deedmark.ml.forest import ForestSettings, fit_part
from deedmark.ml.splits import Holdout
from deedmark.ml.trees import TrainingSet, to_blocks, distribute_blocks
from deedmark.operators.quantiles import medians
from deedmark.operators.reshape import union_by_name
from deedmark.session import run_concurrently
from deedmark.sources.storage import checkpoint_dataframe, drop_checkpoint

log = logging.getLogger(__name__)

ROWS_PER_PARTITION = 200_000
# Each tree shuffles its own sample, so the forest is fitted in batches that free their shuffle files after scoring.
TREES_PER_BATCH = 10
MAX_CONCURRENT_BATCHES = 3


def training_median(holdout: Holdout) -> float:
    """Return the median training price, used as the baseline prediction."""
    return medians(holdout.train, [], {"median": F.col("actual_value")}).first()[0]


def predict_linear(
    holdout: Holdout, features: Sequence[str] = FEATURES_WITH_MONTH
) -> DataFrame:
    """Score the held-out rows using ordinary least squares on standardised and one-hot encoded features.

    Each feature's last indicator is dropped to avoid collinearity with the intercept. Unseen
    categories map to the first category if there is no pooled bucket.
    """
    check_no_leakage(features)
    encoder = CategoryOneHotEncoder.fit(holdout.train)
    scaler = Scaler.fit(holdout.train, numeric_features(features))
    scaled_columns = {
        f"{name}_z": scaler.standardised(name) for name in numeric_features(features)
    }
    slot_columns = [
        f"{name}_slot"
        for name in CATEGORIES
        if name in features and encoder.width(name) > 1
    ]
    indicator_columns = [f"{slot}_indicators" for slot in slot_columns]

    def encode_features(df: DataFrame) -> DataFrame:
        return encoder.apply(df).fillna(0, slot_columns).withColumns(scaled_columns)

    stages = [
        *(
            [OneHotEncoder(inputCols=slot_columns, outputCols=indicator_columns)]
            if slot_columns
            else []
        ),
        VectorAssembler(
            inputCols=[*scaled_columns, *indicator_columns], outputCol="features"
        ),
        # MLlib uses an iterative solver only if the columns are collinear or too numerous for a direct solve.
        LinearRegression(
            labelCol="actual_value",
            predictionCol="predicted_value",
            maxIter=5_000,
            tol=1e-14,
        ),
    ]
    model = Pipeline(stages=stages).fit(encode_features(holdout.train))
    return model.transform(encode_features(holdout.held_out)).select(
        *holdout.held_out.columns, "predicted_value"
    )


def _assemble_tree_features(
    df: DataFrame,
    encoder: PriceTargetEncoder,
    features: Sequence[str],
    as_training_rows: bool = False,
) -> DataFrame:
    input_columns = [
        f"{name}_level" if name in CATEGORIES else name for name in features
    ]
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
        encoder.apply(df, as_training_rows)
    )


def _prepare_tree_training_data(
    train: DataFrame, n_rows: int, features: Sequence[str]
) -> tuple[DataFrame, PriceTargetEncoder]:
    """Return the encoded training data, checkpointed in a deterministic layout, and the fitted encoder.

    Subsampling depends on partition and row position. Partitioning and sorting by `row_id` makes training
    reproducible across file layouts, cluster sizes and task retries, and avoids skew from hot locations.
    """
    check_no_leakage(features)
    if not n_rows:
        raise DataCheckError("There are no rows to train on.")
    encoder = PriceTargetEncoder.fit(train)
    encoded_df = _assemble_tree_features(
        train, encoder, features, as_training_rows=True
    ).select("row_id", "features", "actual_value")
    partitioned_df = encoded_df.repartition(
        1 + math.ceil(n_rows / ROWS_PER_PARTITION), "row_id"
    ).sortWithinPartitions("row_id")
    return checkpoint_dataframe(partitioned_df.drop("row_id")), encoder


def predict_forest(
    holdout: Holdout,
    settings: ForestSettings,
    features: Sequence[str] = FEATURES_WITH_MONTH,
) -> DataFrame:
    """Score the held-out rows with a forest of fully grown trees, clipping to the training price range."""
    train_df, encoder = _prepare_tree_training_data(
        holdout.train, holdout.n_train, features
    )
    query_df = checkpoint_dataframe(
        _assemble_tree_features(holdout.held_out, encoder, features).select(
            "row_id", "features"
        )
    )
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df, settings.max_bins)
    train_blocks = distribute_blocks(spark, [training_set])
    query_blocks = to_blocks(query_df, "row_id").cache()
    batches = [
        range(settings.trees)[start:][:TREES_PER_BATCH]
        for start in range(0, settings.trees, TREES_PER_BATCH)
    ]
    fit_jobs = [
        partial(
            fit_part, spark, training_set, train_blocks, query_blocks, settings, batch
        )
        for batch in batches
    ]
    try:
        batch_results = run_concurrently(spark, fit_jobs, MAX_CONCURRENT_BATCHES)
    finally:
        query_blocks.unpersist()
        drop_checkpoint(spark, train_blocks.unpersist())
    log.info(
        "The forest's deepest tree has %d levels",
        max(max(result.depths) for result in batch_results),
    )
    contributions_df = union_by_name(result.shares for result in batch_results)
    # Sum in ascending order so identical rows get identical floating-point results.
    total = F.aggregate(
        F.sort_array(F.collect_list("share")),
        F.lit(0.0),
        lambda acc, share: acc + share,
    )
    # Clipping is needed because, with very few rows, a tree can draw an empty sample and predict zero.
    min_price, max_price = train_df.agg(
        F.min("actual_value"), F.max("actual_value")
    ).first()
    clipped_total = F.least(F.greatest(total, F.lit(min_price)), F.lit(max_price))
    return holdout.held_out.join(
        contributions_df.groupBy("row_id").agg(clipped_total.alias("predicted_value")),
        "row_id",
    )


class FitArgs(NamedTuple):
    """Arguments for a single `PriceModel.fit` call."""

    train: DataFrame
    n_rows: int
    settings: BoostingSettings
    features: Sequence[str] = FEATURES


@dataclass(frozen=True)
class PriceModel:
    """Gradient-boosted trees and the target encoder they were trained with."""

    features: tuple[str, ...]
    levels: PriceTargetEncoder
    trees: Ensemble

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        n_rows: int,
        settings: BoostingSettings,
        features: Sequence[str] = FEATURES,
    ) -> Self:
        encoded_df, encoder = _prepare_tree_training_data(train, n_rows, features)
        return cls(tuple(features), encoder, boost(encoded_df, settings))

    @classmethod
    def fit_together(cls, fit_args: Sequence[FitArgs]) -> list[Self]:
        """Fit several models using shared passes, each with its own encoder. Equivalent to separate `fit` calls."""
        encoding_jobs = [
            partial(_prepare_tree_training_data, args.train, args.n_rows, args.features)
            for args in fit_args
        ]
        encoded_dfs, encoders = zip(
            *run_concurrently(fit_args[0].train.sparkSession, encoding_jobs)
        )
        ensembles = boost_many(encoded_dfs, [args.settings for args in fit_args])
        return [
            cls(tuple(args.features), *components)
            for args, *components in zip(fit_args, encoders, ensembles)
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_value` and an `unseen_prefix` flag for locations absent from the training data."""
        scored_df = self.trees.transform(
            _assemble_tree_features(df, self.levels, self.features)
        )
        return scored_df.select(
            *df.columns,
            "predicted_value",
            F.isnull("cep4_support").alias("unseen_prefix"),
        )

    def accuracy_in_stages(
        self, df: DataFrame, tree_counts: Sequence[int], as_training_rows: bool = False
    ) -> DataFrame:
        """Return `mae`, `rmse` and `r2` using the first N trees, for each N in `tree_counts`, keyed by `trees`.

        Set `as_training_rows` to use the same out-of-fold encoding as the fit, which gives the training loss.
        """
        encoded_df = _assemble_tree_features(
            df, self.levels, self.features, as_training_rows
        )
        scored_df = self.trees.transform_in_stages(
            encoded_df.select("features", "actual_value"), tree_counts
        )
        return checkpoint_dataframe(scored_df.groupBy("trees").agg(*accuracy()))
