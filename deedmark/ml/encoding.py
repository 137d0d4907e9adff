"""Feature encoders, fitted on training data only and then applied to any DataFrame.

Rare categories are pooled into one bucket, which also receives unseen categories. Per-category
statistics stay in a DataFrame and are applied with a join, so there is no limit on cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmark.functions.arithmetic import is_finite
from deedmark.ml.features import CATEGORIES, FEATURES
from deedmark.operators.lookup import LookupTable
from deedmark.operators.reshape import explode_records, alias_columns

MIN_CATEGORY_ROWS = 10
FOLDS = 10
# Sentinel ID for an empty fold: excluding it keeps every row.
NO_FOLD = FOLDS
# Much coarser than floating-point error from summation order, so encodings are reproducible across runs.
LEVEL_DECIMALS = 6


def _aggregate_by_category(train_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per `feature` and `category`, with `n_rows`, `pooled` and the given aggregates."""
    categories = explode_records(
        {"feature": name, "category": F.col(name).cast("string")} for name in CATEGORIES
    )
    return (
        train_df.select("*", categories)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n_rows"), *alias_columns(aggregates))
        .withColumn("pooled", F.col("n_rows") < MIN_CATEGORY_ROWS)
    )


def _join_category_stats(
    df: DataFrame, lookup: LookupTable, feature: str, **columns: Column
) -> DataFrame:
    """Left join category statistics as `<feature>_<name>` columns, which are null for unseen categories."""
    stats_df = lookup.table.filter(F.col("feature") == feature).select(
        F.col("category").alias("_category"),
        *(column.alias(f"{feature}_{name}") for name, column in columns.items()),
    )
    keyed_df = df.withColumn("_category", F.col(feature).cast("string"))
    return (
        replace(lookup, table=stats_df)
        .join_to(keyed_df, ["_category"], "left")
        .drop("_category")
    )


def index_categories(train_df: DataFrame) -> DataFrame:
    """Assign each category a zero-based `slot`: unpooled categories in ascending order, then the pooled bucket."""
    numeric_category = F.when(
        F.col("feature") == "pattern_code", F.col("category").cast("bigint")
    )
    sort_key = F.when(~F.col("pooled"), F.struct(numeric_category, "category"))
    slot = (
        F.dense_rank().over(Window.partitionBy("feature").orderBy("pooled", sort_key))
        - 1
    )
    return _aggregate_by_category(train_df).withColumn("slot", slot)


@dataclass(frozen=True)
class CategoryOneHotEncoder:
    """Assigns a one-hot index to each category or pooled bucket, for the linear model."""

    learnt: LookupTable

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        aggregates = {}
        for name in CATEGORIES:
            slot = F.when(F.col("feature") == name, F.col("slot"))
            aggregates[f"{name}_pool"] = F.max(F.when(F.col("pooled"), slot))
            aggregates[f"{name}_width"] = F.max(slot) + 1
        return cls(LookupTable.of(index_categories(train_df), **aggregates))

    def width(self, feature: str) -> int:
        return self.learnt.figures[f"{feature}_width"] or 0

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_slot`, which is null only if the category is unseen and there is no pooled bucket."""
        for name in CATEGORIES:
            slot = F.coalesce(
                f"{name}_slot", F.lit(self.learnt.figures[f"{name}_pool"])
            )
            df = _join_category_stats(
                df, self.learnt, name, slot=F.col("slot")
            ).withColumn(f"{name}_slot", slot)
        return df


def fold_id() -> Column:
    """Assign a fold by hashing the features, so a tax form and its duplicates land in the same fold."""
    return F.pmod(F.xxhash64(*FEATURES), F.lit(FOLDS)).cast("int")


def _level(log_price_sum: Column, n_priced: Column) -> Column:
    return F.round(F.try_divide(log_price_sum, n_priced), LEVEL_DECIMALS)


@dataclass(frozen=True)
class PriceTargetEncoder:
    """Target-encodes each category or pooled bucket as its mean training log price per square metre.

    This lets a tree separate cheap and expensive locations with one split. It also keeps each row at
    five values, where one-hot encoding would produce hundreds to read at every tree level. Training
    rows are encoded out of fold to prevent target leakage.
    """

    learnt: LookupTable

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        log_price = F.log(F.try_divide("actual_value", "built_area"))
        priced_df = train_df.withColumns(
            {"log_price": F.when(is_finite(log_price), log_price), "fold": fold_id()}
        )
        out_of_fold_prices = [
            F.when(F.col("fold") != fold, F.col("log_price"))
            for fold in range(NO_FOLD + 1)
        ]
        sums, counts = (
            F.array(*map(aggregate, out_of_fold_prices))
            for aggregate in (F.sum, F.count)
        )
        return cls.from_table(
            _aggregate_by_category(priced_df, log_price_sums=sums, n_priced=counts)
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Self:
        """Build the encoder from out-of-fold category sums. An empty pooled bucket falls back to the global mean."""

        def pooled_mean(feature: str, fold: int) -> Column:
            def mean_where(condition: Column) -> Column:
                return _level(
                    *(
                        F.sum(F.when(condition, F.col(name)[fold]))
                        for name in ("log_price_sums", "n_priced")
                    )
                )

            matches_feature = F.col("feature") == feature
            return F.coalesce(
                mean_where(matches_feature & F.col("pooled")),
                mean_where(matches_feature),
                F.lit(0.0),
            )

        pooled_means = {
            name: F.array(*(pooled_mean(name, fold) for fold in range(NO_FOLD + 1)))
            for name in CATEGORIES
        }
        return cls(LookupTable.of(stats_df, **pooled_means))

    def apply(self, df: DataFrame, as_training_rows: bool = False) -> DataFrame:
        """Add `<feature>_level` (the encoding) and `<feature>_support` (training row count, null if unseen)."""
        fold = fold_id() if as_training_rows else F.lit(NO_FOLD)
        category_means = F.when(
            ~F.col("pooled"), F.zip_with("log_price_sums", "n_priced", _level)
        )
        for name in CATEGORIES:
            df = _join_category_stats(
                df, self.learnt, name, level=category_means, support=F.col("n_rows")
            )
            encoded_value = F.coalesce(
                F.col(f"{name}_level")[fold], F.lit(self.learnt.figures[name])[fold]
            )
            df = df.withColumn(f"{name}_level", encoded_value)
        return df


@dataclass(frozen=True)
class Scaler:
    """Standardises numeric features by training mean and population standard deviation (1 if constant)."""

    moments: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Self:
        def compute_moments(name: str) -> Column:
            has_variance = F.min(name) < F.max(name)
            mean = F.when(has_variance, F.avg(name)).otherwise(F.min(name))
            return F.struct(
                mean, F.when(has_variance, F.stddev_pop(name)).otherwise(1.0)
            ).alias(name)

        return cls(train_df.agg(*map(compute_moments, features)).first().asDict())

    def standardised(self, feature: str) -> Column:
        mean, stddev = self.moments[feature]
        return F.try_divide(F.col(feature) - F.lit(mean).cast("double"), F.lit(stddev))
