"""Permutation feature importance using global permutations, regardless of dataset size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedmark.functions.metrics import mae
from deedmark.operators.ranking import with_row_index


def permute_features(
    df: DataFrame, n_rows: int, features: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Return a copy of the rows per `repeat` and `feature`, with that feature's values permuted.

    Sorting by a seeded hash of `row_id` gives each repeat a random order. Each row in `row_id` order
    takes its value from the row at the same position in the random order. Positions are unique,
    so the join has no skew. All features share one permutation per repeat.
    """
    indexed_df = with_row_index(df, ["row_id"], "position")
    repeated_df = df.select(
        "row_id",
        F.struct(*features).alias("donor"),
        F.explode(F.lit(list(range(repeats)))).alias("repeat"),
    )
    permuted_df = with_row_index(
        repeated_df,
        ["repeat", F.xxhash64(F.lit(seed), "repeat", "row_id"), "row_id"],
        "position",
    )
    donor_df = permuted_df.select(
        "repeat", "donor", (F.col("position") % n_rows).alias("position")
    )
    permuted_columns = {
        name: F.when(F.col("feature") == name, F.col("donor")[name]).otherwise(
            F.col(name)
        )
        for name in features
    }
    # The joined rows are small but expensive to score, so AQE must not coalesce their partitions.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        donor_df.repartition(n_partitions, "position")
        .join(indexed_df.hint("merge"), "position")
        .withColumn("feature", F.explode(F.lit(list(features))))
        .withColumns(permuted_columns)
        .select("repeat", "feature", *df.columns)
    )


def rank_features(
    predict: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    features: Sequence[str],
    repeats: int,
    seed: int,
) -> DataFrame:
    """Return each feature's rank and the mean and population standard deviation of its MAE increase."""
    n_rows, baseline_mae = predict(df).agg(F.count("*"), mae()).first()
    permuted_df = permute_features(
        df.select("row_id", *features, "actual_value"), n_rows, features, repeats, seed
    )
    return (
        predict(permuted_df)
        .groupBy("feature", "repeat")
        .agg(F.count("*").alias("n_rows"), (mae() - baseline_mae).alias("increase"))
        .groupBy("feature", "n_rows")
        .agg(
            F.avg("increase").alias("mean_increase"),
            F.stddev_pop("increase").alias("std_increase"),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.orderBy(F.desc("mean_increase"), "feature")),
        )
    )
