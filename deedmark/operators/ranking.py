"""Top-N, row indexes and running totals that avoid moving a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmark.sources.storage import checkpoint_dataframe

Order = Sequence[Column | str]

TOP_N_BUCKETS = 256
# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
ROW_NUMBER_BITS = 33


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first `n` rows in a total order, with a 1-based rank in `place`. Only those rows are ranked."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return each group's first `n` rows in a total order, with a 1-based rank in `place`.

    Spark limits every input partition to `n` rows per group before the shuffle. Rows are then ranked
    within buckets of partitions, so a group's final task sees at most `TOP_N_BUCKETS * n` rows.
    """

    def keep_top_n(candidates: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(F.col("place") <= n)

    bucketed_df = df.withColumn("_lane", F.spark_partition_id() % TOP_N_BUCKETS)
    return keep_top_n(keep_top_n(bucketed_df, *keys, "_lane"), *keys).drop("_lane")


def with_row_index(df: DataFrame, order_by: Order, index_col: str) -> DataFrame:
    """Add each row's 0-based index in a total order.

    Rows are numbered within each partition of a range-partitioned sort, then offset by the sizes of the
    preceding partitions. The sort is checkpointed because recomputing it would pick different range boundaries.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partitioned_df = sorted_df.withColumn(
        "_partition", F.shiftright("_id", ROW_NUMBER_BITS)
    )
    preceding_count = F.sum("count").over(Window.orderBy("_partition")) - F.col("count")
    # Only two values per sort partition, regardless of the row count.
    offsets = (
        partitioned_df.groupBy("_partition")
        .count()
        .select("_partition", preceding_count.alias("_offset"))
    )
    return (
        partitioned_df.join(F.broadcast(offsets), "_partition")
        .withColumn(index_col, F.col("_offset") + F.col("_id") % 2**ROW_NUMBER_BITS)
        .drop("_partition", "_id", "_offset")
    )


def with_running_totals(
    df: DataFrame, order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_so_far`, each column's cumulative sum in a total order, including the current row.

    As in `with_row_index`, each range partition is summed separately, then offset by the preceding totals.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order_by).withColumn(
            "_partition", F.spark_partition_id()
        )
    )
    offset_window = Window.orderBy("_partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = (
        Window.partitionBy("_partition")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in columns)
    )
    # Only one row per sort partition, regardless of the row count.
    totals = partitioned_df.groupBy("_partition").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return (
        partitioned_df.join(
            F.broadcast(totals.select("_partition", offsets.alias("_earlier"))),
            "_partition",
        )
        .withColumns(
            {
                f"{name}_so_far": F.col("_earlier")[name]
                + F.sum(name).over(local_window)
                for name in columns
            }
        )
        .drop("_partition", "_earlier")
    )
