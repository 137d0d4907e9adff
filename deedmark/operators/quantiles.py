"""Exact medians and quantiles for groups of any size.

Spark's exact percentile functions buffer every distinct value of a group in one task's memory.
This module avoids that. The first scan builds a log-scale histogram to find the few buckets that
contain the target positions, and a second scan counts the distinct values in those buckets only.
Buckets that are still too large to sort are iteratively subdivided into finer ones.
Every step aggregates before it shuffles, so hot groups and heavily duplicated values do not cause skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmark.functions.arithmetic import integer_divide
from deedmark.operators.lookup import LookupTable
from deedmark.sources.storage import checkpoint_dataframe

Positions = Callable[[Column], Column]

# Maximum number of values per bucket that a single task has to sort.
MAX_SORTED_VALUES = 1_000_000
# A bucket spans 1/32 on the natural log scale (about 2**48 doubles), so refinement takes at most five iterations.
BUCKETS_PER_LOG_UNIT = 32
SLICES = 4096
# Below the natural logarithm of the smallest positive double.
LOG_FLOOR = -746


def _magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in `value` and needs no data statistics."""
    scaled_log = (F.log(F.abs(value)) - LOG_FLOOR) * BUCKETS_PER_LOG_UNIT
    return F.coalesce(F.floor(F.signum(value) * scaled_log), F.lit(0))


def _bucket_contains(position: Column) -> Column:
    return (position >= F.col("_below")) & (position < F.col("_below") + F.col("_size"))


def _find_target_buckets(
    values: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    get_positions: Positions,
) -> DataFrame:
    """Count the values per bucket and keep the buckets that contain a target position.

    Each row of `values` represents `_copies` equal values. A bucket holds `_size` values in `_entries`
    rows, ranging from `_low` to `_high`; `_below` is its offset among the group's `n_values` sorted values.
    In the input, `_below` is the offset of the parent bucket from the previous iteration.
    """
    bucket_stats = values.groupBy(
        *group_cols, "n_values", "_below", bucket.alias("_bucket")
    ).agg(
        F.sum("_copies").alias("_size"),
        F.count("*").alias("_entries"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    parent_window = Window.partitionBy(*group_cols, "_below").orderBy("_low")
    total = F.sum("_size").over(
        parent_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_total = F.sum("_size").over(
        parent_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    buckets_with_offsets = bucket_stats.drop("_bucket").withColumns(
        {
            "n_values": F.coalesce("n_values", total),
            "_below": F.col("_below") + running_total - F.col("_size"),
        }
    )
    return buckets_with_offsets.filter(
        F.exists(get_positions(F.col("n_values")), _bucket_contains)
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    get_positions: Positions,
) -> DataFrame:
    """Return the values at the target positions of each group's sorted measures, ignoring null and NaN.

    `get_positions` maps a group's value count to an array of 0-based positions. The result has the
    keys, `measure`, `n_values`, the `index` in that array and the `value`; groups without values are
    omitted. `df` is scanned twice and must be deterministic.
    """
    group_cols = [*keys, "measure"]
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    is_oversized = (F.col("_entries") > MAX_SORTED_VALUES) & (low < high)

    def build_bucket_lookup(values_df: DataFrame, bucket: Column) -> LookupTable:
        return LookupTable.of(
            _find_target_buckets(values_df, group_cols, bucket, get_positions),
            crowded=F.count_if(is_oversized),
        )

    def join_buckets(bucket_lookup: LookupTable, values_df: DataFrame) -> DataFrame:
        return bucket_lookup.join_to(
            values_df, group_cols, where=value.between(low, high)
        )

    exploded_measures = F.posexplode(
        F.array(*measures.values()).cast("array<double>")
    ).alias("measure", "value")
    values = df.select(*keys, exploded_measures, F.lit(1).alias("_copies")).dropna(
        subset="value"
    )
    initial_state = {"n_values": F.lit(None).cast("bigint"), "_below": F.lit(0)}
    buckets = build_bucket_lookup(
        values.withColumns(initial_state), _magnitude_bucket(value)
    )
    if buckets.figures["crowded"]:
        values = checkpoint_dataframe(
            join_buckets(buckets, values)
            .groupBy(*group_cols, value)
            .agg(F.count("*").alias("_copies"))
        )
    while buckets.figures["crowded"]:
        buckets = build_bucket_lookup(
            join_buckets(buckets, values),
            F.floor(F.try_divide(value - low, high - low) * SLICES),
        )
    return (
        _find_target_buckets(
            join_buckets(buckets, values), group_cols, value, get_positions
        )
        .select(
            "*",
            F.posexplode(get_positions(F.col("n_values"))).alias("index", "_position"),
        )
        .filter(_bucket_contains(F.col("_position")))
        .withColumn("measure", F.get(F.lit(list(measures)), "measure"))
        .select(*group_cols, "n_values", "index", low.alias("value"))
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    permilles: Sequence[int],
) -> DataFrame:
    """Compute nearest-rank quantiles, returning the keys, `measure`, `permille` and `value`."""
    levels = F.lit(list(permilles))

    def get_nearest_ranks(n_values: Column) -> Column:
        return F.transform(
            levels, lambda level: integer_divide((n_values - 1) * level + 500, 1000)
        )

    order_stats = order_statistics(df, keys, measures, get_nearest_ranks)
    return order_stats.select(
        *keys, "measure", F.get(levels, "index").alias("permille"), "value"
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    count_as: str | None = None,
) -> DataFrame:
    """Return one row per group with each measure's median, the mean of its two middle values.

    `count_as` adds a column with the highest value count across the measures. Without keys,
    the result always has exactly one row.
    """

    def get_middle_positions(n_values: Column) -> Column:
        return F.array(integer_divide(n_values - 1, 2), integer_divide(n_values, 2))

    half_value = F.col("value") / 2
    agg_exprs = [
        F.sum(F.when(F.col("measure") == name, half_value)).alias(name)
        for name in measures
    ]
    if count_as:
        agg_exprs.insert(0, F.coalesce(F.max("n_values"), F.lit(0)).alias(count_as))
    return (
        order_statistics(df, keys, measures, get_middle_positions)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
