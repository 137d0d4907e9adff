"""Streaming jobs for the `guides` table, using the same rules as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions.bands import price_band
from deedmark.functions.rules import funnel_counts
from deedmark.operators.sales import processed_sales, valid_sales
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.output import JobOutput
from deedmark.streaming.sinks import (
    append_rows,
    write_snapshot,
    stream_table,
    upsert_changes,
)


def stream_processed_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Clean newly arrived guides and append the year's apartment sales to `processed_sales`.

    The sink table has all source and derived columns; only the main ones are returned.
    """
    sales = processed_sales(stream_table(spark, data_dir, "guides"), scope)
    sink_df = append_rows(
        sales, JobOutput.at(spark, output_dir), "processed_sales", ["deal_month"]
    )
    return sink_df.select(
        "row_id",
        "source_month",
        "deal_date",
        "declared_value",
        "cep4",
        "age",
        "value_m2",
        "low_m2",
        "low_ratio",
    )


def stream_funnel_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain selection funnel counts per payment month in `funnel_by_month`; month 0 means unknown."""
    guides = stream_table(spark, data_dir, "guides").fillna({"source_month": 0})
    counts = [count.alias(f"n_{step}") for step, count in funnel_counts(scope).items()]
    funnel = guides.groupBy("source_month").agg(*counts)
    return write_snapshot(funnel, JobOutput.at(spark, output_dir), "funnel_by_month")


def stream_price_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Upsert counts of valid sales per deal month and price band into `price_bands`.

    A guide paid in a later month updates the count for its deal month and is included in `n_paid_later`.
    """
    sales = valid_sales(processed_sales(stream_table(spark, data_dir, "guides"), scope))
    counts = sales.groupBy(
        "deal_month", price_band(F.col("declared_value")).alias("price_band")
    ).agg(
        F.count("*").alias("n_sales"),
        F.count_if(F.col("source_month") > F.col("deal_month")).alias("n_paid_later"),
    )
    return upsert_changes(
        counts,
        JobOutput.at(spark, output_dir),
        "price_bands",
        ["deal_month", "price_band"],
    )
