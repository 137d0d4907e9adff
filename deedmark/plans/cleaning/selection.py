"""Reports on the rows kept and dropped by the selection rules and anomaly flags. Each uses a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import rules
from deedmark.functions.arithmetic import percentage
from deedmark.operators.reshape import explode_records, alias_columns
from deedmark.operators.sales import read_processed_sales
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.tables import read_guides


def record_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the guides that survive each successive selection rule, and those lost to it."""
    counts = rules.funnel_counts(scope)
    step_names = list(counts)
    steps = explode_records(
        {
            "step_no": step_no,
            "step_name": name,
            "n_rows": F.col(name),
            "n_dropped": F.col(prev_name) - F.col(name),
        }
        for step_no, (prev_name, name) in enumerate(
            zip(step_names[:1] + step_names, step_names), start=1
        )
    )
    return read_guides(spark, data_dir).agg(*alias_columns(counts)).select(steps)


def flag_crosstab(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the sales per combination of the two anomaly flags to show how much they overlap.

    A flag is `unknown` when an operand is null. A sale is marked `kept` only if both flags are `no`.
    """
    flag_labels = [
        F.when(F.col(flag), "yes")
        .when(~F.col(flag), "no")
        .otherwise("unknown")
        .alias(flag)
        for flag in ("low_m2", "low_ratio")
    ]
    counts = (
        read_processed_sales(spark, data_dir, scope)
        .groupBy(*flag_labels)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "kept", (F.col("low_m2") == "no") & (F.col("low_ratio") == "no")
    )


def _count_per_population(
    sales: DataFrame, conditions: Mapping[str, Column], scope: Scope
) -> DataFrame:
    """Count the sales matching each condition, returning one row for processed sales and one for valid sales."""
    populations = {"processed": F.lit(True), "valid": rules.is_plausible(scope)}
    return sales.agg(
        explode_records(
            {
                "population": population,
                "n_rows": F.count_if(in_population),
                **{
                    name: F.count_if(in_population & condition)
                    for name, condition in conditions.items()
                },
            }
            for population, in_population in populations.items()
        )
    )


def payment_month_divergence(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the sales whose tax payment month differs from the deal month.

    The share of such sales is why all time-based splits use the deal date rather than the sheet month.
    """
    payment_month = F.col("source_month")
    conditions = {
        "n_divergent": payment_month != rules.deal_month(),
        "n_unknown": payment_month.isNull(),
    }
    counts = _count_per_population(
        read_processed_sales(spark, data_dir, scope), conditions, scope
    )
    return counts.withColumn(
        "divergent_pct", percentage(F.col("n_divergent"), F.col("n_rows"))
    )


def zero_reference_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the sales with a reference value of zero, whose price the ratio flag cannot validate."""
    is_zero_reference = F.col("ref_value_share") == 0
    price = F.col("declared_value")
    conditions = {
        "n_zero_reference": is_zero_reference,
        "n_infinite_ratio": is_zero_reference & (price != 0),
        "n_nan_ratio": is_zero_reference & (price == 0),
    }
    return _count_per_population(
        read_processed_sales(spark, data_dir, scope), conditions, scope
    )
