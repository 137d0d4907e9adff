"""The modelling table and data quality checks on its inputs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.functions import rules
from deedmark.functions.arithmetic import is_finite, rounded_percentage
from deedmark.ml.features import (
    FEATURES,
    FEATURES_WITH_MONTH,
    FLAGS,
    LEAKING_COLUMNS,
    TARGET,
    numeric_features,
    check_no_leakage,
)
from deedmark.operators.reshape import explode_records, union_by_name
from deedmark.operators.sales import read_processed_sales, read_valid_sales, valid_sales
from deedmark.scope import ALL_MONTHS, DEFAULT_SCOPE, Period, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.storage import checkpoint_dataframe
from deedmark.sources.tables import require_columns


def model_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exclude_flagged: bool = False,
    include_month: bool = True,
    start: date | None = None,
    end: date | None = None,
    features: Sequence[str] = FEATURES,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Build the modelling table: ordered features, target, anomaly flags and deal date.

    Columns that leak the target are rejected as features. Sales with a null feature or target are
    dropped and reported. `start` (inclusive) and `end` (exclusive) filter by deal date and must be
    provided together.
    """
    check_no_leakage(features)
    if (start is None) != (end is None):
        raise ConfigurationError(
            "Give both the start and the end of the date range, or neither."
        )
    sales_df = read_processed_sales(spark, data_dir, scope, processed_path)
    if start is not None:
        sales_df = sales_df.filter(Period(start, end).holds_sale())
    required_columns = [
        *dict.fromkeys([*features, "deal_month"] if include_month else features),
        TARGET,
    ]
    output_columns = ["row_id", *required_columns, *FLAGS, "deal_date"]
    require_columns(sales_df, output_columns, "processed table")

    null_columns = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in required_columns))
    )
    incomplete_df = sales_df.select(
        "row_id", null_columns.alias("null_columns")
    ).filter(F.size("null_columns") > 0)
    JobOutput.at(spark, output_dir).report_table("incomplete_sales", incomplete_df)
    return (
        (valid_sales(sales_df) if exclude_flagged else sales_df)
        .dropna(subset=required_columns)
        .select(*output_columns)
    )


def model_input_audit(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Count the nulls in each feature, target and flag column that would exclude sales from modelling.

    The job fails if a stored table has a deal date that is null or outside the year.
    """
    sales_df = read_processed_sales(spark, data_dir, scope, processed_path)
    input_columns = [*FEATURES, TARGET, *FLAGS]
    require_columns(sales_df, [*input_columns, "deal_date"], "processed table")
    counts_df = sales_df.agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in input_columns),
    )
    return counts_df.select(
        explode_records(
            {
                "column_name": name,
                "n_null": F.col(name),
                "n_rows": F.col("n_rows"),
                "passed": F.col(name) == 0,
            }
            for name in input_columns
        )
    )


def model_data_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Count monthly sales before and after excluding anomalies, with each month's share of valid sales.

    Month 0 is the annual total. Also reports how many sales have only one anomaly flag or both. The
    job fails if a stored table has a deal date that is null or outside the year.
    """
    low_m2 = F.col("low_m2")
    low_ratio = F.col("low_ratio")
    is_valid = ~low_m2 & ~low_ratio
    valid_date = F.when(is_valid, F.col("deal_date"))
    profile_conditions = {
        "n_sales": F.lit(True),
        "n_valid": is_valid,
        "n_removed": rules.is_false_or_null(is_valid),
    }
    flag_conditions = {
        "only_low_m2": low_m2 & ~low_ratio,
        "only_low_ratio": low_ratio & ~low_m2,
        "both_flags": low_m2 & low_ratio,
        "unknown_flag": low_m2.isNull() | low_ratio.isNull(),
    }
    monthly_df = checkpoint_dataframe(
        read_processed_sales(spark, data_dir, scope, processed_path)
        .groupBy("deal_month")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in (profile_conditions | flag_conditions).items()
            ),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )
    annual_df = monthly_df.agg(
        F.lit(ALL_MONTHS).cast("tinyint").alias("deal_month"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in profile_conditions | flag_conditions
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    totals = annual_df.first()
    JobOutput.at(spark, output_dir).report_figures(
        "anomaly_flags", **{name: totals[name] for name in flag_conditions}
    )
    valid_pct = rounded_percentage(F.col("n_valid"), F.lit(totals.n_valid))
    return (
        union_by_name([annual_df, monthly_df])
        .drop(*flag_conditions)
        .withColumn("pct", valid_pct)
    )


def leakage_screen(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES_WITH_MONTH,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Correlate the numeric features and known leakage columns with the price of valid sales.

    A feature that correlates as strongly as the leakage columns should be reviewed for target leakage.
    The job fails if `features` contains a known leakage column.
    """
    check_no_leakage(features)
    candidates = [*numeric_features(features), *LEAKING_COLUMNS]
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    pairs_df = (
        read_valid_sales(spark, data_dir, scope, processed_path)
        .unpivot(TARGET, candidates, "candidate", "value")
        .select(
            "candidate",
            finite_value.alias("x"),
            F.when(finite_value.isNotNull(), F.col(TARGET)).alias("y"),
        )
    )
    # Avoid `corr`: it divides by zero for a constant column, which raises an error in ANSI mode.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.when(
        both_vary,
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    correlations_df = pairs_df.groupBy("candidate").agg(
        F.count("x").alias("n_rows"), correlation.alias("correlation")
    )
    candidates_df = spark.range(1).select(
        explode_records(
            {"candidate": name, "blocked": name in LEAKING_COLUMNS}
            for name in candidates
        )
    )
    return candidates_df.join(correlations_df, "candidate", "left").fillna(
        {"n_rows": 0}
    )
