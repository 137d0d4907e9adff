"""Build the dashboard and model datasets from a stored processed table after validating its dates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.audit import AuditResult, check_zero_counts
from deedmark.ml.features import select_model_rows
from deedmark.operators.reshape import explode_records, union_by_name
from deedmark.operators.sales import (
    load_processed_table,
    misdated_sales,
    open_processed_table,
    read_purchases,
    valid_sales,
    with_derived_columns,
)
from deedmark.plans.cleaning.processed import write_processed_table
from deedmark.plans.market.figures import key_figures
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.session import run_concurrently
from deedmark.sources.output import JobOutput
from deedmark.sources.tables import PROCESSED_TABLE, read_guides, write_table

MARKET_COLUMNS = (
    "row_id",
    "deal_date",
    "deal_month",
    "cep8",
    "cep4",
    "pattern_code",
    "pattern_desc",
    "built_area",
    "declared_value",
    "value_m2",
)
DATE_VIOLATIONS = ("null_date", "outside_year")


def build_datasets(processed_df: DataFrame, scope: Scope) -> dict[str, DataFrame]:
    """Build the dashboard dataset and the full-year and per-split model datasets. Each reads only its own months."""
    periods = {"production": scope.whole_year, **scope.splits}
    market_df = valid_sales(processed_df).select(*MARKET_COLUMNS)
    return {
        "market": market_df,
        **{
            name: select_model_rows(processed_df, period)
            for name, period in periods.items()
        },
    }


def deliver_datasets(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Write five datasets from a stored processed table to `datasets` and return one summary row for each.

    The datasets are `market`, `production`, `train`, `validation` and `test`. The guides are not read. A
    missing column, or a deal date that is null or outside the year, fails the job before anything is written.
    """
    datasets = build_datasets(load_processed_table(spark, path, scope), scope)
    output = JobOutput.at(spark, output_dir)
    write_tasks = [
        partial(write_table, df, output.path(f"datasets/{name}"))
        for name, df in datasets.items()
    ]
    df = union_by_name(
        written_df.select(
            F.lit(name).alias("dataset"),
            "pattern_code",
            "cep4",
            "declared_value",
            "built_area",
        )
        for name, written_df in zip(datasets, run_concurrently(spark, write_tasks))
    )
    cardinality_df = (
        df.select("dataset", "pattern_code", "cep4")
        .distinct()
        .groupBy("dataset")
        .agg(
            F.count_distinct("pattern_code").alias("n_patterns"),
            F.count_distinct("cep4").alias("n_prefixes"),
        )
    )
    count_columns = ["n_rows", "n_patterns", "n_prefixes"]
    return (
        spark.range(1)
        .select(explode_records({"dataset": name} for name in datasets))
        .join(
            key_figures(df, ["dataset"]).withColumnRenamed("n_sales", "n_rows"),
            "dataset",
            "left",
        )
        .join(cardinality_df, "dataset", "left")
        .fillna(0, count_columns)
        .select(
            "dataset", *count_columns, "median_value", "median_area", "median_value_m2"
        )
    )


def processed_to_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Clean the guides once into the processed table, then write all datasets from that table alone."""
    output = JobOutput.at(spark, output_dir)
    write_processed_table(read_guides(spark, data_dir), output, scope)
    return deliver_datasets(spark, output.path(PROCESSED_TABLE), output.folder, scope)


def audit_model_dates(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> AuditResult:
    """Reject a stored table as model input if any deal date is null or outside the year, and report those rows.

    Dates are validated before any filtering. `model_rows` is written to the output folder only if the
    audit passes, because dropping the invalid rows would hide an error in how the table was built.
    """
    input_df = open_processed_table(spark, path)
    output = JobOutput.at(spark, output_dir)
    violations_df = output.report_table(
        "misdated_sales", misdated_sales(input_df, scope)
    )
    violation_counts = dict.fromkeys(DATE_VIOLATIONS, 0) | dict(
        violations_df.groupBy("reason").count().collect()
    )
    output.report_figures("model_dates", n_offered=input_df.count(), **violation_counts)
    audit = AuditResult(
        violations_df, check_zero_counts(violation_counts, DATE_VIOLATIONS)
    )
    if audit.passed:
        write_table(
            select_model_rows(input_df, scope.whole_year), output.path("model_rows")
        )
    return audit.reported(output, "model_date_gate")


def model_date_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Run the model date audit on all whole-apartment purchases and return the rows that fail it.

    All purchases are written to `offered`, regardless of date. An empty result means the audit passed.
    Run the same check as `audit_model_dates` to get a non-zero exit status on failure.
    """
    output = JobOutput.at(spark, output_dir)
    write_table(
        with_derived_columns(read_purchases(spark, data_dir, scope), scope),
        output.path("offered"),
    )
    return audit_model_dates(spark, output.path("offered"), output.folder, scope).result
