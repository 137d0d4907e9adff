"""Publish each workbook's processed sales only after it passes every data quality gate.

`ingest` requires twelve monthly sheets with the official header, and `interim` requires rows in each.
`clean` requires at least one sale, and a plausible postal code and age on every sale. `processed` requires
each sale to have a postal code, a positive price and area, and a fraction in (0, 1].
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.audit import AuditResult, ExpectedMetrics, check_expectations
from deedmark.operators.lookup import LookupTable
from deedmark.operators.reshape import explode_records, alias_columns, union_by_name
from deedmark.operators.sales import processed_sales
from deedmark.operators.sheets import workbook_months
from deedmark.plans.cleaning.processed import row_faults, value_violations
from deedmark.plans.ingestion.workbooks import ingest_workbooks
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.storage import checkpoint_dataframe
from deedmark.sources.tables import (
    PROCESSED_TABLE,
    read_table,
    replace_partitions,
    write_table,
)

RELEASED = "released"
EXPECTABLE = ("n_rows", "n_sales", "low_m2", "low_ratio", "both_flags", "either_flag")

ExpectedByWorkbook = Mapping[int | str, ExpectedMetrics]


class _ValidationState:
    """Tracks the workbooks that have passed every gate so far (`going`) and those rejected (`stops`)."""

    def __init__(self, workbooks: DataFrame, output: JobOutput) -> None:
        self.going = workbooks
        self.stops = []
        self._output = output

    def check(self, gate: str, *violations: DataFrame) -> None:
        """Report violations (`workbook_id`, `reason`, optional month or row `offender`) and reject their workbooks."""
        report = self._output.report_table(
            f"stopped_at_{gate}", union_by_name(violations)
        )
        n_faults = F.count_distinct("offender").alias("n_faults")
        self.stops.append(
            checkpoint_dataframe(
                report.groupBy("workbook_id").agg(
                    F.lit(gate).alias("outcome"), n_faults
                )
            )
        )
        self.going = self.going.join(self.stops[-1], "workbook_id", "left_anti")

    def admitted(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the workbooks that have passed every gate so far."""
        return LookupTable.of(self.going).join_to(df, ["workbook_id"])


def _find_sale_violations(
    sales: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    reasons = F.array_compact(
        F.array(
            *(F.when(is_violated, name) for name, is_violated in conditions.items())
        )
    )
    return sales.select(
        "workbook_id",
        F.col("sheet_row_id").alias("offender"),
        F.explode(reasons).alias("reason"),
    )


def _find_count_mismatches(
    counts: DataFrame, expected: ExpectedByWorkbook
) -> list[DataFrame]:
    """Return violations for the workbooks whose counts differ from the expected values."""
    checks = [
        {
            "unmet": (F.col("workbook_id") == int(workbook_id))
            & (F.col(name) != expected_count),
            "reason": F.format_string(f"{name} is %d, expected {expected_count}", name),
        }
        for workbook_id, metrics in expected.items()
        for name, expected_count in metrics.items()
        if name in counts.columns
    ]
    return (
        [
            counts.select("workbook_id", explode_records(checks))
            .filter("unmet")
            .drop("unmet")
        ]
        if checks
        else []
    )


def _sale_counts() -> dict[str, Column]:
    low_m2 = F.col("low_m2")
    low_ratio = F.col("low_ratio")
    return {
        "n_sales": F.count("*"),
        "low_m2": F.count_if(low_m2),
        "low_ratio": F.count_if(low_ratio),
        "both_flags": F.count_if(low_m2 & low_ratio),
        "either_flag": F.count_if(low_m2 | low_ratio),
    }


def release_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: ExpectedByWorkbook | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> AuditResult:
    """Validate all workbooks and publish those that pass. The audit fails if any workbook is rejected.

    A workbook is excluded from all stages after its first failed gate. Tables are built and validated
    under `staging`, and a passing workbook overwrites only its own partition of `released`. The
    `stopped_at_<gate>` reports list the offending months or rows. `expected` may specify `n_rows`,
    `n_sales` and the four flag counts per workbook, e.g. {"7": {"n_sales": 1000}}.
    """
    expected = expected or {}
    for metrics in expected.values():
        check_expectations(dict.fromkeys(EXPECTABLE), metrics)
    output = JobOutput.at(spark, output_dir)
    staging = JobOutput(spark, output.path("staging"))
    validation = _ValidationState(
        checkpoint_dataframe(
            read_table(spark, data_dir, "sheets").select("workbook_id").distinct()
        ),
        output,
    )
    month = F.col("source_month").alias("offender")

    interim = ingest_workbooks(spark, data_dir, staging.folder, scope)
    validation.check(
        "ingest",
        staging.read_report("rejected_workbooks").select(
            "workbook_id", month, "reason"
        ),
    )

    keys = ["workbook_id", "source_month"]
    monthly_counts = checkpoint_dataframe(
        workbook_months(validation.going).join(
            interim.groupBy(*keys).count(), keys, "left"
        )
    )
    empty_months = monthly_counts.filter(F.isnull("count")).select(
        "workbook_id", month, F.lit("no_rows").alias("reason")
    )
    row_counts = monthly_counts.groupBy("workbook_id").agg(
        F.sum("count").alias("n_rows")
    )
    validation.check(
        "interim", empty_months, *_find_count_mismatches(row_counts, expected)
    )

    sales = write_table(
        processed_sales(validation.admitted(interim), scope),
        staging.path(PROCESSED_TABLE),
    )
    sale_stats = sales.groupBy("workbook_id").agg(*alias_columns(_sale_counts()))
    workbook_stats = checkpoint_dataframe(
        validation.going.join(sale_stats, "workbook_id", "left").fillna(0)
    )
    sale_counts = workbook_stats.select("workbook_id", "n_sales")
    without_sales = sale_counts.filter(F.col("n_sales") == 0).select(
        "workbook_id", F.lit("no_sales").alias("reason")
    )
    validation.check(
        "clean",
        _find_sale_violations(sales, row_faults()),
        without_sales,
        *_find_count_mismatches(sale_counts, expected),
    )

    flag_counts = workbook_stats.drop("n_sales").join(validation.going, "workbook_id")
    sale_violations = _find_sale_violations(
        validation.admitted(sales), value_violations(scope)
    )
    validation.check(
        "processed", sale_violations, *_find_count_mismatches(flag_counts, expected)
    )

    sorted_sales = validation.admitted(sales).sortWithinPartitions(
        "workbook_id", "deal_date"
    )
    replace_partitions(sorted_sales, output.path(RELEASED), ["workbook_id"])
    released = validation.going.select(
        "*", *alias_columns({"outcome": RELEASED, "n_faults": 0})
    )
    outcomes = output.report_table(
        "release",
        union_by_name([*validation.stops, released]).join(
            sale_counts, "workbook_id", "left"
        ),
    )
    rejection_counts = sorted(
        outcomes.filter(F.col("outcome") != RELEASED)
        .groupBy("outcome")
        .count()
        .collect()
    )
    failures = [
        f"the {gate} gate stopped {count} of the workbooks"
        for gate, count in rejection_counts
    ]
    return AuditResult(outcomes, failures).reported(output, "gated_release")


def gated_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: ExpectedByWorkbook | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Publish the workbooks that pass all gates, and return each workbook's outcome and violation and sale counts.

    Run `release_workbooks` instead to get a non-zero exit status when any workbook is rejected.
    """
    return release_workbooks(spark, data_dir, output_dir, expected, scope).result
