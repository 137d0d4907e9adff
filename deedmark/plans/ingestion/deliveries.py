"""Data quality reports on source workbooks, for use before ingestion or to diagnose a rejected workbook."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedmark.functions.cells import typed_cell
from deedmark.operators.lookup import LookupTable
from deedmark.operators.reshape import explode_records, union_by_name
from deedmark.operators.sheets import (
    is_monthly,
    monthly_sheets,
    official_cells,
    passes,
    rows_of,
    with_row_counts,
    workbook_months,
)
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.schemas import OFFICIAL_COLUMNS
from deedmark.sources.tables import read_guides, read_table

CODE_KINDS = ("use", "pattern")


def auxiliary_sheet_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the rows of all non-monthly sheets, such as legends and notes.

    Monthly sheets with misspelt names are also included, so their rows can be found here.
    """
    auxiliary_df = read_table(spark, data_dir, "sheets").filter(~is_monthly(scope))
    rows_df = LookupTable.of(auxiliary_df).join_to(
        read_table(spark, data_dir, "sheet_rows"), ["sheet_id"]
    )
    return rows_df.select(
        "sheet_row_id", "sheet_id", "workbook_id", "sheet_name", "header", "cells"
    )


def workbook_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return each sheet's columns, row count and number of rows whose width differs from the header's.

    Also writes the contents of the auxiliary sheets as a report.
    """
    sheets_df = read_table(spark, data_dir, "sheets")
    rows_df = read_table(spark, data_dir, "sheet_rows")
    output = JobOutput.at(spark, output_dir)
    output.report_table(
        "auxiliary_sheet_rows", auxiliary_sheet_rows(spark, data_dir, scope)
    )
    width_counts_df = rows_df.groupBy(
        "sheet_id", F.size("cells").alias("width")
    ).count()
    ragged_count = F.when(F.col("width") != F.size("header"), F.col("count"))
    return (
        sheets_df.join(width_counts_df, "sheet_id", "left")
        .groupBy("sheet_id", "workbook_id", "sheet_name", "header")
        .agg(
            (~is_monthly(scope)).alias("auxiliary"),
            F.size("header").alias("column_count"),
            F.zeroifnull(F.sum("count")).alias("n_rows"),
            F.zeroifnull(F.sum(ragged_count)).alias("ragged_rows"),
        )
    )


def sheet_header_audit(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Validate each monthly sheet's header against the official schema and count the sheet's rows.

    `status` is `unknown_column`, `missing_column`, `wrong_order` or `ok`, whichever applies first.
    Unnamed columns are counted but never fail validation.
    """
    sheets_df = monthly_sheets(read_table(spark, data_dir, "sheets"), scope)
    header_status_df = sheets_df.select(
        "sheet_id", "status", "n_unnamed", "unknown_names", "missing_names"
    )
    return with_row_counts(header_status_df, read_table(spark, data_dir, "sheet_rows"))


def workbook_month_coverage(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """For each workbook and month, return whether the sheet is present and its row count."""
    sheets_df = read_table(spark, data_dir, "sheets")
    join_keys = ["workbook_id", "source_month"]
    sheet_counts_df = with_row_counts(
        monthly_sheets(sheets_df, scope), read_table(spark, data_dir, "sheet_rows")
    )
    monthly_counts_df = sheet_counts_df.groupBy(*join_keys).agg(
        F.sum("n_rows").alias("n_rows")
    )
    is_present = F.col("n_rows").isNotNull()
    return (
        workbook_months(sheets_df)
        .join(monthly_counts_df, join_keys, "left")
        .select(
            *join_keys,
            is_present.alias("present"),
            F.zeroifnull("n_rows").alias("n_rows"),
            F.bool_and(is_present)
            .over(Window.partitionBy("workbook_id"))
            .alias("complete"),
        )
    )


def cell_reject_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count parsed, empty and unparseable cells for each valid sheet and non-string column.

    Ingestion silently converts values such as `n/d` to null; this report surfaces those failures.
    """
    valid_sheets_df = monthly_sheets(
        read_table(spark, data_dir, "sheets"), scope
    ).filter(passes())
    rows_df = rows_of(valid_sheets_df, read_table(spark, data_dir, "sheet_rows"))
    cells = {
        name: cell
        for name, cell in official_cells().items()
        if OFFICIAL_COLUMNS[name] != "string"
    }
    count_exprs = [F.count("*").alias("n_rows")]
    for name, cell in cells.items():
        count_exprs.append(F.count(cell).alias(f"{name}_filled"))
        count_exprs.append(
            F.count(typed_cell(cell, OFFICIAL_COLUMNS[name])).alias(f"{name}_ok")
        )
    column_stats = explode_records(
        {
            "column_name": name,
            "n_ok": F.col(f"{name}_ok"),
            "n_empty": F.col("n_rows") - F.col(f"{name}_filled"),
            "n_rejected": F.col(f"{name}_filled") - F.col(f"{name}_ok"),
        }
        for name in cells
    )
    return (
        rows_df.groupBy("sheet_id").agg(*count_exprs).select("sheet_id", column_stats)
    )


def code_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the use and pattern codes in the guides with the manually maintained code lists.

    Returns one row per code in either source, so both unlisted and unused codes appear. Each side is
    aggregated to one row per code before the join so that duplicate entries are not double-counted.
    """
    join_keys = ["code_kind", "code"]
    codes = explode_records(
        {"code_kind": kind, "code": F.col(f"{kind}_code")} for kind in CODE_KINDS
    )
    usage_df = read_guides(spark, data_dir).select(codes).groupBy(*join_keys).count()
    entries_df = union_by_name(
        read_table(spark, data_dir, f"{kind}_codes")
        .select(F.lit(kind), f"{kind}_code", f"{kind}_desc")
        .toDF(*join_keys, "description")
        for kind in CODE_KINDS
    )
    dictionary_df = entries_df.groupBy(*join_keys).agg(
        F.count("*").alias("entries"), F.max("description").alias("description")
    )
    return (
        usage_df.dropna(subset="code")
        .join(dictionary_df.dropna(subset="code"), join_keys, "full")
        .select(
            *join_keys,
            F.col("entries").isNotNull().alias("listed"),
            "description",
            F.zeroifnull("count").alias("n_guides"),
        )
    )
