"""Land a table of exported CSV files as the `sheets` and `sheet_rows` tables that ingestion reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import csv_text
from deedmark.operators.lookup import LookupTable
from deedmark.session import run_concurrently
from deedmark.sources.output import JobOutput
from deedmark.sources.schemas import TABLE_SCHEMAS, UNNAMED_PREFIX
from deedmark.sources.storage import exists, require_path_absent, working_folder
from deedmark.sources.tables import (
    read_table,
    materialize_table,
    table_path,
    write_table,
)

SHEET_COLUMNS = [name for name in TABLE_SCHEMAS["sheets"] if name != "header"]
UNLANDED = "unlanded_files"


def _extract_records(exports_df: DataFrame) -> DataFrame:
    """Explode valid files into `record` and `row_no` rows, and emit one row with a `reason` per rejected file."""
    content = F.col("content")
    reject_reason = (
        F.when(content.isNull(), "no_content")
        .when(content.rlike(r"\A(?:\r?\n)*+\z"), "no_record")
        .when(~csv_text.is_well_formed(content), "bad_quotes")
    )
    return (
        exports_df.withColumn("content", csv_text.strip_bom(content))
        .withColumns(
            {
                "sheet_id": F.col("export_id"),
                "sheet_name": F.regexp_replace("file_name", r"\.csv\z", ""),
            }
        )
        .withColumn("reason", reject_reason)
        .select(
            *SHEET_COLUMNS,
            "file_name",
            "reason",
            F.posexplode_outer(
                F.when(F.isnull("reason"), csv_text.split_records(content))
            ).alias("row_no", "record"),
        )
    )


def _extract_file_headers(
    header_rows_df: DataFrame, headings_df: DataFrame
) -> DataFrame:
    """Return each file's `header`, with the city's headings mapped to column names."""
    first_mapped_name = F.min_by("column_name", "heading_id").alias("name")
    mapping_df = (
        headings_df.dropna(subset="heading").groupBy("heading").agg(first_mapped_name)
    )
    cells_df = header_rows_df.select(
        *SHEET_COLUMNS, F.posexplode("cells").alias("position", "heading")
    )
    column_name = F.coalesce(
        "name", "heading", F.concat(F.lit(UNNAMED_PREFIX), "position")
    ).alias("name")
    header = F.sort_array(F.collect_list(F.struct("position", column_name)))["name"]
    return (
        LookupTable.of(mapping_df)
        .join_to(cells_df, ["heading"], "left")
        .groupBy(*SHEET_COLUMNS)
        .agg(header.alias("header"))
    )


def land_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the files in the `csv_exports` table into the `sheets` and `sheet_rows` tables.

    Files are processed independently. Those with null content, no records or malformed quoting are reported
    and skipped. Headings in `export_headings` are mapped to column names, empty headings become unnamed
    columns, and empty cells become null. Nothing else is changed, padded or truncated, since ingestion
    validates the sheets. Tables in the output folder are overwritten only if a previous landing wrote them.

    Returns every record of the landed files, with the header as `row_no` 0.
    """
    exports_df, headings_df = (
        read_table(spark, data_dir, name) for name in ("csv_exports", "export_headings")
    )
    output = JobOutput.at(spark, output_dir)
    sheets_path, rows_path = (
        table_path(output.folder, name) for name in ("sheets", "sheet_rows")
    )
    if not exists(spark, output.path(f"reports/{UNLANDED}")):
        require_path_absent(spark, sheets_path)
        require_path_absent(spark, rows_path)
    with working_folder(spark) as staging_dir:
        # Rebalance so that field parsing for a single large file is spread across many tasks.
        records_df = materialize_table(
            _extract_records(exports_df).hint("rebalance"), staging_dir
        )
        rejected_df = records_df.dropna(subset="reason").withColumnRenamed(
            "sheet_id", "export_id"
        )
        output.report_table(
            UNLANDED,
            rejected_df.select("export_id", "workbook_id", "file_name", "reason"),
        )
        parsed_df = records_df.withColumn(
            "cells", csv_text.parse_fields(F.col("record"))
        )
        row_id = F.monotonically_increasing_id().alias("sheet_row_id")
        data_rows_df = parsed_df.filter(F.col("row_no") > 0).select(
            row_id, "sheet_id", "row_no", "cells"
        )
        sheets_df, rows_df = run_concurrently(
            spark,
            [
                lambda: write_table(
                    _extract_file_headers(
                        parsed_df.filter(F.col("row_no") == 0), headings_df
                    ),
                    sheets_path,
                ),
                lambda: write_table(data_rows_df, rows_path),
            ],
        )
    headers_df = sheets_df.withColumns({"row_no": F.lit(0), "cells": F.col("header")})
    source_columns = ["sheet_id", "workbook_id", "sheet_name"]
    output_columns = [*source_columns, F.col("row_no").cast("bigint"), "cells"]
    return headers_df.select(*output_columns).union(
        LookupTable.of(sheets_df.select(*source_columns))
        .join_to(rows_df, ["sheet_id"])
        .select(*output_columns)
    )
