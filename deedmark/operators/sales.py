"""Derive the three reporting populations from tax guides.

*Purchases* transfer one whole apartment, on any date. *Processed sales* are the purchases in the
scope's year, with derived columns. *Valid sales* are those whose price triggers neither anomaly flag.

When given a `processed_path`, a job reads the processed table at that path instead of the guides.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.audit import raise_on_failures
from deedmark.functions import rules
from deedmark.functions.postal import cep_prefix, padded_cep
from deedmark.scope import Scope
from deedmark.sources.schemas import PROCESSED_SCHEMA
from deedmark.sources.tables import read_guides, read_parquet, require_columns


def filter_purchases(guides: DataFrame, scope: Scope) -> DataFrame:
    return guides.filter(rules.is_whole_apartment_purchase(scope))


def with_derived_columns(sales: DataFrame, scope: Scope) -> DataFrame:
    """Add location, age, price ratios, anomaly flags and the deal month."""
    derived_cols = {
        "cep8": padded_cep(F.col("cep")),
        "cep4": cep_prefix(F.col("cep")),
        "age": rules.age(scope),
        "value_m2": rules.value_m2(),
        "ref_ratio": rules.ref_ratio(),
        "low_m2": rules.low_m2(scope),
        "low_ratio": rules.low_ratio(scope),
        "deal_month": rules.deal_month(),
    }
    return sales.withColumns(derived_cols)


def processed_sales(guides: DataFrame, scope: Scope) -> DataFrame:
    """Return the purchases in the scope's year with derived columns. Also supports streaming DataFrames."""
    return with_derived_columns(
        filter_purchases(guides, scope).filter(scope.whole_year.holds_deal()), scope
    )


def valid_sales(processed: DataFrame) -> DataFrame:
    """Keep the processed sales whose anomaly flags are both false (not null)."""
    return processed.filter(~F.col("low_m2") & ~F.col("low_ratio"))


def misdated_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    """Return the rows whose deal date is null or outside the scope's year, with a `reason` column."""
    reason = F.when(F.col("deal_date").isNull(), "null_date").otherwise("outside_year")
    return sales.filter(rules.has_invalid_deal_date(scope)).select(
        "row_id", "deal_date", reason.alias("reason")
    )


def open_processed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed table built from either guides or sheets, without validating its rows."""
    sales = read_parquet(
        spark, path, PROCESSED_SCHEMA, "processed table"
    ).withColumnRenamed("sheet_row_id", "row_id")
    if "row_id" not in sales.columns and not sales.inputFiles():
        return sales.withColumn("row_id", F.lit(None).cast("bigint"))
    require_columns(sales, ["row_id"], "processed table")
    return sales


def load_processed_table(spark: SparkSession, path: str, scope: Scope) -> DataFrame:
    """Read a processed table, raising an error if any deal date is null or outside the scope's year."""
    sales = open_processed_table(spark, path)
    violations = sorted(
        misdated_sales(sales, scope).groupBy("reason").count().collect()
    )
    raise_on_failures(
        [f"{reason} is {count}, expected 0" for reason, count in violations],
        "processed table",
    )
    return sales


def read_purchases(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    return filter_purchases(read_guides(spark, data_dir), scope)


def read_processed_sales(
    spark: SparkSession, data_dir: str, scope: Scope, processed_path: str | None = None
) -> DataFrame:
    if processed_path:
        return load_processed_table(spark, processed_path, scope)
    return processed_sales(read_guides(spark, data_dir), scope)


def read_valid_sales(
    spark: SparkSession, data_dir: str, scope: Scope, processed_path: str | None = None
) -> DataFrame:
    return valid_sales(read_processed_sales(spark, data_dir, scope, processed_path))
