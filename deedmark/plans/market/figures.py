"""Market metrics by month, location, pattern and price band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import rules
from deedmark.functions.bands import price_band
from deedmark.functions.display import month_name
from deedmark.operators.filters import MarketFilter
from deedmark.operators.quantiles import medians
from deedmark.operators.reshape import alias_columns
from deedmark.operators.sales import read_valid_sales
from deedmark.scope import ALL_MONTHS, DEFAULT_SCOPE, Scope

# A KLL sketch of this size estimates the median with a rank error of about 0.2%.
MEDIAN_SKETCH_SIZE = 1600


def key_figures(sales_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each group's valid sales count and exact median price, area and price per square metre."""
    measures = {
        "median_value": F.col("declared_value"),
        "median_area": F.col("built_area"),
        "median_value_m2": rules.safe_value_m2(),
    }
    return medians(sales_df, group_keys, measures, count_as="n_sales")


def _with_annual_rollup_rows(sales_df: DataFrame) -> DataFrame:
    """Emit each sale twice: once for its own `deal_month` and once as month 0 for the annual rollup."""
    return sales_df.withColumn(
        "deal_month",
        F.explode(F.array("deal_month", F.lit(ALL_MONTHS).cast("tinyint"))),
    )


def monthly_market(
    spark: SparkSession,
    data_dir: str,
    selection: MarketFilter | None = None,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Compute market metrics per month, with month 0 as the annual rollup.

    The optional `selection` applies an ad hoc filter that does not need to be saved first.
    """
    sales_df = read_valid_sales(spark, data_dir, scope, processed_path)
    if selection:
        sales_df = selection.apply(sales_df)
    metrics_df = key_figures(_with_annual_rollup_rows(sales_df), ["deal_month"])
    month = F.col("deal_month")
    return metrics_df.select(
        month,
        F.when(month != ALL_MONTHS, month_name(month)).alias("month_name"),
        *metrics_df.columns[1:]
    )


def prefix_month_market(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Precompute market metrics per postal prefix and month, with month 0 as the annual rollup."""
    sales_with_cep_df = read_valid_sales(spark, data_dir, scope, processed_path).filter(
        F.col("cep").isNotNull()
    )
    return key_figures(
        _with_annual_rollup_rows(sales_with_cep_df), ["cep4", "deal_month"]
    )


def approx_market_cube(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Precompute a cube of counts and approximate medians by month, pattern and price band.

    Month 0, pattern `all` and band 0 mark rollups; pattern `none` is a missing code. KLL sketches
    are built once at the finest grain and merged for the coarser grouping sets.
    """
    dimensions = {
        "deal_month": F.col("deal_month"),
        "pattern": F.coalesce(F.col("pattern_code").cast("string"), F.lit("none")),
        "price_band": price_band(F.col("declared_value")),
    }
    measures = {"median_value": "declared_value", "median_area": "built_area"}
    sketches = {
        name: F.kll_sketch_agg_double(column, MEDIAN_SKETCH_SIZE)
        for name, column in measures.items()
    }
    approx_medians = {
        name: F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double(name, MEDIAN_SKETCH_SIZE), F.lit(0.5)
        )
        for name in measures
    }
    cube_df = (
        read_valid_sales(spark, data_dir, scope, processed_path)
        .groupBy(*alias_columns(dimensions))
        .agg(F.count("*").alias("n_sales"), *alias_columns(sketches))
        .cube(*dimensions)
        .agg(F.sum("n_sales").alias("n_sales"), *alias_columns(approx_medians))
    )
    return cube_df.fillna({"deal_month": ALL_MONTHS, "pattern": "all", "price_band": 0})
