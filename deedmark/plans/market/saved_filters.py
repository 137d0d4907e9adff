"""Evaluate all saved dashboard filters in one batch, with a fixed number of scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import rules
from deedmark.functions.arithmetic import percentage
from deedmark.functions.bands import band_label, price_band
from deedmark.functions.display import month_name
from deedmark.operators.filters import match_saved_filters
from deedmark.operators.quantiles import medians
from deedmark.operators.reshape import explode_records
from deedmark.operators.sales import read_processed_sales, read_valid_sales, valid_sales
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.storage import checkpoint_dataframe, attach_observation
from deedmark.sources.tables import read_table, materialize_table


def _read_matches(
    spark: SparkSession, data_dir: str, scope: Scope, processed_path: str | None
) -> DataFrame:
    sales_df = read_valid_sales(spark, data_dir, scope, processed_path)
    return match_saved_filters(sales_df, read_table(spark, data_dir, "saved_filters"))


def _select_trend_columns(monthly_df: DataFrame) -> DataFrame:
    month_label = month_name(F.col("deal_month")).alias("month_name")
    return monthly_df.select(
        "filter_id", "deal_month", month_label, "n_sales", "median_value"
    )


def _aggregate_dashboard_metrics(matches_df: DataFrame) -> DataFrame:
    """Compute each filter's sales count and median price by month and by price band, plus all annual metrics."""
    month = F.col("deal_month")
    band = F.col("price_band")
    price = F.col("declared_value")
    grouping_sets = explode_records(
        {"deal_month": month_key, "price_band": band_key}
        for month_key, band_key in (
            (month, None),
            (None, price_band(price)),
            (None, None),
        )
    )
    is_annual = month.isNull() & band.isNull()
    measures = {
        "median_value": price,
        "median_area": F.when(is_annual, F.col("built_area")),
        "median_value_m2": F.when(is_annual, rules.safe_value_m2()),
    }
    exploded_df = matches_df.select("filter_id", price, "built_area", grouping_sets)
    return medians(
        exploded_df,
        ["filter_id", "deal_month", "price_band"],
        measures,
        count_as="n_sales",
    )


def filtered_sales(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Return the valid sales that match each saved filter, one row per filter and sale."""
    return _read_matches(spark, data_dir, scope, processed_path).select(
        "filter_id",
        "row_id",
        "deal_month",
        "cep4",
        "pattern_code",
        "built_area",
        "declared_value",
    )


def overview_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Compute the sales count and exact median price per saved filter and deal month."""
    matches_df = _read_matches(spark, data_dir, scope, processed_path)
    measures = {"median_value": F.col("declared_value")}
    return _select_trend_columns(
        medians(matches_df, ["filter_id", "deal_month"], measures, count_as="n_sales")
    )


def overview_price_bands(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Count sales per saved filter and price band."""
    band = price_band(F.col("declared_value")).alias("price_band")
    matches_df = _read_matches(spark, data_dir, scope, processed_path)
    return matches_df.groupBy("filter_id", band).agg(F.count("*").alias("n_sales"))


def market_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Compute dashboard metrics for every saved filter: sales count, share of valid sales and exact medians.

    `status` distinguishes a filter with no matches (`empty`) from one whose minimum area exceeds its
    maximum (`bad_area`). Also reports monthly trends, price bands and market totals.
    The source is scanned once, and all metrics are computed in two passes over the materialised subset.
    """
    required_columns = [
        "deal_month",
        "cep4",
        "pattern_code",
        "built_area",
        "declared_value",
        "low_m2",
        "low_ratio",
    ]
    processed_df, observation = attach_observation(
        read_processed_sales(spark, data_dir, scope, processed_path).select(
            *required_columns
        ),
        processed_sales=F.count("*"),
        valid_sales=F.count_if(~F.col("low_m2") & ~F.col("low_ratio")),
    )
    filters_df = read_table(spark, data_dir, "saved_filters")
    sales_df = materialize_table(valid_sales(processed_df).drop("low_m2", "low_ratio"))
    metrics_df = checkpoint_dataframe(
        _aggregate_dashboard_metrics(match_saved_filters(sales_df, filters_df))
    )
    month = F.col("deal_month")
    band = F.col("price_band")
    bands_df = metrics_df.filter(band.isNotNull()).select(
        "filter_id", band, "n_sales", band_label(band).alias("label")
    )
    output = JobOutput.at(spark, output_dir)
    with output.reporting(
        overview_monthly_trend=lambda: _select_trend_columns(
            metrics_df.filter(month.isNotNull())
        ),
        overview_price_bands=lambda: bands_df,
    ):
        output.report_figures("market_totals", **observation.get)

    annual_df = metrics_df.filter(month.isNull() & band.isNull())
    n_valid = observation.get["valid_sales"]
    n_sales = F.col("n_sales")
    status = (
        F.when(F.col("min_area") > F.col("max_area"), "bad_area")
        .when(n_sales.isNull(), "empty")
        .otherwise("ok")
    )
    return filters_df.join(annual_df, "filter_id", "left").select(
        "filter_id",
        status.alias("status"),
        F.zeroifnull(n_sales).alias("n_sales"),
        F.zeroifnull(percentage(n_sales, F.lit(n_valid))).alias("pct"),
        "median_value",
        "median_area",
        "median_value_m2",
    )
