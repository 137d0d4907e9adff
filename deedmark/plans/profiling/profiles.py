"""The four data profiling jobs. Each returns summary metrics and writes detail tables as reports.

Each job first materializes the purchase columns it needs, to avoid rescanning the guides for
every metric and report.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import rules
from deedmark.functions.arithmetic import percentage
from deedmark.functions.postal import CEP_LENGTH, cep_prefix, padded_cep
from deedmark.operators.quantiles import medians, quantiles
from deedmark.operators.reshape import (
    explode_records,
    cross_join_summaries,
    union_by_name,
)
from deedmark.operators.sales import filter_purchases, read_purchases
from deedmark.plans.profiling import extremes, frequencies
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.tables import read_guides, materialize_table

# Quantile levels to report, in thousandths.
QUANTILE_PERMILLES = (1, 5, 10, 50, 250, 500, 750, 950, 990, 995, 999)
# Candidate thresholds for implausible prices: in R$, in R$ per m², and as a percentage of the reference value.
MINIMUM_PRICES = (1, 1_000, 10_000, 25_000, 50_000, 75_000, 100_000, 125_000, 150_000)
MINIMUM_VALUES_M2 = (100, 250, 500, 750, 1_000, 1_250, 1_500, 1_750, 2_000)
MINIMUM_RATIO_PCTS = (1, 5, 10, 25, 50, 75)

PREFIX_LENGTHS = (3, 4, 5)
NO_LEVEL = 0

MetricEntry = tuple[str, int, Column]


def _explode_metrics(metrics: Iterable[MetricEntry]) -> Column:
    """Return a generator column that emits one (`metric`, `level`, `figure`) row per entry."""
    return explode_records(
        {"metric": metric, "level": level, "figure": value.cast("double")}
        for metric, level, value in metrics
    )


def _compute_quantile_metrics(
    sales: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per measure and quantile level, with a null `figure` if the measure has no values."""
    quantile_key = F.struct(
        F.col("measure").alias("metric"), F.col("permille").alias("level")
    )
    quantiles_df = quantiles(sales, [], measures, QUANTILE_PERMILLES)
    # Collect the quantiles into a map. The global aggregation returns one row even for empty input.
    lookup_df = quantiles_df.agg(
        F.map_from_entries(F.collect_list(F.struct(quantile_key, "value"))).alias(
            "ladder"
        )
    )
    all_keys = explode_records(
        {"metric": name, "level": level}
        for name in measures
        for level in QUANTILE_PERMILLES
    )
    quantile_value = F.try_element_at("ladder", F.struct("metric", "level"))
    return lookup_df.select("ladder", all_keys).select(
        "metric", "level", quantile_value.alias("figure")
    )


def _summary_aggregates(column: str, name: str) -> list[Column]:
    return [
        F.min(column).alias(f"min_{name}"),
        F.avg(column).alias(f"mean_{name}"),
        F.max(column).alias(f"max_{name}"),
        F.count_if(rules.is_null_or_non_positive(column)).alias(f"bad_{name}"),
    ]


def apartment_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return a one-row summary of the apartment market: row counts per filter, prices and areas.

    Writes reports on key field completeness, top districts and purchase counts per pattern.
    """
    guides = read_guides(spark, data_dir)
    sales = materialize_table(
        filter_purchases(guides, scope).select(*frequencies.KEY_FIELDS, "pattern_desc")
    )
    measures = {"value": "declared_value", "area": "built_area"}
    with JobOutput.at(spark, output_dir).reporting(
        field_completeness=lambda: frequencies.compute_completeness(sales),
        top_districts=lambda: frequencies.top_districts_by_sales(sales),
        pattern_counts=lambda: frequencies.ranked_patterns(sales),
    ):
        medians_df = medians(
            sales,
            [],
            {f"median_{name}": F.col(column) for name, column in measures.items()},
        )
    is_purchase = rules.is_purchase(scope)
    is_apartment = rules.is_apartment(scope)
    filter_counts = guides.agg(
        F.count("*").alias("all_rows"),
        F.count_if(is_purchase).alias("purchase_rows"),
        F.count_if(is_apartment).alias("apartment_rows"),
        F.count_if(is_purchase & is_apartment).alias("apartment_purchase_rows"),
        F.count_if(rules.is_whole_apartment_purchase(scope)).alias("sale_rows"),
    )
    aggregates = [
        expr
        for name, column in measures.items()
        for expr in _summary_aggregates(column, name)
    ]
    district_count = F.count_distinct("district").alias("district_count")
    profile = cross_join_summaries(
        filter_counts, sales.agg(*aggregates, district_count), medians_df
    )
    stat_columns = [
        f"{statistic}_{name}"
        for name in measures
        for statistic in ("min", "median", "mean", "max")
    ]
    return profile.select(
        *filter_counts.columns, *stat_columns, "district_count", "bad_value", "bad_area"
    )


def quality_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return exact price and area quantiles, and postal code coverage.

    Writes reports on extreme prices and areas, and on suspicious district names.
    """
    sales = materialize_table(
        read_purchases(spark, data_dir, scope).select(*extremes.SIZE_COLUMNS, "cep")
    )
    with JobOutput.at(spark, output_dir).reporting(
        value_area_extremes=lambda: extremes.extreme_values_and_areas(sales),
        suspicious_districts=lambda: frequencies.building_like_districts(sales),
    ):
        quantiles_df = _compute_quantile_metrics(
            sales, {col: F.col(col) for col in ("declared_value", "built_area")}
        )
    coverage = [
        ("sales", NO_LEVEL, F.count("*")),
        ("cep_filled", NO_LEVEL, F.count("cep")),
        ("cep_filled_pct", NO_LEVEL, percentage(F.count("cep"), F.count("*"))),
        ("cep_distinct", NO_LEVEL, F.count_distinct("cep")),
    ]
    return union_by_name([quantiles_df, sales.agg(_explode_metrics(coverage))])


def _minimum_price_effect(min_price: int) -> list[MetricEntry]:
    remaining = F.count_if(F.col("declared_value") >= min_price)
    removed = F.count("*") - remaining
    return [
        ("remaining", min_price, remaining),
        ("removed", min_price, removed),
        ("removed_pct", min_price, percentage(removed, F.count("*"))),
    ]


def price_location_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return price per m² quantiles, the impact of each minimum price, and distinct location counts.

    The location counts per prefix length help choose a length that balances granularity against
    sample size. Writes reports on the top three-digit prefixes and extreme prices per m².
    """
    sales = materialize_table(
        read_purchases(spark, data_dir, scope).select(*extremes.RATIO_COLUMNS)
    )
    with JobOutput.at(spark, output_dir).reporting(
        top_postal_prefixes=lambda: frequencies.top_prefixes_by_sales(sales),
        value_m2_extremes=lambda: extremes.extreme_values_m2(sales),
    ):
        quantiles_df = _compute_quantile_metrics(
            sales, {"value_m2": rules.safe_value_m2()}
        )
    effects = [
        metric
        for min_price in MINIMUM_PRICES
        for metric in _minimum_price_effect(min_price)
    ]
    cep = F.col("cep")
    codes = {length: cep_prefix(cep, length) for length in PREFIX_LENGTHS} | {
        CEP_LENGTH: padded_cep(cep)
    }
    exploded_codes = explode_records(
        {"length": length, "code": code} for length, code in codes.items()
    )
    locations = sales.select(cep).distinct().select(exploded_codes).distinct()
    counts = [
        ("locations", length, F.count_if(F.col("length") == length)) for length in codes
    ]
    return union_by_name(
        [
            quantiles_df,
            sales.agg(_explode_metrics(effects)),
            locations.agg(_explode_metrics(counts)),
        ]
    )


def low_price_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Count purchases below each candidate anomaly threshold, and check construction years and ideal fractions.

    The results justify the thresholds in `Scope`. Writes reports on the lowest prices per m² and
    group sizes by four-digit prefix.
    """
    sales = materialize_table(
        read_purchases(spark, data_dir, scope).select(
            *extremes.RATIO_COLUMNS, "ideal_fraction"
        )
    )
    value_m2 = rules.value_m2()
    ref_ratio = rules.ref_ratio()
    year = F.col("built_year")
    with JobOutput.at(spark, output_dir).reporting(
        cheap_m2_listing=lambda: extremes.cheapest_values_m2(sales),
        prefix_group_sizes=lambda: frequencies.prefix_support(sales),
    ):
        median = medians(sales, [], {"built_year": year}).select(
            _explode_metrics([("median_year", NO_LEVEL, year)])
        )
    metrics = [
        *(
            ("below_m2", threshold, F.count_if(value_m2 < threshold))
            for threshold in MINIMUM_VALUES_M2
        ),
        *(
            ("below_ratio", threshold, F.count_if(ref_ratio < threshold / 100))
            for threshold in MINIMUM_RATIO_PCTS
        ),
        ("sales", NO_LEVEL, F.count("*")),
        ("future_year", NO_LEVEL, F.count_if(year > scope.year)),
        ("bad_fraction", NO_LEVEL, F.count_if(rules.has_invalid_fraction())),
        ("min_year", NO_LEVEL, F.min(year)),
        ("max_year", NO_LEVEL, F.max(year)),
    ]
    pct_of_sales = F.when(
        F.col("level") != NO_LEVEL, percentage(F.col("figure"), F.col("n_sales"))
    )
    metrics_df = sales.agg(
        _explode_metrics(metrics), F.count("*").alias("n_sales")
    ).withColumn("pct", pct_of_sales)
    return union_by_name([metrics_df.drop("n_sales"), median])
