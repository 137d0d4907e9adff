"""Top-N lists of outlier purchases for manual review. Ties are broken by the lowest `row_id` (the earlier guide)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.functions import rules
from deedmark.functions.postal import padded_cep
from deedmark.operators.ranking import top_n, top_n_per_group
from deedmark.operators.reshape import explode_records
from deedmark.operators.sales import read_purchases
from deedmark.scope import DEFAULT_SCOPE, Scope

LOW_VALUE_M2_THRESHOLD = 1000
LIST_LENGTH, CHEAP_LIST_LENGTH = 20, 30
# Columns required by the price and area rankings, and by the price per square metre rankings, respectively.
SIZE_COLUMNS = (
    "row_id",
    "cadastre_no",
    "district",
    "built_area",
    "declared_value",
    "pattern_code",
    "built_year",
)
RATIO_COLUMNS = (
    *(name for name in SIZE_COLUMNS if name != "district"),
    "cep",
    "ref_value_share",
)


def _rank_extremes(
    sales_df: DataFrame, suffix_by_column: Mapping[str, str], length: int
) -> DataFrame:
    """Build the `lowest<suffix>` and `highest<suffix>` rankings for each column in one scan, ignoring nulls."""
    ranking_keys = explode_records(
        {"list_name": direction + suffix, "sort_key": sign * F.col(column)}
        for column, suffix in suffix_by_column.items()
        for direction, sign in (("lowest", 1), ("highest", -1))
    )
    candidates_df = sales_df.select("*", ranking_keys).filter(
        F.col("sort_key").isNotNull()
    )
    ranked_df = top_n_per_group(
        candidates_df, ["list_name"], ["sort_key", "row_id"], length
    )
    return ranked_df.select("list_name", "place", *sales_df.columns)


def extreme_values_and_areas(
    sales_df: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    return _rank_extremes(
        sales_df.select(*SIZE_COLUMNS),
        {"declared_value": "_value", "built_area": "_area"},
        length,
    )


def value_area_extremes(
    spark: SparkSession,
    data_dir: str,
    length: int = LIST_LENGTH,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """List the purchases with the lowest and highest prices and built areas."""
    return extreme_values_and_areas(read_purchases(spark, data_dir, scope), length)


def _with_price_ratios(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter(F.col("built_area") > 0).select(
        "row_id",
        "cadastre_no",
        padded_cep(F.col("cep")).alias("cep8"),
        "built_area",
        "declared_value",
        "ref_value_share",
        rules.value_m2().alias("value_m2"),
        rules.ref_ratio().alias("ref_ratio"),
        "pattern_code",
        "built_year",
    )


def extreme_values_m2(sales_df: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    return _rank_extremes(
        _with_price_ratios(sales_df).drop("ref_value_share", "ref_ratio"),
        {"value_m2": ""},
        length,
    )


def value_m2_extremes(
    spark: SparkSession,
    data_dir: str,
    length: int = LIST_LENGTH,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """List the lowest and highest prices per square metre."""
    return extreme_values_m2(read_purchases(spark, data_dir, scope), length)


def cheapest_values_m2(
    sales_df: DataFrame, length: int = CHEAP_LIST_LENGTH
) -> DataFrame:
    return top_n(
        _with_price_ratios(sales_df).filter(F.col("value_m2") < LOW_VALUE_M2_THRESHOLD),
        ["value_m2", "row_id"],
        length,
    )


def cheap_m2_listing(
    spark: SparkSession,
    data_dir: str,
    length: int = CHEAP_LIST_LENGTH,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """List the cheapest purchases under R$ 1000 per square metre with their reference values.

    The comparison helps distinguish token declared prices from genuinely low-value apartments.
    """
    return cheapest_values_m2(read_purchases(spark, data_dir, scope), length)
