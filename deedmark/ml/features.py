"""Feature definitions, target leakage checks and input selection for the price models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deedmark.errors import ConfigurationError
from deedmark.operators.sales import read_processed_sales, valid_sales
from deedmark.scope import Period, Scope

TARGET = "declared_value"
FEATURES = ("built_area", "cep4", "pattern_code", "age", "ideal_fraction")
FEATURES_WITH_MONTH = (*FEATURES, "deal_month")
CATEGORIES = ("cep4", "pattern_code")
FLAGS = ("low_m2", "low_ratio")

# These columns leak the target: they are derived from the price or are unknown before the sale.
LEAKING_COLUMNS = (
    "ref_value",
    "ref_value_share",
    "tax_base",
    "financed_value",
    "value_m2",
    "ref_ratio",
)


def numeric_features(features: Sequence[str]) -> list[str]:
    return [name for name in features if name not in CATEGORIES]


def check_no_leakage(features: Sequence[str]) -> None:
    leaking_features = [
        name for name in features if name == TARGET or name in LEAKING_COLUMNS
    ]
    if leaking_features:
        raise ConfigurationError(
            f"These columns leak the price and cannot be features: {', '.join(leaking_features)}"
        )


def select_model_rows(processed_df: DataFrame, period: Period) -> DataFrame:
    """Select the period's valid sales with no missing features. The period filter is pushed down to the scan."""
    sales_df = valid_sales(processed_df.filter(period.holds_sale())).dropna(
        subset=FEATURES
    )
    return sales_df.select("row_id", *FEATURES_WITH_MONTH, TARGET, "deal_date")


def read_model_rows(
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    period: Period,
    processed_path: str | None = None,
) -> DataFrame:
    return select_model_rows(
        read_processed_sales(spark, data_dir, scope, processed_path), period
    )
