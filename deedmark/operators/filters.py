"""Market dashboard filters, applied individually or as a batch of all saved filters.

Area bounds are inclusive. Price ranges have an exclusive lower bound and an inclusive upper bound.
A null bound or an empty list matches everything.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.functions.bands import BAND_LABELS, BAND_LIMITS
from deedmark.operators.lookup import LookupTable
from deedmark.scope import MONTHS


@dataclass(frozen=True)
class MarketFilter:
    """A filter on valid sales, expressed as simple predicates that can be pushed down to the scan."""

    months: Sequence[int] = ()
    patterns: Sequence[int] = ()
    prefixes: Sequence[str] = ()
    min_area: float | None = None
    max_area: float | None = None
    price_band: int | None = None

    def __post_init__(self) -> None:
        if (
            self.min_area is not None
            and self.max_area is not None
            and self.min_area > self.max_area
        ):
            raise ConfigurationError(
                "The minimum area cannot be above the maximum area."
            )
        if self.price_band is not None and not 1 <= self.price_band <= len(BAND_LABELS):
            raise ConfigurationError(f"The price band must be 1 to {len(BAND_LABELS)}.")

    def apply(self, sales: DataFrame) -> DataFrame:
        allowed_by_column = {
            "deal_month": self.months,
            "pattern_code": self.patterns,
            "cep4": self.prefixes,
        }
        for column, allowed in allowed_by_column.items():
            if allowed:
                sales = sales.filter(F.col(column).isin(*allowed))
        if self.min_area is not None:
            sales = sales.filter(F.col("built_area") >= self.min_area)
        if self.max_area is not None:
            sales = sales.filter(F.col("built_area") <= self.max_area)
        if self.price_band is not None:
            price = F.col("declared_value")
            for band, limit in enumerate(BAND_LIMITS, start=1):
                sales = sales.filter(
                    price > limit if band < self.price_band else price <= limit
                )
        return sales


def _allows_all(array_col: str) -> Column:
    return F.col(array_col).isNull() | (F.size(array_col) == 0)


def _explode_by_month_and_prefix(filters: DataFrame) -> DataFrame:
    """Explode each filter into one row per allowed month and prefix. A null prefix is a wildcard."""
    all_months = F.lit(list(MONTHS)).cast("array<bigint>")
    months = F.when(_allows_all("months"), all_months).otherwise(
        F.array_intersect(all_months, "months")
    )
    distinct_prefixes = F.array_distinct(F.array_compact("prefixes"))
    prefixes = F.when(_allows_all("prefixes"), F.array(F.lit(None))).otherwise(
        distinct_prefixes
    )
    criteria_cols = ["patterns", "min_area", "max_area", "price_above", "price_up_to"]
    return (
        filters.withColumn("deal_month", F.explode(months.cast("array<tinyint>")))
        .withColumn("prefix", F.explode(prefixes))
        .select("filter_id", "deal_month", "prefix", *criteria_cols)
    )


def match_saved_filters(sales: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per saved filter and matching valid sale, with `filter_id` and the sale's columns.

    Using month and prefix as join keys avoids a cross join: a sale is only compared with the filters
    for its month that have its prefix or the wildcard.
    """
    area = F.col("built_area")
    price = F.col("declared_value")
    meets_criteria = (
        (_allows_all("patterns") | F.array_contains("patterns", F.col("pattern_code")))
        & (F.col("min_area").isNull() | (area >= F.col("min_area")))
        & (F.col("max_area").isNull() | (area <= F.col("max_area")))
        & (F.col("price_above").isNull() | (price > F.col("price_above")))
        & (F.col("price_up_to").isNull() | (price <= F.col("price_up_to")))
    )
    prefix_and_wildcard = F.explode(F.array_distinct(F.array("cep4", F.lit(None))))
    matches = LookupTable.of(_explode_by_month_and_prefix(filters)).join_to(
        sales.withColumn("prefix", prefix_and_wildcard),
        ["deal_month", "prefix"],
        where=meets_criteria,
    )
    return matches.select("filter_id", *sales.columns)
