"""The business rules about a single guide, stated once for batch jobs, streams and audits."""

import operator
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedmark.functions.arithmetic import ieee_divide
from deedmark.scope import Scope

FULL_SHARE_PCT = 100.0
SHARE_TOLERANCE = 1e-9


def is_purchase(scope: Scope) -> Column:
    return F.col("nature") == scope.nature


def is_apartment(scope: Scope) -> Column:
    return F.col("use_code") == scope.use_code


def is_full_transfer() -> Column:
    return F.abs(F.col("share_pct") - FULL_SHARE_PCT) < SHARE_TOLERANCE


def is_whole_apartment_purchase(scope: Scope) -> Column:
    """Only these guides declare the market price of one entire apartment."""
    return is_purchase(scope) & is_apartment(scope) & is_full_transfer()


def deal_month() -> Column:
    """The month of the transfer, which often is not the month in which the tax was paid."""
    return F.month("deal_date").cast("tinyint")


def has_invalid_deal_date(scope: Scope) -> Column:
    """The deal date is null or outside the year. Parquet's statistics clear sound files of this unread."""
    return F.col("deal_date").isNull() | ~scope.whole_year.holds_deal()


def age(scope: Scope) -> Column:
    return F.try_subtract(F.lit(scope.year), F.col("built_year"))


def value_m2() -> Column:
    """Price per square metre; infinite or NaN where the area is zero."""
    return ieee_divide(F.col("declared_value"), F.col("built_area"))


def safe_value_m2() -> Column:
    """Price per square metre for statistics: null unless the area is positive."""
    return F.when(F.col("built_area") > 0, F.try_divide("declared_value", "built_area"))


def ref_ratio() -> Column:
    """Price over the city's reference value; infinite or NaN where that is zero."""
    return ieee_divide(F.col("declared_value"), F.col("ref_value_share"))


def low_m2(scope: Scope) -> Column:
    return value_m2() < scope.min_value_m2


def low_ratio(scope: Scope) -> Column:
    return ref_ratio() < scope.min_ref_ratio


def is_plausible(scope: Scope) -> Column:
    """Neither anomaly applies. Null, and so not selected, where one of them cannot be judged."""
    return ~low_m2(scope) & ~low_ratio(scope)


def is_null_or_non_positive(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) <= 0)


def has_invalid_fraction() -> Column:
    return is_null_or_non_positive("ideal_fraction") | (F.col("ideal_fraction") > 1)


def is_false_or_null(condition: Column) -> Column:
    """True where the condition is false or unknown."""
    return ~condition.eqNullSafe(True)


def funnel_counts(scope: Scope) -> dict[str, Column]:
    """For each selection step, the aggregate that counts the guides passing it and all before it."""
    steps = {
        "all": F.lit(True),
        "purchase": is_purchase(scope),
        "apartment": is_apartment(scope),
        "full_transfer": is_full_transfer(),
        "year": scope.whole_year.holds_deal(),
        "valid": is_plausible(scope),
    }
    survivors = accumulate(steps.values(), operator.and_)
    return {name: F.count_if(condition) for name, condition in zip(steps, survivors)}
