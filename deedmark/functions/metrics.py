"""Regression metrics over the `actual_value` and `predicted_value` columns.

The aggregates keep constant-size state per group, so they merge across partitions and micro-batches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedmark.functions.arithmetic import is_finite

METRICS = ("mae", "rmse", "r2")


def is_scorable() -> Column:
    """Check that both the actual and predicted values are finite. Never returns null."""
    return (
        is_finite(F.col("actual_value")) & is_finite(F.col("predicted_value"))
    ).eqNullSafe(True)


def signed_error() -> Column:
    """Return the residual (actual minus predicted), which is negative for overpredictions."""
    return F.col("actual_value") - F.col("predicted_value")


def absolute_error() -> Column:
    return F.abs(signed_error())


def mae() -> Column:
    return F.avg(absolute_error())


def _mean_squared_error() -> Column:
    return F.avg(signed_error() * signed_error())


def rmse() -> Column:
    return F.sqrt(_mean_squared_error())


def r2() -> Column:
    """Return the coefficient of determination, which may be negative; null if all actual values are equal."""
    has_variance = F.min("actual_value") < F.max("actual_value")
    return F.when(
        has_variance, 1 - F.try_divide(_mean_squared_error(), F.var_pop("actual_value"))
    )


def accuracy() -> list[Column]:
    """Return the aggregate expressions aliased as `mae`, `rmse` and `r2`."""
    return [mae().alias("mae"), rmse().alias("rmse"), r2().alias("r2")]
