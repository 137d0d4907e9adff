"""Tests for RepeatedPass, an RDD pass that is defined once and rerun with different queries."""

from functools import partial

import pytest
from py4j.protocol import Py4JJavaError

from deedmark.ml.passes import QUERY_PROPERTY, RepeatedPass
from deedmark.session import run_concurrently
from deedmark.sources.shipping import ship_package


def make_division_pass(spark) -> RepeatedPass:
    ship_package(spark)
    rdd = spark.sparkContext.parallelize([60, 120, 180], 4)
    return RepeatedPass(
        rdd, lambda divisor, numbers: (number / divisor for number in numbers)
    )


def test_concurrent_passes_isolate_queries_and_preserve_row_order(spark):
    def run_queries(divisors: list[int]) -> list[list[float]]:
        return list(map(make_division_pass(spark).ask, divisors))

    actual = run_concurrently(
        spark, [partial(run_queries, [1, 2, 1]), partial(run_queries, [3, 6])]
    )
    assert actual == [
        [[60, 120, 180], [30, 60, 90], [60, 120, 180]],
        [[20, 40, 60], [10, 20, 30]],
    ]


def test_failed_query_raises_and_clears_state(spark):
    division_pass = make_division_pass(spark)
    with pytest.raises(Py4JJavaError, match="ZeroDivisionError"):
        division_pass.ask(0)
    assert spark.sparkContext.getLocalProperty(QUERY_PROPERTY) is None
    assert division_pass.ask(60) == [1, 2, 3]
