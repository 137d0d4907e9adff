"""Test the generic operators against brute-force results, including code paths used only for very large data."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.operators import lookup, quantiles
from deedmark.operators.filters import MarketFilter
from deedmark.operators.lookup import LookupTable
from deedmark.operators.ranking import (
    with_row_index,
    top_n_per_group,
    with_running_totals,
)
from deedmark.operators.sales import read_valid_sales
from deedmark.plans.market.figures import monthly_market
from deedmark.plans.market.saved_filters import market_overview
from deedmark.scope import DEFAULT_SCOPE
from deedmark.session import with_setting
from tests.comparison import assert_same_rows

PERMILLES = (0, 1, 250, 500, 999, 1000)


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = random.Random(3)
    return {
        "spread": [
            rng.choice([1, -1]) * math.exp(rng.uniform(-700, 700)) for _ in range(501)
        ],
        "narrow": [
            1e6 + rng.random() * 10 ** rng.choice([3, -1, -6]) for _ in range(2000)
        ],
        "adjacent": [1 + step * 2**-52 for step in range(300)],
        "repeated": [5.0] * 900 + [rng.uniform(4.99, 5.01) for _ in range(100)],
        "extremes": [math.inf, math.inf, -math.inf, 0.0, -0.0, 5e-324, -5e-324],
        "single": [7.0],
        None: [1.0, 2.0],
    }


@pytest.fixture(scope="module")
def grouped_values(spark, groups):
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    return spark.createDataFrame(
        [*rows, ("no values", None)], "name string, x double"
    ).checkpoint()


@pytest.fixture(params=["small", "crowded"])
def either_data_size(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 10)


@pytest.fixture
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.usefixtures("either_data_size")
def test_quantiles_match_full_sort(grouped_values, groups):
    actual = quantiles.quantiles(
        grouped_values, ["name"], {"x": F.col("x")}, PERMILLES
    ).collect()
    assert len(actual) == len(groups) * len(PERMILLES)
    for row in actual:
        sorted_values = sorted(groups[row.name])
        assert (
            row.value
            == sorted_values[((len(sorted_values) - 1) * row.permille + 500) // 1000]
        )


@pytest.mark.usefixtures("either_data_size")
def test_medians_match_full_sort(grouped_values, groups):
    actual = quantiles.medians(
        grouped_values, ["name"], {"x": F.col("x")}, count_as="n"
    ).collect()
    expected = {
        name: (len(values), statistics.median(values))
        for name, values in groups.items()
    }
    assert {row.name: (row.n, row.x) for row in actual} == expected


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    names = {0: "hot", 1: "one", None: "unknown"}
    keys = [0] * 300 + [1, 2, None]
    lookup_table = LookupTable.of(
        spark.createDataFrame(list(names.items()), "key int, name string")
    )
    joined_df = lookup_table.join_to(
        spark.createDataFrame([(key,) for key in keys], "key int"), ["key"], "left"
    )
    assert_same_rows(joined_df.collect(), [(key, names.get(key)) for key in keys])
    joined_df.explain()
    assert join in capsys.readouterr().out


def test_row_index_is_consecutive_across_partitions(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        df = with_row_index(
            spark.range(5000).withColumn("key", F.hash("id") % 3),
            ["key", F.desc("id")],
            "number",
        )
        assert df.select(F.spark_partition_id()).distinct().count() > 1
        actual = sorted(df.collect(), key=lambda row: (row.key, -row.id))
    finally:
        spark.conf.unset(config_key)
    assert [row.number for row in actual] == list(range(5000))


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    df = spark.range(0, 1000, numPartitions=9).withColumn(
        "key", F.least(F.col("id") / 2, F.lit(1)).cast("int")
    )
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 3)
    assert_same_rows(
        top_df.collect(), [(1, 0, 1), (0, 0, 2), (999, 1, 1), (998, 1, 2), (997, 1, 3)]
    )
    top_df.explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_ad_hoc_filter_applies_all_conditions(spark, odd_tables):
    market_filter = MarketFilter(
        [1, 2, 3, 11], [21, 22], ["0430"], min_area=50, max_area=120, price_band=2
    )
    prices = [
        sale.declared_value
        for sale in read_valid_sales(spark, odd_tables, DEFAULT_SCOPE).collect()
        if sale.deal_month in market_filter.months
        and sale.pattern_code in market_filter.patterns
        and sale.cep4 == "0430"
        if 50 <= sale.built_area <= 120 and 300_000 < sale.declared_value <= 500_000
    ]
    annual_summary = (
        monthly_market(spark, odd_tables, market_filter)
        .filter("deal_month = 0")
        .first()
    )
    assert (annual_summary.n_sales, annual_summary.median_value) == (
        len(prices),
        statistics.median(prices),
    )


@pytest.mark.parametrize("limits", [{"min_area": 2, "max_area": 1}, {"price_band": 7}])
def test_invalid_ad_hoc_filter_is_rejected(limits):
    with pytest.raises(ConfigurationError):
        MarketFilter(**limits)


def test_running_totals_accumulate_across_range_partitions(spark):
    with with_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals = with_running_totals(
            spark.range(1_000).orderBy(F.xxhash64("id")), ["id"], ["id"]
        ).collect()
    assert sorted(totals) == [(n, n * (n + 1) // 2) for n in range(1_000)]
