"""Tests for the profiling reports and the error bounds of the approximate jobs."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from deedmark.operators.sales import read_purchases, read_valid_sales
from deedmark.plans.market.figures import approx_market_cube
from deedmark.plans.profiling.sketches import (
    approx_location_counts,
    approx_price_quantiles,
)
from deedmark.scope import DEFAULT_SCOPE
from deedmark.sources.tables import read_table

REPORTS = {
    "apartment_profile": ["field_completeness", "top_districts", "pattern_counts"],
    "quality_profile": ["value_area_extremes", "suspicious_districts"],
    "price_location_profile": ["top_postal_prefixes", "value_m2_extremes"],
    "low_price_audit": ["cheap_m2_listing", "prefix_group_sizes"],
    "market_overview": ["overview_monthly_trend", "overview_price_bands"],
    "workbook_inventory": ["auxiliary_sheet_rows"],
}


@pytest.fixture(scope="module")
def many_guides(spark, odd_tables, tmp_path_factory):
    """Replicate and perturb the guides in `odd_tables` so that every sketch has to approximate."""
    data_dir = tmp_path_factory.mktemp("many")
    replicated_df = read_table(spark, odd_tables, "guides").withColumn(
        "copy", F.explode(F.lit(list(range(80))))
    )
    perturbed_columns = {
        "declared_value": F.col("declared_value") + F.col("copy") * 37,
        "cep": F.col("cep") + F.col("copy") * F.col("row_id"),
    }
    replicated_df.withColumns(perturbed_columns).drop("copy").repartition(
        6
    ).write.parquet(f"{data_dir}/guides.parquet")
    return str(data_dir)


def test_approx_quantiles_are_within_rank_error_bound(spark, many_guides):
    sales = (
        read_purchases(spark, many_guides, DEFAULT_SCOPE)
        .select("declared_value", "built_area")
        .toPandas()
    )
    sales["value_m2"] = sales.declared_value / sales.built_area.where(
        sales.built_area > 0
    )
    actual = approx_price_quantiles(spark, many_guides).collect()
    assert len(actual) == 33
    for row in actual:
        values = np.sort(sales[row.metric].dropna())
        assert row.n_values == len(values)
        rank_errors = np.abs(
            np.flatnonzero(values == row.quantile)
            - (len(values) - 1) * row.permille / 1000
        )
        assert rank_errors.min() <= 0.0005 * len(values) + 1


def test_approx_distinct_counts_are_within_five_percent(spark, many_guides):
    sales = read_purchases(spark, many_guides, DEFAULT_SCOPE)
    sales = sales.select(
        "source_month", F.col("cep").cast("string"), "district"
    ).toPandas()
    actual = approx_location_counts(spark, many_guides).collect()
    assert sorted(row.source_month for row in actual) == [0, 1, 3, 12]
    for month, n_sales, *estimates in actual:
        period_sales = sales[sales.source_month == month] if month else sales
        postal_codes = period_sales.cep.str.rjust(8, "0")
        locations = [
            postal_codes.str[:3],
            postal_codes.str[:4],
            postal_codes.str[:5],
            postal_codes,
            period_sales.district,
        ]
        assert n_sales == len(period_sales)
        assert estimates == pytest.approx(
            [values.nunique() for values in locations], rel=0.05
        )


def test_cube_cells_have_exact_counts_and_approx_medians(spark, many_guides):
    cells = {}
    columns = ["deal_month", "pattern_code", "declared_value", "built_area"]
    for month, code, price, area in (
        read_valid_sales(spark, many_guides, DEFAULT_SCOPE).select(*columns).collect()
    ):
        band = 1 + sum(price > threshold for threshold in (3e5, 5e5, 1e6, 2e6, 5e6))
        for cell in product([month, 0], [str(code).lower(), "all"], [band, 0]):
            cells.setdefault(cell, []).append((price, area))
    actual = approx_market_cube(spark, many_guides).collect()
    assert sorted(row[:3] for row in actual) == sorted(cells)
    for row in actual:
        values = np.array(cells[row[:3]])
        medians = np.array([row.median_value, row.median_area])
        assert row.n_sales == len(values)
        assert (
            max(*(values < medians).sum(axis=0), *(values > medians).sum(axis=0))
            <= 0.51 * len(values) + 1
        )
        assert (values == medians).any(axis=0).all()


def test_approx_jobs_handle_empty_input(spark, empty_tables):
    quantiles = approx_price_quantiles(spark, empty_tables).collect()
    assert [(row.n_values, row.quantile) for row in quantiles] == [(0, None)] * 33
    assert approx_location_counts(spark, empty_tables).collect() == [(0,) * 7]
    assert approx_market_cube(spark, empty_tables).collect() == []
