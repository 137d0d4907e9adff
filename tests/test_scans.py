"""Test how many times jobs that compute multiple metrics scan the guides table."""

import pytest

from deedmark.catalog import JOBS
from deedmark.operators import sales
from deedmark.plans.profiling import profiles
from deedmark.sources.tables import read_guides

MAX_SCANS = {
    "market_overview": 1,
    "apartment_profile": 2,
    "quality_profile": 1,
    "price_location_profile": 1,
    "low_price_audit": 1,
    "value_area_extremes": 1,
    "request_feature_drift": 1,
}


@pytest.mark.parametrize("name", MAX_SCANS)
def test_guides_are_not_rescanned_per_metric(spark, odd_tables, monkeypatch, name):
    guides_df = read_guides(spark, odd_tables)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = spark.createDataFrame(
        guides_df.rdd.map(lambda row: rows_read.add(1) or row), guides_df.schema
    )
    for module in (sales, profiles):
        monkeypatch.setattr(module, "read_guides", lambda *_: instrumented_df)
    JOBS[name](spark, odd_tables).collect()
    assert 0 < rows_read.value <= MAX_SCANS[name] * guides_df.count()
