"""Helpers for reshaping single-pass aggregation results into report tables."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator column for `select` that explodes each input row into one row per record."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined_df = union_by_name(summaries)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
