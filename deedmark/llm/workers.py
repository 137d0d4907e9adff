"""Helpers for running vectorized functions on executors over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from deedmark.sources.shipping import ship_package

# Keep slices small: intermediate arrays take tens of times the memory of the input text.
SLICE_BYTES = 2**20


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each limited to one value plus `SLICE_BYTES`."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    ):
        if start < stop:
            yield slice(start, stop)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of rows with `mapInArrow`. It must return arrays keyed by column name."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[text_col]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that slices all arguments based on the size of the first."""
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(arguments[0]):
                yield func(*(argument[row_slice] for argument in arguments))

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()
