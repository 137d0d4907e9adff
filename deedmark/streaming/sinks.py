"""Streaming readers for the input tables, and fault-tolerant sinks.

On restart, Spark replays the unfinished micro-batch with the same rows and batch id. Every sink here
either commits files through Spark's metadata log or idempotently overwrites that batch's earlier
output, so no rows are lost or duplicated.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedmark.session import with_setting
from deedmark.sources.output import JobOutput
from deedmark.sources.schemas import TABLE_SCHEMAS, to_ddl
from deedmark.sources.storage import exists, is_file, require_path
from deedmark.sources.tables import (
    COMPRESSION,
    replace_partitions,
    replace_small_table,
    table_path,
)

# Process a backlog in micro-batches of this size to limit the work replayed after a restart.
MAX_BYTES_PER_BATCH = 256 * 2**30
# By default Spark skips files over a week older than the newest one, such as restored input files.
MAX_FILE_AGE = "36500d"


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Store state in RocksDB instead of on the heap for queries started in this `with` block."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return with_setting(spark, "spark.sql.streaming.stateStore.providerClass", provider)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = table_path(data_dir, name)
    require_path(spark, path, f"{name} table")
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=MAX_FILE_AGE
    ).parquet(path)


def run_available_now(writer: DataStreamWriter, output: JobOutput, name: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer = writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))
    writer.trigger(availableNow=True).start().awaitTermination()


def read_sink_table(output: JobOutput, name: str, like: DataFrame) -> DataFrame:
    """Read a sink table with the schema of `like`, or return an empty DataFrame if it does not exist yet."""
    spark, path = output.spark, output.path(name)
    if not exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def append_rows(
    stream_df: DataFrame, output: JobOutput, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Append the stream's new rows to a table, and return the table."""
    writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
    run_available_now(
        writer.options(path=output.path(name), compression=COMPRESSION), output, name
    )
    return read_sink_table(output, name, stream_df)


def write_snapshot(agg_df: DataFrame, output: JobOutput, name: str) -> DataFrame:
    """Overwrite a small table with the complete aggregate after each micro-batch, and return the table."""

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        replace_small_table(batch_df, output.path(name))

    run_available_now(
        agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        output,
        name,
    )
    return read_sink_table(output, name, agg_df)


def upsert_changes(
    agg_df: DataFrame, output: JobOutput, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a table partitioned by `keys`, and return the table."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace_partitions(batch_df, output.path(name), keys)

    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output, name
    )
    return read_sink_table(output, name, agg_df)
