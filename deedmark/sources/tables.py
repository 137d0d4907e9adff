"""Read Parquet tables against their declared schemas and write them with zstd compression."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from deedmark.errors import ConfigurationError, SchemaError
from deedmark.session import with_setting
from deedmark.sources.schemas import INTERIM_SCHEMA, TABLE_SCHEMAS, ColumnTypes, to_ddl
from deedmark.sources.storage import (
    exists,
    move_file,
    require_path,
    new_scratch_path,
    working_folder,
)

COMPRESSION = "zstd"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Output table names: ingestion and the edition upsert write the interim table; cleaning writes the processed table.
INTERIM_TABLE = "interim"
PROCESSED_TABLE = "processed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_columns(frame: DataFrame, columns: Iterable[str], description: str) -> None:
    missing = [name for name in columns if name not in frame.columns]
    if missing:
        raise SchemaError(
            f"The {description} lacks these columns: {', '.join(missing)}"
        )


def read_parquet(
    spark: SparkSession, path: str, schema: ColumnTypes, description: str
) -> DataFrame:
    """Read a Parquet file or directory, requiring the columns in `schema` and keeping any extra ones.

    The schema supplies the types that the files do not store: those of partition columns, and those
    of all columns for an empty partitioned table.
    """
    require_path(spark, path, description)
    try:
        frame = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        require_path(
            spark,
            f"{path}/_SUCCESS",
            f"data files or success marker of the {description}",
        )
        return spark.read.schema(to_ddl(schema)).parquet(path)
    require_columns(frame, schema, description)
    inferred_schema = dict(frame.dtypes)
    merged_schema = {**inferred_schema, **schema}
    return (
        frame
        if merged_schema == inferred_schema
        else spark.read.schema(to_ddl(merged_schema)).parquet(path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from `data_dir`."""
    return read_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], f"{name} table"
    )


def read_guides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `guides` table or the ingested interim table from `data_dir`. Raise if both exist."""
    path = f"{data_dir}/{INTERIM_TABLE}"
    if not exists(spark, path):
        return read_table(spark, data_dir, "guides")
    if exists(spark, table_path(data_dir, "guides")):
        raise ConfigurationError(
            f"Cannot tell whether the guides or the interim table is current in {data_dir}"
        )
    interim = read_parquet(
        spark, path, {"sheet_row_id": "bigint", **INTERIM_SCHEMA}, "interim table"
    )
    return interim.withColumnRenamed("sheet_row_id", "row_id")


def _writer(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    return frame.write.option("compression", COMPRESSION).partitionBy(*partition_by)


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def create_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new table, failing if the path exists, and return the written table."""
    _writer(frame).parquet(path, mode="errorifexists")
    return _read_back(frame, path)


def materialize_table(frame: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Truncate the DataFrame's lineage by writing a new table under `parent_dir` (scratch space by default).

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files
    are cleaned up immediately, so a multi-step job needs disk space for only one step at a time.
    """
    spark = frame.sparkSession
    with with_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return create_table(
            frame, f"{parent_dir or new_scratch_path(spark)}/{uuid.uuid4().hex}"
        )


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a job's output table, overwriting any previous version, and return the written table."""
    _writer(frame, partition_by).option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite"
    )
    return _read_back(frame, path)


def replace_small_table(frame: DataFrame, path: str) -> None:
    """Stage a table as a single file and rename it over the previous one, so readers never see a partial write."""
    with working_folder(frame.sparkSession, within=path) as staging_dir:
        _writer(frame.repartition(1)).parquet(f"{staging_dir}/table")
        move_file(
            frame.sparkSession, f"{staging_dir}/table/part-*", f"{path}/current.parquet"
        )


def replace_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite)."""
    _writer(frame, partition_by).option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite"
    )
