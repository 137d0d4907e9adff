"""Small-file I/O, checkpoints and scratch space on the cluster's shared file system."""

import atexit
import json
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from deedmark.errors import ConfigurationError, MissingInputError

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and scratch tables that `spark.checkpoint.dir` names.

    Only a single-machine session may leave the setting out. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="deedmark-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = temp_dir
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    log.info("Writing to scratch space: %s", scratch_dir)
    return scratch_dir


@contextmanager
def working_folder(spark: SparkSession, within: str | None = None) -> Iterator[str]:
    """Yield a temporary directory that is deleted on exit. Readers of the parent directory ignore it."""
    temp_dir = (
        f"{within}/_draft-{uuid.uuid4().hex}" if within else new_scratch_path(spark)
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the files of an RDD checkpointed in this run. Call only once nothing depends on them."""
    if checkpoint_path := rdd.getCheckpointFile():
        fs, hadoop_path = _resolve_hadoop_path(spark, checkpoint_path)
        fs.delete(hadoop_path, True)


def attach_observation(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` whose aggregates are computed during the DataFrame's next action."""
    observation = Observation()
    metrics = [column.alias(name) for name, column in aggregates.items()]
    return df.observe(observation, *metrics), observation


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def require_path(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find the {description}: {path}")


def require_path_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise ConfigurationError(
            f"This path already exists and will not be replaced: {path}"
        )


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten or a directory's file count or size changes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    qualified_path = status.getPath().toString()
    return f"{qualified_path}:{status.getModificationTime()}:{summary.getFileCount()}:{summary.getLength()}"


def move_file(spark: SparkSession, source_glob: str, path: str) -> None:
    """Move the single file matching `source_glob` to `path`, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source_glob)
    (status,) = fs.globStatus(hadoop_path)
    _rename(spark, status.getPath(), path)


def _rename(spark: SparkSession, source: Any, path: str) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target = _resolve_hadoop_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so an interruption never leaves `path` partly written."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    _rename(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_bytes(
        spark,
        path,
        json.dumps(document, indent=2, ensure_ascii=False, default=str).encode(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
