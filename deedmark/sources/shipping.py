"""Distribute this package to the executors for tasks that run its array code."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

import deedmark
from deedmark.sources.storage import new_scratch_path, write_bytes

_shipped_contexts: WeakSet = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    package_dir = Path(deedmark.__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
