"""The output directory for a job's tables and reports."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from deedmark.session import in_background
from deedmark.sources.storage import read_json, new_scratch_path, write_json
from deedmark.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """A job's output directory. Report tables and metrics are written to its `reports` subdirectory."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> Self:
        """Create a `JobOutput` for `output_dir`, defaulting to a new path in shared scratch space."""
        return cls(spark, output_dir or new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def report_figures(self, name: str, **metrics: Any) -> None:
        """Log a small set of metrics and write them to `reports/<name>.json`."""
        log.info("%s: %s", name, metrics)
        write_json(self.spark, self.path(f"reports/{name}.json"), metrics)

    def report_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report table of any size to `reports/<name>` and return the written table."""
        path = self.path(f"reports/{name}")
        written_df = write_table(df, path)
        log.info("%s: written to %s", name, path)
        return written_df

    def reporting(
        self, **report_builders: Callable[[], DataFrame]
    ) -> AbstractContextManager:
        """Build and write the named reports in the background while the `with` block runs."""

        def write_report(name: str) -> None:
            self.report_table(name, report_builders[name]())

        return in_background(
            self.spark, [partial(write_report, name) for name in report_builders]
        )

    def read_figures(self, name: str) -> dict[str, Any]:
        return read_json(self.spark, self.path(f"reports/{name}.json"))

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"reports/{name}"))
