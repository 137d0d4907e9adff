"""Batch jobs, organised by subject area.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that also
write tables or reports accept an `output_dir`, which defaults to shared scratch space.

If a job can be expressed in SQL, `<job>.sql` next to its module holds a DuckDB reference query over
views named after the input tables. The tests compare the job's output against that query.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    package = inspect.getmodule(job).__package__
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
