"""Helpers for comparing Spark results with DuckDB reference queries over the same files."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd

from deedmark.plans import get_job_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_query(job, data_dir: str) -> tuple[list[str], list[tuple]]:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(get_job_sql(job))
        return list(relation.columns), relation.fetchall()


def reference_dataframe(job, data_dir: str) -> pd.DataFrame:
    columns, rows = run_reference_query(job, data_dir)
    return pd.DataFrame(rows, columns=columns)


def _sort_key(row: Sequence) -> tuple[list[str], list[str]]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted


def assert_same_rows(found: Iterable[Sequence], wanted: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    found = sorted(found, key=_sort_key)
    wanted = sorted(wanted, key=_sort_key)
    assert len(found) == len(wanted)
    for found_row, wanted_row in zip(found, wanted):
        rows_match = len(found_row) == len(wanted_row) and all(
            map(_same_value, found_row, wanted_row)
        )
        assert rows_match, f"{found_row} is not {wanted_row}"


def assert_matches_reference(result, job, data_dir: str) -> None:
    columns, rows = run_reference_query(job, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def figures(output_dir: str, name: str) -> dict:
    """Load the summary metrics from a job's JSON report."""
    return json.loads(
        Path(output_dir, "reports", f"{name}.json").read_text(encoding="utf-8")
    )
