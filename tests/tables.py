"""Helpers for building small input tables. Every address, price and request in the tests is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deedmark.scope import DEFAULT_SCOPE
from deedmark.sources.schemas import OFFICIAL_COLUMNS, TABLE_SCHEMAS

HEADER = list(OFFICIAL_COLUMNS)
SHEET_NAMES = DEFAULT_SCOPE.sheet_names
ARROW_TYPES = {
    "tinyint": pa.int8(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def make_guide(row_id: int, **overrides) -> dict:
    """Build a guide row for a valid March sale, with optional field overrides."""
    return {
        "row_id": row_id,
        "cadastre_no": 1000 + row_id,
        "district": "VILA NOVA",
        "cep": 4303000,
        "nature": "1.Compra e venda",
        "declared_value": 600_000.0,
        "deal_date": date(2025, 3, 10),
        "ref_value": 500_000.0,
        "share_pct": 100.0,
        "ref_value_share": 500_000.0,
        "ideal_fraction": 0.01,
        "built_area": 80.0,
        "use_code": 20,
        "pattern_code": 22,
        "pattern_desc": "MORADIA EM ALTURA",
        "built_year": 2010,
        "source_sheet": "MAR-2025",
        "source_month": 3,
    } | overrides


def make_request(request_id: int, **overrides) -> dict:
    """Build a valid estimate request, with optional field overrides."""
    return {
        "request_id": request_id,
        "requested_at": datetime(2026, 2, 1, 12),
        "built_area": 80.0,
        "cep_text": "04303-000",
        "pattern_code": 22,
        "built_year": 2010,
        "ideal_fraction": 0.01,
    } | overrides


def make_sheet(
    sheet_id: int, name: str, workbook_id: int = 1, header=HEADER, day: int = 1
) -> dict:
    return {
        "sheet_id": sheet_id,
        "workbook_id": workbook_id,
        "published_at": datetime(2026, 1, day),
        "sheet_name": name,
        "header": header,
    }


def make_complete_workbook(workbook_id: int, day: int = 1) -> list[dict]:
    """Build twelve valid monthly sheets, with sheet_id = workbook_id * 100 + month."""
    return [
        make_sheet(workbook_id * 100 + month, name, workbook_id, day=day)
        for month, name in enumerate(SHEET_NAMES, 1)
    ]


def make_sheet_row(sheet_row_id: int, sheet: dict, **overrides) -> dict:
    """Build a sheet row containing a guide's values as strings, in the sheet's header order."""
    values = make_guide(sheet_row_id, **overrides)
    cells = [
        None if values.get(name) is None else str(values[name])
        for name in sheet["header"]
    ]
    return {"sheet_row_id": sheet_row_id, "sheet_id": sheet["sheet_id"], "cells": cells}
