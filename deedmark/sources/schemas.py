"""Schemas of all tables that the jobs read or write."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# The columns of a tax guide, in the order published by the city.
OFFICIAL_COLUMNS: ColumnTypes = {
    "cadastre_no": "bigint",
    "street": "string",
    "street_no": "bigint",
    "complement": "string",
    "district": "string",
    "landmark": "string",
    "cep": "bigint",
    "nature": "string",
    "declared_value": "double",
    "deal_date": "date",
    "ref_value": "double",
    "share_pct": "double",
    "ref_value_share": "double",
    "tax_base": "double",
    "financing_type": "string",
    "financed_value": "double",
    "registry_office": "string",
    "registry_no": "bigint",
    "cadastre_status": "string",
    "land_area": "double",
    "frontage": "double",
    "ideal_fraction": "double",
    "built_area": "double",
    "use_code": "bigint",
    "use_desc": "string",
    "pattern_code": "bigint",
    "pattern_desc": "string",
    "built_year": "bigint",
}

# Prefix that spreadsheet readers assign to columns without a header.
UNNAMED_PREFIX = "__UNNAMED__"

PROVENANCE_COLUMNS: ColumnTypes = {"source_sheet": "string", "source_month": "tinyint"}

DERIVED_COLUMNS: ColumnTypes = {
    "cep8": "string",
    "cep4": "string",
    "age": "bigint",
    "value_m2": "double",
    "ref_ratio": "double",
    "low_m2": "boolean",
    "low_ratio": "boolean",
}

INTERIM_SCHEMA: ColumnTypes = {**OFFICIAL_COLUMNS, **PROVENANCE_COLUMNS}
PROCESSED_SCHEMA: ColumnTypes = {
    **INTERIM_SCHEMA,
    **DERIVED_COLUMNS,
    "deal_month": "tinyint",
}

TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "guides": {"row_id": "bigint", **INTERIM_SCHEMA},
    "sheets": {
        "sheet_id": "bigint",
        "workbook_id": "bigint",
        "published_at": "timestamp_ntz",
        "sheet_name": "string",
        "header": "array<string>",
    },
    "sheet_rows": {
        "sheet_row_id": "bigint",
        "sheet_id": "bigint",
        "cells": "array<string>",
    },
    "csv_exports": {
        "export_id": "bigint",
        "workbook_id": "bigint",
        "published_at": "timestamp_ntz",
        "file_name": "string",
        "content": "string",
    },
    "export_headings": {
        "heading_id": "bigint",
        "heading": "string",
        "column_name": "string",
    },
    "use_codes": {"use_code": "bigint", "use_desc": "string"},
    "pattern_codes": {"pattern_code": "bigint", "pattern_desc": "string"},
    "saved_filters": {
        "filter_id": "bigint",
        "months": "array<bigint>",
        "patterns": "array<bigint>",
        "prefixes": "array<string>",
        "min_area": "bigint",
        "max_area": "bigint",
        "price_above": "double",
        "price_up_to": "double",
    },
    "estimate_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "built_area": "double",
        "cep_text": "string",
        "pattern_code": "bigint",
        "built_year": "bigint",
        "ideal_fraction": "double",
    },
    "holdout_scores": {
        "score_id": "bigint",
        "sale_id": "bigint",
        "model": "string",
        "deal_date": "date",
        "cep4": "string",
        "built_area": "double",
        "pattern_code": "bigint",
        "age": "bigint",
        "ideal_fraction": "double",
        "actual_value": "double",
        "predicted_value": "double",
    },
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
