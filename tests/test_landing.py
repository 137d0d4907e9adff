"""Tests for landing CSV exports, checked against a character-by-character reference parser."""

import random
from datetime import datetime

import pytest

from deedmark.errors import ConfigurationError, MissingInputError
from deedmark.plans.ingestion.landing import land_csv_exports
from tests.tables import read_rows, write_tables


def parse_reference_records(content: str | None) -> list[list[str]]:
    """Parse CSV content into records, returning an empty list if the quoting is malformed."""
    text = (content or "").removeprefix("\ufeff")
    pos = 0
    records = []
    record = []
    field = ""
    state = "start"
    while pos <= len(text):
        char = "\r\n" if text.startswith("\r\n", pos) else text[pos : pos + 1]
        pos += len(char) or 1
        if state == "quoted":
            if not char:
                return []
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char in (",", "\n", "\r\n", ""):
            if char == "," or record or state != "start":
                record.append(field)
            if char != "," and record:
                records, record = [*records, record], []
            field, state = "", "start"
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return []
        else:
            field, state = field + char, "plain"
    return records


def assert_landing_matches_reference(spark, data_dir, output_dir):
    headings = sorted(
        read_rows(f"{data_dir}/export_headings.parquet"),
        key=lambda row: -row["heading_id"],
    )
    column_mapping = {row["heading"]: row["column_name"] for row in headings}
    expected = []
    rejected_ids = []
    for export in read_rows(f"{data_dir}/csv_exports.parquet"):
        sheet = (
            export["export_id"],
            export["workbook_id"],
            export["file_name"].removesuffix(".csv"),
        )
        match parse_reference_records(export["content"]):
            case [header, *rows]:
                columns = [
                    column_mapping.get(cell, cell) or f"__UNNAMED__{n}"
                    for n, cell in enumerate(header)
                ]
                expected.append((*sheet, 0, columns))
                expected += [
                    (*sheet, n, [cell or None for cell in row])
                    for n, row in enumerate(rows, start=1)
                ]
            case _:
                rejected_ids.append(export["export_id"])
    assert sorted(
        map(tuple, land_csv_exports(spark, data_dir, output_dir).collect())
    ) == sorted(expected)
    assert sorted(
        row["export_id"] for row in read_rows(f"{output_dir}/reports/unlanded_files")
    ) == sorted(rejected_ids)


def write_export_tables(data_dir, contents):
    file_metadata = {
        "workbook_id": 1,
        "published_at": datetime(2026, 1, 1),
        "file_name": "a.csv.csv",
    }
    exports = [
        file_metadata | {"export_id": n, "content": content}
        for n, content in enumerate(contents)
    ]
    headings = [
        {"heading_id": n, "heading": "a", "column_name": name}
        for n, name in ((2, "later"), (1, "first"))
    ]
    return write_tables(data_dir, csv_exports=exports, export_headings=headings)


def test_edge_case_files_are_landed_or_reported_and_rerun_overwrites_output(
    spark, tmp_path, out
):
    rng = random.Random(3)
    # Deliberately corrupted files.
    fragments = [
        "a",
        "A",
        " ",
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ',"x,\n""y",',
        "\ufeff",
        "\\",
        "😀",
        "\u2028",
    ]
    contents = [
        None,
        "",
        "\ufeff\n\r\n",
        'a\n"open',
        'a\n"' + 'x"",\n' * 20_000 + '"',
        "a," * 20_000,
    ]
    contents += [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1_500)
    ]
    assert_landing_matches_reference(
        spark, write_export_tables(tmp_path, contents), out
    )
    reasons = {
        row["export_id"]: row["reason"]
        for row in read_rows(f"{out}/reports/unlanded_files")
    }
    assert [reasons[n] for n in range(4)] == [
        "no_content",
        "no_record",
        "no_record",
        "bad_quotes",
    ]

    assert_landing_matches_reference(spark, write_export_tables(tmp_path, []), out)


def test_raises_on_missing_source_or_existing_sheets_from_another_source(
    spark, sample_tables, odd_tables
):
    with pytest.raises(MissingInputError, match="csv_exports"):
        land_csv_exports(spark, odd_tables)
    with pytest.raises(ConfigurationError, match="will not be replaced"):
        land_csv_exports(spark, sample_tables, odd_tables)
