"""Synthetic edge-case tables with nulls, duplicates, boundary values and deliberately corrupted text."""

import math
import random
from datetime import date, datetime

from tests.tables import (
    HEADER,
    make_guide,
    make_request,
    make_sheet,
    make_sheet_row,
    make_complete_workbook,
)

EDGE_CASE_GUIDE_VALUES = {
    "nature": [None, "1.compra e venda", "1.Compra e venda ", "4.Doação"],
    "use_code": [None, 10, -20],
    "share_pct": [None, 50.0, 100 + 1e-10, 100 + 1e-8],
    "deal_date": [
        None,
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 10, 31),
        date(2025, 11, 1),
    ]
    + [date(2025, 11, 30), date(2025, 12, 1), date(2025, 12, 31), date(2026, 1, 1)],
    "declared_value": [
        None,
        0.0,
        -5.0,
        1.0,
        8000.0,
        50_000.0,
        300_000.0,
        500_000.0,
        5e6,
        123_456.125,
        7.5e9,
    ],
    "built_area": [None, 0.0, -0.0, -80.0, 0.5, 80.5, 81.5, 120.0, 12_345.678],
    "ref_value_share": [None, 0.0, -0.0, -1.0, 6e6, 1e12],
    "financed_value": [0.0, 200_000.0, 450_000.0],
    "cep": [None, 0, 7, -4303, 99_999_999, 123_456_789, 8_100_000],
    "district": [
        None,
        "",
        " ",
        "vila nova",
        "Torre 1",
        "edifício sol",
        "EDIFICIO SOL",
        "VISCONDE",
        "Água",
        "𝔸",
    ],
    "pattern_code": [None, -8, 3, 26, 100, 45],
    "pattern_desc": [None, "", "  ", " moradia\t", " ÁREA "],
    "built_year": [None, 0, 2025, 2026],
    "ideal_fraction": [None, 0.0, 1.0, 1.5],
    "source_month": [None, 0, 13, 1, 12],
    "source_sheet": [None, "mar-2025"],
}
EDGE_CASE_CELLS = [
    None,
    "",
    " 20",
    "20 ",
    "20\n",
    "20.0",
    "20.5",
    "-0",
    "007",
    "+1",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "n/d",
]
EDGE_CASE_CELLS += [
    "1.234,56",
    "٢٠",
    "9223372036854775807",
    "9223372036854775808",
    "9007199254740993.000",
]
EDGE_CASE_CELLS += [
    "2025-02-30",
    "2024-02-29",
    "2025-3-1",
    "2025-03-01 00:00",
    "0000-01-01",
    "1500-06-15",
]
EDGE_CASE_REQUEST_VALUES = {
    "requested_at": [None, datetime(2026, 2, 1, 23, 59, 59), datetime(2026, 2, 2)],
    "built_area": [None, 0.99, 1.0, 3000.0, 3000.01],
    "cep_text": [
        None,
        "",
        "4303000",
        "CEP: 09999-000 ",
        "043030001",
        "٠٤٣٠٣٠٠٠",
        "x" * 3000 + "01000000",
    ],
    "pattern_code": [None, 999],
    "built_year": [None, 1918, 1919, 2025, 2026],
    "ideal_fraction": [None, 0.0, 0.0001, 1.0, 1.01],
}
EDGE_CASE_SCORE_VALUES = {
    "deal_date": [None, date(2023, 7, 1)],
    "built_area": [None],
    "pattern_code": [None, 45],
    "actual_value": [None, 300_000.0, 5e6, 9e6],
    "predicted_value": [None, math.nan, math.inf, -math.inf, -1.0, 300_000.0],
}


def _inject_edge_cases(
    rng: random.Random, row: dict, edge_cases: dict[str, list], probability: float
) -> dict:
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < probability
    }


def _guides(rng: random.Random) -> list[dict]:
    rows = []
    for row_id in range(1500):
        area = float(rng.randint(30, 200))
        base_row = make_guide(
            row_id,
            built_area=area,
            declared_value=area * rng.choice([4000, 7500, 12_000]),
            cep=rng.choice(
                [4303000, 4303000, 1000000, rng.randrange(1_000_000, 1_900_000)]
            ),
            deal_date=date(2025, rng.randint(1, 12), rng.randint(1, 28)),
            pattern_code=rng.choice([21, 22, 23]),
        )
        rows.append(_inject_edge_cases(rng, base_row, EDGE_CASE_GUIDE_VALUES, 0.12))
    rows += [
        make_guide(2001, declared_value=0.0, built_area=0.0, ref_value_share=0.0),
        make_guide(
            2002, declared_value=-9000.5, built_area=-0.25, ref_value_share=-1.0
        ),
        make_guide(2003, pattern_code=50, pattern_desc="  "),
        make_guide(2004, pattern_code=57, pattern_desc=""),
    ]
    return rows + [row | {"row_id": row["row_id"] + 5000} for row in rows[:100]]


def _sheets() -> list[dict]:
    valid = make_complete_workbook(1)
    padded = make_complete_workbook(2, day=2)
    invalid = make_complete_workbook(3, day=2)
    padded[1]["header"] = ["__UNNAMED__0", *HEADER[:5], "__UNNAMED__6", *HEADER[5:]]
    invalid_headers = [
        HEADER[1:],
        [*HEADER, "note", "note"],
        HEADER[::-1],
        ["cep", *HEADER],
        [None, *HEADER],
        [],
    ]
    for sheet, header in zip(invalid, invalid_headers):
        sheet["header"] = header
    extra_sheets = [
        make_sheet(150, "LEGEND", header=["field"]),
        make_sheet(401, "Jan-2025", 4),
        make_sheet(512, "DEZ-2025", 5, day=9),
    ]
    return valid + padded + invalid + extra_sheets


def _sheet_rows(rng: random.Random, sheets: list[dict]) -> list[dict]:
    unknown_sheet = make_sheet(999, "JAN-2025")
    populated_sheets = sheets[:-1]
    rows = []
    for sheet_row_id in range(900):
        row = make_sheet_row(
            sheet_row_id, rng.choice([*populated_sheets, unknown_sheet])
        )
        cells = [
            rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.15 else cell
            for cell in row["cells"]
        ]
        rows.append(
            row
            | {"cells": rng.choice([cells] * 7 + [cells[:20], [*cells, "extra"], []])}
        )
    return rows


def _saved_filters() -> list[dict]:
    filters = [
        {},
        {"months": [], "patterns": [], "prefixes": []},
        {"months": [3, 3, None, 13, 2**40], "patterns": [22, 22, None]},
        {"prefixes": ["0430", "0430", None, "430", ""]},
        {"months": [None]},
        {"patterns": [None]},
        {"prefixes": [None]},
        {"min_area": 120, "max_area": 80},
        {"min_area": 120, "max_area": 120},
        {"max_area": 0},
        {"price_above": 300_000.0, "price_up_to": 500_000.0},
    ]
    return [
        {"filter_id": filter_id, **criteria}
        for filter_id, criteria in enumerate(filters)
    ]


def _holdout_scores(rng: random.Random) -> list[dict]:
    scores = []
    for sale_id in range(150):
        base_row = {
            "sale_id": sale_id,
            "deal_date": date(2024, rng.randint(7, 9), 15),
            "built_area": float(rng.randint(30, 200)),
            "pattern_code": rng.choice([21, 22]),
            "actual_value": rng.randint(1, 30) * 100_000.0,
            "predicted_value": rng.randint(1, 30) * 100_000.0,
        }
        edge_case_row = _inject_edge_cases(rng, base_row, EDGE_CASE_SCORE_VALUES, 0.15)
        scores += [
            edge_case_row | {"model": "twin"},
            edge_case_row | {"model": "Twin"},
            base_row | {"model": ""},
        ]
    constant_row = {
        "sale_id": 1,
        "deal_date": date(2024, 7, 2),
        "actual_value": 0.1,
        "predicted_value": 9e6,
    }
    scores += [constant_row | {"model": "constant"}] * 3 + [
        {"sale_id": 1, "model": "never usable"}
    ]
    return [score | {"score_id": score_id} for score_id, score in enumerate(scores)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    sheets = _sheets()
    requests = [
        _inject_edge_cases(rng, make_request(request_id), EDGE_CASE_REQUEST_VALUES, 0.3)
        for request_id in range(300)
    ]
    code_list = [
        (20, "b"),
        (20, "Á"),
        (20, "Á"),
        (22, None),
        (None, "no code"),
        (77, "unused"),
    ]
    return {
        "guides": _guides(rng),
        "sheets": sheets,
        "sheet_rows": _sheet_rows(rng, sheets),
        "use_codes": [
            {"use_code": code, "use_desc": description}
            for code, description in code_list
        ],
        "pattern_codes": [
            {"pattern_code": code, "pattern_desc": description}
            for code, description in code_list
        ],
        "saved_filters": _saved_filters(),
        "estimate_requests": requests + requests[::7],
        "holdout_scores": _holdout_scores(rng),
    }
