import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedmark.functions.arithmetic import ieee_divide, rounded_percentage
from deedmark.functions.postal import (
    extract_cep_digits,
    cep_prefix,
    format_cep,
    padded_cep,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to input rows with the given column types."""

    def apply(func, types: list[str], inputs: list) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        df = spark.createDataFrame(
            rows, ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types))
        )
        return [row[0] for row in df.select(func(*map(F.col, df.columns))).collect()]

    return apply


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("either_ansi_mode")
def test_division_follows_ieee_754(evaluate):
    numbers = [3.0, -3.0, 0.0, -0.0, 1e308, 1e-308]
    pairs = [(dividend, divisor) for dividend in numbers for divisor in numbers]
    with np.errstate(all="ignore"):
        expected = [np.divide(*pair) for pair in pairs]
    np.testing.assert_array_equal(
        evaluate(ieee_divide, ["double", "double"], pairs), expected
    )
    assert evaluate(ieee_divide, ["double", "double"], [(None, 0.0), (1.0, None)]) == [
        None,
        None,
    ]


def test_percentages_round_half_to_even(evaluate):
    pairs = [
        (part, total)
        for total in (3, 800, 20_000, 4 * 10**13)
        for part in (0, 1, 3, total // 800 * 3, total)
    ]
    expected = [float(round(Fraction(100 * part, total), 2)) for part, total in pairs]
    assert evaluate(rounded_percentage, ["bigint", "bigint"], [*pairs, (0, 0)]) == [
        *expected,
        None,
    ]


def test_postal_codes_are_zero_padded_without_truncation(evaluate):
    codes = [4303000, 0, 123456789, None]
    assert evaluate(padded_cep, ["bigint"], codes) == [
        "04303000",
        "00000000",
        "123456789",
        None,
    ]
    assert evaluate(cep_prefix, ["bigint"], codes) == ["0430", "0000", "1234", None]


def test_postal_code_input_requires_exactly_eight_ascii_digits(evaluate):
    raw_codes = ["04303-000", "CEP: 04303 000", "4303000", "٠٤٣٠٣٠٠٠", None]
    formatted = evaluate(
        lambda text: format_cep(extract_cep_digits(text)), ["string"], raw_codes
    )
    assert formatted == ["04303-000", "04303-000", None, None, None]


def _swap_separators(text: str) -> str:
    return text.translate(str.maketrans(",.", ".,"))
