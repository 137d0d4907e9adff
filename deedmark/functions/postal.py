"""Brazilian postal codes (CEP): eight digits, where longer prefixes identify smaller areas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CEP_LENGTH = 8


def padded_cep(cep: Column) -> Column:
    """Zero-pad a numeric CEP to an eight-digit string. Longer codes are not truncated, so audits can flag them."""
    text = cep.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(CEP_LENGTH)), "0")


def cep_prefix(cep: Column, length: int = 4) -> Column:
    """Return the first `length` characters of the zero-padded CEP."""
    return F.substring(padded_cep(cep), 1, length)


def extract_cep_digits(raw_cep: Column) -> Column:
    """Strip everything except ASCII digits from a user-entered CEP."""
    return F.regexp_replace(raw_cep, "[^0-9]+", "")


def format_cep(cep: Column) -> Column:
    """Format an eight-digit CEP as `04303-000`; return null for any other input."""
    hyphenated = F.concat(F.substring(cep, 1, 5), F.lit("-"), F.substring(cep, 6, 3))
    return F.when(cep.rlike(r"\A[0-9]{8}\z"), hyphenated)
