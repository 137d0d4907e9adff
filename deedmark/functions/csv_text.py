"""Strict parsing of CSV text stored in a string column.

Spark's `from_csv` parses a single record with a known field count and tolerates stray quotes. These
expressions preserve each record's field count and detect malformed files. The regexes use possessive
quantifiers, so they run in linear time and cannot overflow the stack on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
FILE = rf"\A{FIELD}(?:(?:,|\r?\n){FIELD})*+\z"
RECORD = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def strip_bom(content: Column) -> Column:
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def is_well_formed(content: Column) -> Column:
    """Check that every quote opens a field, closes a field, or is escaped by doubling inside one."""
    return content.rlike(FILE)


def split_records(content: Column) -> Column:
    """Split well-formed CSV text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(content, F.lit(RECORD), 0)


def parse_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({QUOTED_FIELD}|[^,]*+),"), 1
    )
    return F.transform(raw_fields, unquote)
