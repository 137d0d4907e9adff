"""Column expressions and joins shared by the corpus operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 text, treating null as empty."""
    return F.sha2(null_to_empty(text), 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def versioned_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `doc_id`, `version` and `text` for non-null ids. The version hash distinguishes texts sharing an id."""
    return documents.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.xxhash64(text_col).alias("version"),
        F.col(text_col).alias("text"),
    )


def apply_edits(
    documents: DataFrame,
    edits: DataFrame,
    rewrite: Callable[[Column, Column], Column],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Add the fields of `rewrite(text, edit)` to the documents; `edit` is null for unmatched documents.

    `edits` must have `doc_id`, `version` and the edit column, in that order, with at most one row per text.
    Edits grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    """
    doc_id_col, version_col, edit_col = temp_cols = [
        temp_column_name() for _ in edits.columns
    ]
    join_condition = (F.col(id_col) == F.col(doc_id_col)) & (
        F.xxhash64(text_col) == F.col(version_col)
    )
    joined = documents.join(
        edits.toDF(*temp_cols).hint("shuffle_hash"), join_condition, "left"
    )
    return with_struct_fields(joined, rewrite(F.col(text_col), F.col(edit_col))).drop(
        *temp_cols
    )
