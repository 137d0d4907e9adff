"""Small synthetic corpora for the tests."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "\n\nÄÖÜ ß İ 漢字 😀 a\u00a0b \x1c \x00 \u2028 end \r\n",
    "x" * 70_000,
    "again " * 500,
    "to and fro " * 100,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version",
    "keep",
    "spans",
    "label",
    "line",
    "symbol",
    "stratum",
    "level",
    "bits",
    "copy_id",
    "piece_id",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions in operators."""
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    return documents.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python(df: DataFrame) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", executed_plan(df)))
