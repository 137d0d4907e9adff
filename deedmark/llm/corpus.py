"""Schemas and reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from deedmark.sources.tables import read_parquet, table_path

LAYOUTS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(
        spark, table_path(data_dir, name), LAYOUTS[name], f"{name} table"
    )
