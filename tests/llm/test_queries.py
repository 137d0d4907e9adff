import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deedmark.llm import queries
from deedmark.llm.corpus import read_corpus_table
from deedmark.plans import get_job_sql
from tests.llm.corpora import digest


@pytest.fixture(scope="module")
def texts(sample_tables):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def library_ids(texts, library_tokenizer):
    return {
        doc_id: library_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.shared_line_removal,
        queries.near_duplicate_classes,
        queries.repeated_passage_removal,
    ],
)
def test_job_matches_reference_sql(spark, sample_tables, job):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(get_job_sql(job))
        actual = job(spark, sample_tables)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_tables, texts):
    scores = queries.quality_scores(spark, sample_tables)
    assert dict(scores.select("doc_id", "held_out").collect()) == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in texts
    }
    holdout_df = scores.filter("held_out").join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recall = dict(holdout_df.groupBy("quality").agg(F.avg(is_correct)).collect())
    assert recall[0] >= 0.9 and recall[1] >= 0.97


def test_quality_rules_keep_high_quality_and_reject_most_low_quality_documents(
    spark, sample_tables
):
    verdicts = queries.quality_rule_verdicts(spark, sample_tables).filter(
        ~F.col("base_failed")
    )
    labelled_df = verdicts.join(
        read_corpus_table(spark, sample_tables, "labels"), "doc_id"
    )
    keep_rate = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.3


def test_token_digests_match_tokenizers_library(
    spark, sample_tables, texts, library_ids
):
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(texts[n]))
        for n, ids in library_ids.items()
    ]
    assert sorted(
        map(tuple, queries.token_digests(spark, sample_tables).collect())
    ) == sorted(expected)


def test_packed_chunks_contain_all_token_ids_with_little_padding(
    spark, sample_tables, library_ids
):
    chunks = queries.packed_chunks(spark, sample_tables).collect()
    for chunk in chunks:
        ids = [*library_ids[chunk.doc_id], 1][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{chunk.length}I", *ids))
    n_tokens = sum(chunk.length for chunk in chunks)
    assert n_tokens == sum(len(ids) + 1 for ids in library_ids.values())
    assert n_tokens > 0.99 * 2048 * len({chunk.sequence_id for chunk in chunks})
