import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deedmark.llm.corpus import LAYOUTS, read_corpus_table
from deedmark.sources.schemas import to_ddl
from deedmark.sources.tables import materialize_table, table_path
from tests.llm.corpora import CONFLICTING_COLUMNS, apply_random_edits, random_text


def write_corpus(spark, data_dir, texts, labels):
    documents = [
        (n, text, "en", None, text and len(text) or 0) for n, text in enumerate(texts)
    ]
    for name, rows in {"documents": documents, "labels": labels}.items():
        spark.createDataFrame(rows, to_ddl(LAYOUTS[name])).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(spark, out):
    rng = random.Random(14)
    clean = [random_text(rng, rng.randrange(150, 400)) for _ in range(80)]
    # Deliberately add corrupted texts, duplicates, and texts with a shared line or passage.
    corrupted = [random_text(rng, 200).replace(" ", "$$$ ") for _ in range(30)]
    line = random_text(rng, 10)
    passage = random_text(rng, 55)
    line_bodies, passage_bodies = (
        [random_text(rng, 200) for _ in range(3)] for _ in range(2)
    )
    texts = [
        *clean,
        *corrupted,
        *(f"{text}\n{line}" for text in line_bodies),
        clean[0],
        apply_random_edits(rng, clean[1], 1) + " more",
    ]
    texts += [f"{passage} {text}" for text in passage_bodies]
    data_dir = write_corpus(spark, out, texts, [(n, int(n < 80)) for n in range(105)])

    expected = {n: text for n, text in enumerate(texts) if text not in corrupted}
    changes = [
        {},
        {110: line_bodies[0], 111: line_bodies[1]},
        {113: None, 114: None},
        dict(enumerate(passage_bodies, start=115)),
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    for (_, stage), change in zip(corpus_pipeline.STAGES, changes):
        docs = materialize_table(stage(spark, docs, data_dir))
        expected = {n: text for n, text in (expected | change).items() if text}
        assert sorted(map(tuple, docs.collect())) == [
            (n, text, "en", None, len(text)) for n, text in expected.items()
        ]
    assert {
        piece.doc_id
        for piece in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == set(expected)


def test_stages_handle_edge_cases_and_conflicting_columns_and_deduplicate_rows(
    spark, out
):
    rng = random.Random(15)
    duplicate_text = random_text(rng, 100)
    long_text = random_text(rng, 30_000)
    texts = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, duplicate_text),
        (2, long_text),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    column_names = (
        *CONFLICTING_COLUMNS,
        "score",
        "n_dropped",
        "n_removed",
        "component_id",
        "ids",
        "length",
    )
    extra_columns = dict.fromkeys(column_names, F.lit("extra"))
    data_dir = write_corpus(spark, out, [], [])

    docs = spark.createDataFrame(rows, to_ddl(LAYOUTS["documents"]))
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [rows, rows, rows[1:], rows[1:]]
    ):
        docs = materialize_table(
            stage(spark, docs.withColumns(extra_columns), data_dir)
        )
        assert Counter(map(tuple, docs.collect())) == Counter(expected)
    pieces = corpus_pipeline.pack(
        spark, docs.withColumns(extra_columns), data_dir
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in rows[1:]
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


@pytest.mark.parametrize("texts", [[], [None, "", None]])
def test_pipeline_handles_corpus_without_words_or_labels(spark, out, texts):
    pieces = corpus_pipeline.run_pipeline(spark, write_corpus(spark, out, texts, []))
    assert sorted((piece.doc_id, piece.ids) for piece in pieces.collect()) == [
        (n, [1]) for n in range(len(texts))
    ]
