import random
from collections import Counter, defaultdict

import pytest

from deedmark.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    random_text,
)


def brute_force_line_dedup(rows, min_documents, choose_canonical_id):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: choose_canonical_id(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


def run_line_dedup(spark, rows, **options):
    documents = make_documents_df(spark, rows)
    result = apply_keep_bitmaps(documents, build_keep_bitmaps(documents, **options))
    return Counter(
        map(
            tuple,
            result.select("doc_id", "text", "n_lines", "n_dropped", "keep").collect(),
        )
    )


@pytest.mark.parametrize(
    ("min_documents", "keeper", "choose"), [(3, "largest", max), (2, "smallest", min)]
)
def test_matches_brute_force_when_hashes_span_partitions_and_batches(
    fragmented, min_documents, keeper, choose
):
    rng = random.Random(2)
    hot_line = "A line that most documents hold"
    pool = [random_text(rng, 6) for _ in range(150)] + [
        hot_line,
        f"\t{hot_line.upper()} \r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 25
    rows = [
        (n - 20, "\n".join(rng.choices(pool, k=rng.randrange(1, 12))))
        for n in range(120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=200),
        *[rows[3]] * 20,
        (5, hot_line),
        (None, hot_line),
        (-99, f"{hot_line}\n" * 300),
    ]
    actual = run_line_dedup(
        fragmented, rows, min_documents=min_documents, keeper=keeper
    )
    assert actual == Counter(brute_force_line_dedup(rows, min_documents, choose))


def test_detects_duplicate_line_with_one_document_per_range_partition(fragmented):
    rows = [(1, "a" * 20), (2, "a" * 20), (3, "a" * 20), (4, "b" * 20), (5, "b" * 20)]
    assert run_line_dedup(fragmented, rows) == Counter(
        brute_force_line_dedup(rows, 3, max)
    )


def test_bitmaps_are_compressed_and_built_only_for_documents_with_dropped_lines(spark):
    text = "the same long line, over and over\n" * 20_000
    bitmaps = build_keep_bitmaps(
        make_documents_df(spark, [(1, text), (2, text), (3, text), (4, "other")])
    ).collect()
    assert sorted(row.doc_id for row in bitmaps) == [1, 2]
    assert all(len(row.keep) < 100 for row in bitmaps)


def test_empty_table(spark):
    assert not run_line_dedup(spark, [])
