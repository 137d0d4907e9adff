import random
from collections import Counter

import numpy as np
import pytest

from deedmark.llm.arrays import change_mask, mix64
from deedmark.llm.recompression import window_symbols
from deedmark.llm.substring_dedup import remove_spans, find_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    split_words,
)


def brute_force_substring_dedup(rows, window):
    def get_ngrams(doc_id, words):
        return [
            tuple(words[i : i + window])
            for i in range(len(words) - window + 1)
            if doc_id is not None
        ]

    counts = Counter(
        ngram
        for doc_id, text in rows
        for ngram in get_ngrams(doc_id, split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            i for i, ngram in enumerate(get_ngrams(doc_id, words)) if counts[ngram] > 1
        )
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        yield doc_id, tuple(
            word for i, word in enumerate(words) if i not in removed
        ), len(words), len(removed)


@pytest.mark.parametrize("window", [1, 2, 5, 12, 35, 80])
@pytest.mark.parametrize("alphabet", [2, 3, 10, 10_000])
def test_identical_windows_get_same_symbol_regardless_of_context(window, alphabet):
    rng = np.random.default_rng(window)
    source = np.repeat(
        rng.integers(0, alphabet, 600), rng.choice([1, 1, 1, 1, 2, 9], 600)
    )
    source[200:400] = np.resize(source[:3], 200)
    words = np.concatenate(
        [
            source[i : i + rng.integers(1, 3 * window + 2)]
            for i in rng.integers(0, 1_000, 600)
        ]
    )
    seen = {}
    for i, (symbol, start) in enumerate(zip(*window_symbols(mix64(words), window))):
        assert seen.setdefault(
            words[i : i + window].tobytes(), (symbol, start - i)
        ) == (symbol, start - i)
    for ngram, expected in list(seen.items())[:100]:
        assert (
            tuple(
                field[0]
                for field in window_symbols(
                    mix64(np.frombuffer(ngram, np.int64)), window
                )
            )
            == expected
        )


def test_adjacent_windows_share_symbols_with_few_collisions():
    words = mix64(np.random.default_rng(0).zipf(1.2, 200_000) % 20_000)
    symbols, starts = window_symbols(words, 35)
    selected = symbols[change_mask(starts)]
    assert len(selected) < len(words) / 8
    assert len(np.unique(selected)) > 0.99 * len(selected)


@pytest.mark.parametrize("window", [4, 35])
def test_matches_brute_force(fragmented, window):
    rng = random.Random(window)
    source = random_text(rng, 900).split()
    original = random_text(rng, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, original, rng.randrange(8)) for _ in range(10)),
        "y " * window,
    ]
    texts += [random_text(rng, 300, vocab_size) for vocab_size in (2, 3, 9)]
    for _ in range(80):
        start = rng.randrange(800)
        passage = " ".join(source[start : start + window + rng.randrange(-2, 9)])
        texts.append(
            f"{random_text(rng, rng.randrange(50))}\n{passage}\t{random_text(rng, rng.randrange(50))}"
        )
    rows = [
        *enumerate(texts),
        *[(900, random_text(rng, 50))] * 2,
        (900, random_text(rng, 50)),
        (None, original),
    ]
    documents = make_documents_df(fragmented, rows)
    result_rows = remove_spans(
        documents, find_repeated_spans(documents, window)
    ).collect()
    assert {row.spans for row in result_rows} == {"extra"}
    actual = Counter(
        (row.doc_id, tuple(split_words(row.text)), row.n_words, row.n_removed)
        for row in result_rows
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    documents = make_documents_df(
        spark,
        [(1, " é\n\na b c  d\tz\n"), (2, "q a b c d "), (3, None), (4, " A b c ")],
    )
    spans = find_repeated_spans(documents, window=3)
    assert {row.doc_id: [*map(tuple, row.spans)] for row in spans.collect()} == {
        1: [(1, 5)],
        2: [(1, 5)],
    }
    texts = dict(remove_spans(documents, spans).select("doc_id", "text").collect())
    assert texts == {1: " é\n\nz\n", 2: "q ", 3: None, 4: " A b c "}


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert remove_spans(empty_df, find_repeated_spans(empty_df)).collect() == []
