import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from deedmark.llm.fingerprints import (
    CJK_CHAR_PATTERN,
    Winnowing,
    format_fingerprint,
    matching_positions,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    uses_python,
    split_words,
)

SPARK_HASH_SEED = 42


def brute_force_fingerprints(text, gram_words, window):
    def rotate_left(value, bits):
        return (value << bits | value >> (64 - bits)) % 2**64

    normalized = re.sub(CJK_CHAR_PATTERN, r" \g<0> ", (text or "").lower())
    word_hashes = [
        xxh64_intdigest(word.encode(), SPARK_HASH_SEED)
        for word in split_words(normalized)
    ]
    if not word_hashes:
        return []
    word_hashes += [0] * (gram_words - len(word_hashes))
    hashes, rolling_hash = [], 0
    for pos, word_hash in enumerate(word_hashes):
        outgoing_hash = (
            rotate_left(word_hashes[pos - gram_words], gram_words)
            if pos >= gram_words
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ word_hash ^ outgoing_hash
        hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    ngrams = list(enumerate(hashes[gram_words - 1 :]))
    windows = (
        ngrams[max(pos, 0) : pos + window] for pos in range(1 - window, len(ngrams))
    )
    return sorted(
        {
            min(reversed(window_ngrams), key=lambda ngram: ngram[1])
            for window_ngrams in windows
        }
    )


@pytest.mark.parametrize(("gram_words", "window"), [(4, 8), (1, 1), (7, 5)])
def test_matches_rolling_hash_reference(spark, gram_words, window):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 40_000),
        *(random_text(rng, n, 2) for n in range(40)),
    ]
    result = with_fingerprints(
        make_documents_df(spark, [(None, text) for text in texts]),
        Winnowing(gram_words, window),
    )
    assert [[*map(tuple, row.marks)] for row in result.collect()] == [
        brute_force_fingerprints(t, gram_words, window) for t in texts
    ]
    assert not uses_python(result)


def test_locates_every_shared_passage_of_guaranteed_length(spark):
    rng = random.Random(10)
    winnowing = Winnowing()
    rows = []
    for _ in range(200):
        passage, starts = random_text(rng, winnowing.guaranteed_words), [
            rng.randrange(30),
            rng.randrange(30),
        ]
        rows.append(
            (
                *starts,
                *(
                    f"{random_text(rng, start)} {passage}\n{random_text(rng, 20)}"
                    for start in starts
                ),
            )
        )
    pairs = spark.createDataFrame(
        rows, "start int, other_start int, text string, other string"
    )
    for row in pairs.withColumn(
        "found", matching_positions(winnowing.marks("text"), winnowing.marks("other"))
    ).collect():
        assert row.found and all(
            pos - row.start == other_pos - row.other_start
            for pos, other_pos in row.found
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = random.Random(11)
    a, b, c = (random_text(rng, 2_000) for _ in range(3))
    pairs = spark.createDataFrame(
        [(a, a.upper()), (None, ""), (a, b), (a, None), (f"{a} {b}", f"{a} {c}")]
    )
    fingerprints = [Winnowing().marks(name) for name in pairs.columns]
    scores, is_equal = zip(
        *pairs.select(
            jaccard_similarity(*fingerprints),
            format_fingerprint(fingerprints[0]) == format_fingerprint(fingerprints[1]),
        ).collect()
    )
    assert scores == (1, 1, 0, 0, pytest.approx(1 / 3, abs=0.03))
    assert is_equal == (True, True, False, False, False)


def test_half_overlapping_short_and_cjk_texts_are_partially_similar(spark):
    rng = random.Random(12)
    triples = [
        [random_text(rng, n_words) for _ in range(3)]
        for n_words in range(4, 12)
        for _ in range(10)
    ]
    triples.append(
        [
            "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(2_000))
            for _ in range(3)
        ]
    )
    pairs = spark.createDataFrame([(f"{a}漢{b}", f"{a}字{c}") for a, b, c in triples])
    *short_scores, cjk_score = (
        row[0]
        for row in pairs.select(
            jaccard_similarity(*map(Winnowing().marks, pairs.columns))
        ).collect()
    )
    assert all(0 < score < 1 for score in short_scores)
    assert cjk_score == pytest.approx(1 / 3, abs=0.03)


def test_empty_table(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
