import random
from collections import Counter
from itertools import accumulate
from math import exp, lgamma, log

from pyspark.sql import functions as F

from deedmark.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_text_stats,
    max_allowed_errors,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    uses_python,
    split_words,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_text_stats_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \n#<b>&",
        random_text(rng, 60_000, 12),
        f"a b c d e {random_text(rng, 40)} a b c d e",
    ]
    texts += [
        random_text(rng, rng.randrange(90), rng.choice([2, 3, 5])).replace("w1 ", "*\n")
        for _ in range(80)
    ]
    stats_df = with_text_stats(make_documents_df(spark, list(enumerate(texts))))
    counts_df = stats_df.select(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [*map(tuple, counts_df.collect())] == [*map(brute_force, texts)]


def test_max_allowed_errors_matches_exact_binomial_tail(spark):
    def expected(n):
        log_coeffs = (
            lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) for k in range(n)
        )
        log_probs = (
            log_coeff + k * log(0.05) + (n - k) * log(0.95)
            for k, log_coeff in enumerate(log_coeffs)
        )
        return sum(tail <= 0.01 for tail in accumulate(map(exp, log_probs))) - 1

    trials = [0, 1, 89, 90, 500, 81_920, 300_000]
    trials_df = spark.createDataFrame([(n,) for n in trials], "n bigint")
    actual = [
        row[0]
        for row in trials_df.select(
            max_allowed_errors(F.col("n"), 0.05, 0.01)
        ).collect()
    ]
    assert actual == [*map(expected, trials)] and actual[2:4] == [-1, 0]


def test_calibrates_cutoffs_per_stratum_and_skips_small_strata(spark):
    rng = random.Random(8)
    # Symbols indicate low quality in prose and in the null stratum, but are normal in code.
    groups = [
        ("prose", " ", 1, 60),
        ("prose", " | ", 0, 15),
        ("code", " | ", 1, 60),
        ("code", "#$%&*<> ", 0, 15),
    ]
    groups += [
        (None, " ", 1, 60),
        (None, " | ", 0, 15),
        ("rare", " ", 1, 5),
        ("rare", " | ", 0, 5),
    ]
    rows = [
        (lang, random_text(rng, 40).replace(" ", sep), label)
        for lang, sep, label, n in groups
        for _ in range(n)
    ]
    doc_rows = [(n, text, lang, "extra") for n, (lang, text, _) in enumerate(rows)]
    doc_rows += [*[doc_rows[-6]] * 100, (None, None, None, None)]
    stats_df = with_text_stats(
        spark.createDataFrame(
            doc_rows, "doc_id bigint, text string, lang string, level string"
        )
    )
    labels = make_labels_df(
        spark,
        [*((n, row[2]) for n, row in enumerate(rows)), (0, None), (None, 1), (1, 1)],
    )
    cutoffs = calibrate_cutoffs(stats_df, labels)
    result_df = apply_cutoffs(stats_df, cutoffs)
    assert {row.stratum for row in cutoffs.collect()} == {"prose", "code", None}
    expected = {
        n: bool(label) or lang == "rare" for n, (lang, _, label) in enumerate(rows)
    } | {None: False}
    assert dict(result_df.select("doc_id", "kept").collect()) == expected
    assert result_df.count() == len(doc_rows) and not uses_python(result_df)


def test_false_rejection_bound_takes_priority_over_accuracy(spark):
    is_good = F.col("id") % 4 == 0
    n_symbols = F.pmod(F.xxhash64("id"), F.lit(200)) + F.when(is_good, 0).otherwise(40)
    counts = {
        "n_words": 200,
        "word_chars": 1_000,
        "n_capitals": 0,
        "n_lines": 1,
        "n_dup_lines": 0,
    }
    stats_df = spark.range(40_000).withColumns(
        {
            name: F.lit(value)
            for name, value in {**counts, "base_failed": False, "lang": "en"}.items()
        }
        | {
            "doc_id": F.col("id"),
            "n_symbols": n_symbols,
            "quality": is_good.cast("int"),
        }
    )
    result_df = apply_cutoffs(
        stats_df,
        calibrate_cutoffs(
            stats_df, stats_df.filter("id < 8000"), max_false_rejection=0.2
        ),
    )
    holdout_df = result_df.filter(is_good & (F.col("id") >= 8_000))
    assert 0.05 < holdout_df.agg(F.avg(1 - F.col("kept").cast("int"))).first()[0] < 0.2


def test_empty_tables(spark):
    stats_df = with_text_stats(
        make_documents_df(spark, []).withColumn("lang", F.lit("en"))
    )
    assert (
        apply_cutoffs(
            stats_df, calibrate_cutoffs(stats_df, make_labels_df(spark, []))
        ).collect()
        == []
    )
