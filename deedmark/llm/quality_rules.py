"""Heuristic quality filters with cutoffs calibrated to bound the false rejection rate.

All rules share a grid of strictness levels that is fixed before any label is seen, so all labelled
documents serve as a holdout set. A level is certified for a stratum if an exact binomial test
rejects the hypothesis that its false rejection rate is too high. Levels are tested from lenient to
strict up to the first failure (fixed-sequence testing, which needs no correction), and the error
budget is split evenly across strata (Bonferroni). The guarantee holds for any certified level
(Angelopoulos, Bates, Candès, Jordan and Lei, 2021). Uses only built-in Spark SQL functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.llm.columns import (
    WORD,
    indices,
    let,
    null_to_empty,
    temp_column_name,
    with_struct_fields,
    split_words,
)
from deedmark.operators.lookup import LookupTable

SYMBOLS = "[#*$%&|<>]+"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
LEVELS = 40
BINOMIAL_TERMS_PER_ARRAY = 4_096


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose `count / unit` ratio exceeds a cutoff that decreases geometrically with the level."""

    name: str
    count: str
    unit: str
    lenient: float
    strict: float

    def value(self) -> Column:
        return F.col(self.count) / F.greatest(F.col(self.unit), F.lit(1))

    def cutoffs(self) -> Column:
        """Return an array of cutoffs indexed by level. Level 0 rejects nothing."""
        grid = [
            self.lenient * (self.strict / self.lenient) ** (step / (LEVELS - 1))
            for step in range(LEVELS)
        ]
        return F.lit([math.inf, *grid])


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", lenient=0.5, strict=0.01),
    QualityRule("capitals", "n_capitals", "word_chars", lenient=0.9, strict=0.2),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.95, strict=0.3),
    QualityRule("long_words", "word_chars", "n_words", lenient=50, strict=10),
    QualityRule("short_words", "n_words", "word_chars", lenient=0.9, strict=1 / 3),
)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""
    starts = indices(F.size(tokens) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        counts = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)

    # Fast path: distinct hashes imply distinct n-grams, so most texts skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        ),
    )
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def with_text_stats(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add full-text statistics and a `base_failed` flag. All counts are 0 for null or empty text.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_lines` (lines containing a word), `n_dup_lines` (those that duplicate an earlier line) and
    `n_repeat_words` (words in repeated 5-grams). `base_failed` is true if the text has fewer than
    10 words or more than 20% of its words are in repeated 5-grams.
    """
    text = null_to_empty(text_col)

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def build_stats(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matching_chars(SYMBOLS),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    stats = let(
        split_words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_stats(tokens, lines)),
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_struct_fields(documents, stats).withColumn(
        "base_failed", (n_words < MIN_WORDS) | too_repetitive
    )


def max_allowed_errors(trials: Column, rate: float, significance: float) -> Column:
    """Return the critical value of an exact binomial test of H0: error rate >= `rate`, or -1 if there is none.

    This is the largest `k` with `P(Binomial(trials, rate) <= k) <= significance`. The lower tail is
    summed term by term in log space, stopping at the median.
    """
    n_terms = F.ceil(trials * rate)

    def make_state(log_term: Column, log_tail: Column, errors: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            log_tail.alias("log_tail"),
            errors.cast("bigint").alias("errors"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["log_term"]
            + F.log((trials - k) / (k + 1))
            + math.log(rate / (1 - rate))
        )
        log_tail = acc["log_tail"] + F.log1p(F.exp(log_term - acc["log_tail"]))
        is_significant = acc["log_tail"] <= math.log(significance)
        return make_state(
            log_term, log_tail, F.when(is_significant, k).otherwise(acc["errors"])
        )

    def add_chunk(acc: Column, chunk_index: Column) -> Column:
        start = chunk_index * BINOMIAL_TERMS_PER_ARRAY
        return F.aggregate(
            F.sequence(start, F.least(start + BINOMIAL_TERMS_PER_ARRAY, n_terms) - 1),
            acc,
            add_term,
        )

    log_p_zero = trials * math.log1p(-rate)
    chunk_indices = indices(F.ceil(n_terms / BINOMIAL_TERMS_PER_ARRAY))
    return F.aggregate(
        chunk_indices, make_state(log_p_zero, log_p_zero, F.lit(-1)), add_chunk
    )["errors"]


def _first_failed_level(rules: Sequence[QualityRule]) -> Column:
    def count_passed_levels(rule: QualityRule) -> Column:
        return F.size(F.filter(rule.cutoffs(), lambda cutoff: rule.value() <= cutoff))

    return F.array_min(F.array(*map(count_passed_levels, rules)))


def calibrate_cutoffs(
    text_stats: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.1,
    error_budget: float = 0.1,
    rules: Sequence[QualityRule] = RULES,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """Return the chosen `level`, per-rule `cutoffs` and label counts for each `stratum` with a certified level.

    With probability `1 - error_budget`, simultaneously across strata, the false rejection rate is
    below `max_false_rejection` among good (label 1) documents that pass the base rules. This assumes
    that the labelled documents are an independent random sample. The level with the fewest
    misclassifications is chosen (the median level on ties), so the actual rate is usually far lower.

    All labelled rows are used, and null is treated as a separate stratum. Null ids and labels other
    than 0 and 1 are ignored. Ids are deduplicated per stratum, using the highest label and the text
    that fails at the lowest level.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_budget < 0.5):
        raise ConfigurationError(
            "The false rejection rate must lie in (0, 1), and the error budget in (0, 0.5)."
        )
    label = F.col("label")
    level = F.col("level")
    fails_at = F.col("fails_at")
    valid_labels = labels.select(
        F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")
    ).filter(label.isin(0, 1))
    histogram = LookupTable.of(
        text_stats.filter(~F.col("base_failed"))
        .groupBy(F.col(id_col).alias("doc_id"), F.col(stratum_col).alias("stratum"))
        .agg(F.min(_first_failed_level(rules)).alias("fails_at"))
        .join(valid_labels.groupBy("doc_id").agg(F.max(label).alias("label")), "doc_id")
        .groupBy("stratum", "fails_at")
        .agg(F.count_if(label == 1).alias("good"), F.count_if(label == 0).alias("bad")),
        n_strata=F.count_distinct(F.struct("stratum")),
    )
    significance = error_budget / max(histogram.figures["n_strata"], 1)
    n_misclassified = F.col("good_rejected") + F.col("bad_kept")
    return (
        histogram.table.withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS)))
        )
        .groupBy("stratum", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.when(fails_at <= level, F.col("good")).otherwise(0)).alias(
                "good_rejected"
            ),
            F.sum(F.when(fails_at > level, F.col("bad")).otherwise(0)).alias(
                "bad_kept"
            ),
        )
        # Rejections are monotonic in the level, so this keeps exactly the levels before the first failure.
        .filter(
            F.col("good_rejected")
            <= max_allowed_errors(F.col("n_good"), max_false_rejection, significance)
        )
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy("stratum").orderBy(n_misclassified)),
        )
        .filter(F.col("place") == 1)
        .groupBy("stratum")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("level", "n_good", "good_rejected", "bad_kept"))
            ).alias("tied")
        )
        .select(
            "stratum",
            F.get("tied", F.shiftright(F.size("tied") - 1, 1)).alias("chosen"),
        )
        .select("stratum", "chosen.*")
        .withColumn(
            "cutoffs",
            F.struct(*(rule.cutoffs()[level].alias(rule.name) for rule in rules)),
        )
    )


def apply_cutoffs(
    text_stats: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stratum_col: str = "lang",
) -> DataFrame:
    """Add `broken_rules` and `kept` to the output of `with_text_stats`. A value equal to its cutoff passes.

    Only the base rules apply to strata with too few labels to certify any level.
    """
    key_col = temp_column_name()
    cutoffs_col = temp_column_name()
    lookup = LookupTable.of(
        cutoffs.select("stratum", "cutoffs").toDF(key_col, cutoffs_col)
    )
    joined = lookup.join_to(
        text_stats.withColumn(key_col, F.col(stratum_col)), [key_col], "left"
    )
    violations = F.array_compact(
        F.array(
            *(
                F.when(rule.value() > F.col(cutoffs_col)[rule.name], rule.name)
                for rule in rules
            )
        )
    )
    passes_rules = ~F.col("base_failed") & (F.size(violations) == 0)
    return joined.withColumns({"broken_rules": violations, "kept": passes_rules}).drop(
        key_col, cutoffs_col
    )
