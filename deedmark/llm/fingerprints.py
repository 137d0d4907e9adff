"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of `gram_words` words is hashed, and the minimum of every `window` consecutive hashes is
kept with its position as a mark, taking the rightmost on ties. Two texts that share
`gram_words + window - 1` consecutive words therefore share a mark, whose positions locate the match.
Partial windows at both ends of a text are included (Roberts, Hayes, Hunt, Mount and Yorke, 2004).
Otherwise a short text would have a single mark, making its similarity to other texts all or nothing.

Everything is implemented with row-level Spark SQL array expressions, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.llm.columns import indices, let, split_words

# Kana through Han. These scripts are written without spaces, so each character counts as a word.
CJK_CHAR_PATTERN = f"[{chr(0x3040)}-{chr(0x9FFF)}]"


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _zip_shifted(
    left: Column, right: Column, shift: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return `combine(left[i], right[i + shift])` for each `i` until `right` is exhausted."""
    count = F.size(right) - shift
    return F.zip_with(
        F.slice(left, 1, count), F.slice(right, shift + 1, count), combine
    )


def _pad_array(values: Column, size: int, fill_value: Column) -> Column:
    return F.concat(values, F.array_repeat(fill_value, size - F.size(values)))


def _rolling_hashes(word_hashes: Column, length: int) -> Column:
    """Compute the cyclic polynomial rolling hash of every `length` consecutive words.

    Appending a word rotates the hash by one bit and XORs in the word's hash. Spark has no array
    scan, so all positions are computed at once, doubling the length on each pass.
    """
    if length == 1:
        return word_hashes
    suffix_len = 1 if length % 2 else length // 2

    def extend_hashes(prefixes: Column) -> Column:
        suffixes = word_hashes if length % 2 else prefixes
        return _zip_shifted(
            prefixes,
            suffixes,
            length - suffix_len,
            lambda prefix, suffix: _rotate_left(prefix, suffix_len).bitwiseXOR(suffix),
        )

    return let(_rolling_hashes(word_hashes, length - suffix_len), extend_hashes)


def _window_minima(hashes: Column, positions: Column, window: int) -> Column:
    """Return the rightmost position of the minimum hash in each sliding window, by merging two half windows."""
    if window == 1:
        return positions

    def argmin(left: Column, right: Column) -> Column:
        return F.when(hashes[right] <= hashes[left], right).otherwise(left)

    half_window_minima = _window_minima(hashes, positions, window - window // 2)
    return let(
        half_window_minima,
        lambda minima: _zip_shifted(minima, minima, window // 2, argmin),
    )


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters. Matches under `gram_words` words are ignored; mark density is about `2 / (window + 1)`."""

    gram_words: int = 4
    window: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words < 64 or self.window < 1:
            raise ConfigurationError(
                "Winnowing needs grams of 1 to 63 words and a window of at least one gram."
            )

    @property
    def guaranteed_words(self) -> int:
        """The minimum length, in words, at which a shared passage is guaranteed to be detected."""
        return self.gram_words + self.window - 1

    def marks(self, text: Column | str) -> Column:
        """Return the full text's marks in order, each with an n-gram's zero-based word `position` and `hash`.

        Case and whitespace differences are ignored. The first and last n-grams are always selected. A
        text shorter than one n-gram gets one mark, and a text that is null or has no words gets none.
        """

        def select_marks(hashes: Column) -> Column:
            left_pad, right_pad = (
                F.array_repeat(end, self.window - 1)
                for end in (F.lit(0), F.size(hashes) - 1)
            )
            positions = F.concat(left_pad, indices(F.size(hashes)), right_pad)
            selected = F.array_distinct(_window_minima(hashes, positions, self.window))
            return F.transform(
                selected,
                lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("hash")),
            )

        def winnow(word_hashes: Column) -> Column:
            padded = _pad_array(word_hashes, self.gram_words, F.lit(0).cast("bigint"))
            ngram_hashes = let(
                padded, lambda hashes: _rolling_hashes(hashes, self.gram_words)
            )
            return F.when(
                F.size(word_hashes) > 0, let(ngram_hashes, select_marks)
            ).otherwise(F.array())

        normalized = F.regexp_replace(F.lower(text), CJK_CHAR_PATTERN, " $0 ")
        return let(
            F.transform(split_words(normalized), lambda word: F.xxhash64(word)), winnow
        )


def with_fingerprints(
    documents: DataFrame,
    winnowing: Winnowing = Winnowing(),
    text_col: str = "text",
    marks_col: str = "marks",
) -> DataFrame:
    """Add a fingerprint column computed by `Winnowing.marks`. Identical texts get identical fingerprints."""
    return documents.withColumn(marks_col, winnowing.marks(text_col))


def jaccard_similarity(marks: Column, other_marks: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    n_shared, n_union = (
        F.size(op(marks["hash"], other_marks["hash"]))
        for op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(n_shared, n_union), F.lit(1.0))


def matching_positions(marks: Column, other_marks: Column) -> Column:
    """Return each shared hash's first `position` in `marks` and first `other_position` in `other_marks`."""

    def encode_positions(fingerprint: Column, sign: int) -> Column:
        # The sign makes a hash's first position on one side sort directly before its first on the other.
        return F.transform(
            fingerprint,
            lambda mark: F.struct(
                mark["hash"].alias("hash"),
                (sign * (mark["position"] + 1)).alias("signed"),
            ),
        )

    def find_matches(entries: Column) -> Column:
        def match_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(entries, index + 1)
            is_match = (
                (entry["hash"] == next_entry["hash"])
                & (entry["signed"] < 0)
                & (next_entry["signed"] > 0)
            )
            positions = (-entry["signed"] - 1).alias("position"), (
                next_entry["signed"] - 1
            ).alias("other_position")
            return F.when(is_match, F.struct(*positions))

        return F.sort_array(F.array_compact(F.transform(entries, match_next)))

    return let(
        F.sort_array(
            F.concat(encode_positions(marks, -1), encode_positions(other_marks, 1))
        ),
        find_matches,
    )


def format_fingerprint(marks: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` entries, with hashes in hexadecimal."""
    return F.array_join(
        F.transform(
            marks, lambda mark: F.concat_ws(":", mark["position"], F.hex(mark["hash"]))
        ),
        ",",
    )
