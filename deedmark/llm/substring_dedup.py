"""Substring deduplication: remove long passages that occur more than once in the corpus.

Recompression assigns a representative symbol to each window of words, and identical windows get the
same symbol. Consecutive windows sharing a symbol form a passage, giving one row per passage:

1. If a symbol occurs once, all its windows are unique. This covers most text.
2. If a whole passage occurs more than once, all its windows are duplicates. This covers the interior
   of long repeats, regardless of the number of copies.
3. A symbol shared by different passages indicates a repeat boundary or a chance match. Only these
   passages are compared window by window, once per distinct passage.

All counts use partial aggregation and are materialized so that skewed join partitions can be split.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deedmark.errors import ConfigurationError
from deedmark.llm.arrays import (
    RaggedArray,
    change_mask,
    sizes_to_offsets,
    concat_ranges,
    unpack_strings,
    word_hashes,
)
from deedmark.llm.columns import apply_edits, versioned_texts
from deedmark.llm.recompression import MAX_WINDOW, window_symbols
from deedmark.llm.workers import make_arrow_udf, map_text_batches
from deedmark.sources.storage import working_folder
from deedmark.sources.tables import materialize_table

TEXT_KEY_COLUMNS = ["doc_id", "version"]
LOCATION_COLUMNS = [*TEXT_KEY_COLUMNS, "start", "stop"]
CONTENT_KEY_COLUMNS = ["symbol", "digest"]
PASSAGE_SCHEMA = (
    "doc_id bigint, version bigint, start int, stop int, symbol bigint, digest bigint"
)


def _passage_rows(
    rows: pa.RecordBatch,
    words: RaggedArray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    symbols: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build the `PASSAGE_SCHEMA` columns for the word ranges `[start, stop)` of the rows at `row_indices`."""
    buffer = memoryview(words.values)
    row_offsets = words.offsets[row_indices]
    bounds = zip((row_offsets + starts).tolist(), (row_offsets + stops).tolist())
    digests = np.fromiter(
        (xxh3_64_intdigest(buffer[start:stop]) for start, stop in bounds),
        np.uint64,
        len(row_indices),
    )
    return {
        **{name: rows[name].to_numpy()[row_indices] for name in TEXT_KEY_COLUMNS},
        "start": starts,
        "stop": stops,
        "symbol": symbols.view(np.int64),
        "digest": digests.view(np.int64),
    }


def _extract_passages(rows: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    words = word_hashes(rows["text"])
    n_windows = np.maximum(words.sizes - window + 1, 0)
    windows = RaggedArray(concat_ranges(0, n_windows), sizes_to_offsets(n_windows))
    row_indices = windows.owners
    valid_starts = concat_ranges(words.offsets[:-1], n_windows)
    symbols, positions = (
        field[valid_starts] for field in window_symbols(words.values, window)
    )
    first = np.flatnonzero(change_mask(symbols) | change_mask(positions))
    starts = windows.values[first]
    stops = starts + np.diff(first, append=len(symbols)) - 1 + window
    return _passage_rows(rows, words, row_indices[first], starts, stops, symbols[first])


def _expand_windows(rows: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Explode each text's `passages` into one row per window."""
    starts, stops, symbols, copies = (
        field.to_numpy() for field in rows["passages"].flatten().flatten()
    )
    n_windows = stops - starts - window + 1
    row_indices = np.repeat(
        np.repeat(np.arange(len(rows)), rows["passages"].value_lengths()), n_windows
    )
    starts = concat_ranges(starts, n_windows)
    symbols = np.repeat(symbols, n_windows)
    windows = _passage_rows(
        rows, word_hashes(rows["text"]), row_indices, starts, starts + window, symbols
    )
    return {**windows, "copies": np.repeat(copies, n_windows)}


def _merged(spans: pa.Array) -> pa.Array:
    """Merge overlapping and adjacent spans in each list. The lists must be sorted by start."""
    row_indices = np.repeat(np.arange(len(spans)), spans.value_lengths())
    starts, stops = (
        (row_indices << 32) + field.to_numpy() for field in spans.flatten().flatten()
    )
    max_stops = np.maximum.accumulate(stops)
    first = np.flatnonzero(starts > np.concatenate([[-1], max_stops[:-1]]))
    bounds = (starts[first], max_stops[np.append(first[1:], len(starts)) - 1])
    merged = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[first], np.arange(len(spans) + 1)).astype(np.int32),
        merged,
    )


def find_repeated_spans(
    documents: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `version` and `spans` for each text that contains repeated spans.

    A word is repeated if it is covered by `window` consecutive words that also occur elsewhere, in
    the same text or another. All occurrences are reported, including the first. Spans are sorted,
    disjoint `[start, stop)` ranges of word indices. Words are not normalized, and word sequences are
    compared by a 64-bit symbol and a 64-bit digest.

    Duplicate rows count as repeated text. Rows with a null id are ignored.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ConfigurationError(
            f"The window must hold between 1 and {MAX_WINDOW} words."
        )
    spark = documents.sparkSession
    texts = versioned_texts(documents, id_col, text_col)
    with working_folder(spark) as work_dir:
        passages = materialize_table(
            map_text_batches(
                texts, partial(_extract_passages, window=window), PASSAGE_SCHEMA
            ),
            work_dir,
        )
        symbol_stats = passages.groupBy("symbol").agg(
            F.count("*").alias("uses"),
            (F.min("digest") != F.max("digest")).alias("varies"),
        )
        repeated_symbols = materialize_table(
            symbol_stats.filter(F.col("uses") > 1).drop("uses"), work_dir
        )
        candidates = materialize_table(
            passages.join(repeated_symbols, "symbol"), work_dir
        )
        variants = candidates.groupBy(*CONTENT_KEY_COLUMNS, "varies").agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*LOCATION_COLUMNS)).alias("sample"),
        )
        variants = materialize_table(
            variants.select(*CONTENT_KEY_COLUMNS, "varies", "copies", "sample.*"),
            work_dir,
        )
        dup_passages = candidates.join(
            variants.filter(F.col("copies") > 1), CONTENT_KEY_COLUMNS, "left_semi"
        )

        passage_list = F.collect_list(
            F.struct("start", "stop", "symbol", "copies")
        ).alias("passages")
        texts_to_check = texts.join(
            variants.filter("varies").groupBy(*TEXT_KEY_COLUMNS).agg(passage_list),
            TEXT_KEY_COLUMNS,
        )
        schema = f"{PASSAGE_SCHEMA}, copies bigint"
        windows = materialize_table(
            map_text_batches(
                texts_to_check, partial(_expand_windows, window=window), schema
            ),
            work_dir,
        )
        dup_keys = (
            windows.groupBy(*CONTENT_KEY_COLUMNS)
            .agg(F.sum("copies").alias("uses"))
            .filter(F.col("uses") > 1)
        )
        dup_windows = windows.filter(F.col("copies") == 1).join(
            materialize_table(dup_keys, work_dir), CONTENT_KEY_COLUMNS, "left_semi"
        )

        dup_spans = dup_passages.select(*LOCATION_COLUMNS).union(
            dup_windows.select(*LOCATION_COLUMNS)
        )
        spans_by_text = dup_spans.groupBy(*TEXT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
        )
        merge_spans_udf = make_arrow_udf(
            spark, _merged, "array<struct<start: int, stop: int>>"
        )
        return materialize_table(
            spans_by_text.withColumn("spans", merge_spans_udf("spans"))
        )


def _strip_spans(texts: pa.Array, spans: pa.Array, text_col: str) -> pa.Array:
    content = unpack_strings(texts)
    in_word = (content.values != ord(" ")) & (
        (content.values < 9) | (content.values > 13)
    )
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[content.offsets] = True
    word_starts = np.flatnonzero(in_word & after_boundary[:-1])
    first_words = np.searchsorted(word_starts, content.offsets)

    row_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    byte_starts = word_starts[first_words[row_indices] + starts]
    next_word_starts = np.append(word_starts, len(in_word))[
        first_words[row_indices] + stops
    ]
    byte_sizes = (
        np.minimum(next_word_starts, content.offsets[row_indices + 1]) - byte_starts
    )
    n_bytes, n_removed = (
        np.bincount(row_indices, sizes, len(texts)).astype(np.int64)
        for sizes in (byte_sizes, stops - starts)
    )
    stripped = RaggedArray(
        np.delete(content.values, concat_ranges(byte_starts, byte_sizes)),
        sizes_to_offsets(content.sizes - n_bytes),
    )
    stripped_texts = pc.if_else(
        texts.is_valid(), stripped.as_binary().view(pa.string()), None
    )
    fields = [stripped_texts, pa.array(np.diff(first_words)), pa.array(n_removed)]
    return pa.StructArray.from_arrays(fields, [text_col, "n_words", "n_removed"])


def remove_spans(
    documents: DataFrame,
    spans: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the words in `spans` from each row, adding `n_words` (the original count) and `n_removed`.

    Each word is removed along with its trailing whitespace; all other text is preserved. Null or
    empty text has zero words and is returned unchanged.
    """
    result_type = f"struct<`{text_col}`: string, n_words: bigint, n_removed: bigint>"
    strip_spans_udf = make_arrow_udf(
        documents.sparkSession, partial(_strip_spans, text_col=text_col), result_type
    )
    return apply_edits(
        documents,
        spans.select(*TEXT_KEY_COLUMNS, "spans"),
        strip_spans_udf,
        id_col,
        text_col,
    )
