"""Pack tokenised documents into training sequences with little padding and few splits.

Each document is chunked into full windows and a remainder. A packing plan is built from the histogram
of chunk lengths, a range-partitioned sort indexes the chunks by length, and each index maps to a slot
in the plan. No step collects all chunks of one length in one place, and texts are tokenised only once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmark.errors import ConfigurationError
from deedmark.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    unpack_strings,
)
from deedmark.llm.bpe import BytePairCodec
from deedmark.llm.packing_plan import Slot, plan_slots
from deedmark.llm.workers import make_arrow_udf, map_text_batches
from deedmark.operators.ranking import with_row_index
from deedmark.sources.tables import materialize_table

CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _chunk_documents(
    texts: DataFrame, codec: BytePairCodec, window: int, end_id: int, id_dtype: type
) -> DataFrame:
    """Tokenise each document and split it into full windows and a remainder, with token ids packed as bytes."""
    broadcast_codec = texts.sparkSession.sparkContext.broadcast(codec)

    def chunk_batch(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        encoded = broadcast_codec.value.encode(batch["text"])
        ids = np.insert(encoded.values.astype(id_dtype), encoded.offsets[1:], end_id)
        sizes = encoded.sizes + 1
        n_chunks = -(-sizes // window)
        row_indices = np.repeat(np.arange(len(sizes)), n_chunks)
        starts = concat_ranges(0, n_chunks) * window
        lengths = np.minimum(sizes[row_indices] - starts, window)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": sizes[row_indices],
            "ids": RaggedArray(ids, sizes_to_offsets(lengths)).as_binary(),
        }

    return map_text_batches(texts, chunk_batch, CHUNK_SCHEMA)


def _assign_addresses(chunks: DataFrame, window: int, max_padding: int) -> DataFrame:
    """Map each `piece_id` to its `address`, the global token offset across all concatenated windows."""
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    plan = np.array(plan_slots(histogram, max_padding), np.int64).reshape(
        -1, len(Slot._fields)
    )
    slots = chunks.sparkSession.createDataFrame(pa.table(list(plan.T), Slot._fields))
    sort_keys = ["length", "doc_id", "start", "piece_id"]
    index = F.col("number") - F.col("first")
    per_window = F.col("per_window")
    address = (
        F.col("address")
        + _integer_divide(index, per_window) * window
        + index % per_window * F.col("length")
    )
    return (
        with_row_index(chunks.select(*sort_keys), sort_keys, "number")
        .join(F.broadcast(slots), "length")
        .filter((index >= 0) & (index < F.col("count")))
        .select("piece_id", address.alias("address"))
    )


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    window: int = 2048,
    end_id: int = 1,
    max_padding: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and chunk documents, and assign each chunk to a training sequence.

    Returns one row per chunk: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    Each text is tokenised in full and followed by `end_id`, so a null or empty text yields one token.
    Every token belongs to exactly one chunk. Sequences are numbered from 0 and filled contiguously from
    offset 0; chunks of equal length are placed in document id order. A leftover chunk that would leave
    more than `max_padding` tokens of its window unused may be split in two instead. All rows are packed,
    including those with null or duplicate ids. Other input columns are dropped.
    """
    if window < 1 or end_id < 0:
        raise ConfigurationError(
            "Packing needs a window of one token or more, and an end id that is not negative."
        )
    id_dtype = np.uint16 if max(codec.n_ids - 1, end_id) < 2**16 else np.int32
    bytes_per_id = np.dtype(id_dtype).itemsize
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.make_valid_utf8(text_col).alias("text"),
    )
    raw_chunks = _chunk_documents(texts, codec, window, end_id, id_dtype)
    chunks = materialize_table(
        raw_chunks.withColumn("piece_id", F.monotonically_increasing_id())
    )

    head_length = F.least("length", window - F.col("address") % window)
    splits = F.array(
        F.struct(F.lit(0).cast("bigint").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    split_offset = F.col("skipped")
    split_length = F.col("taken")
    unpack_udf = make_arrow_udf(
        documents.sparkSession,
        lambda ids: unpack_strings(ids, id_dtype).as_lists(),
        "array<int>",
    )
    return (
        chunks.join(_assign_addresses(chunks, window, max_padding), "piece_id")
        .select("*", F.inline(splits))
        .filter(split_length > 0)
        .select(
            "doc_id",
            (F.col("start") + split_offset).alias("start"),
            split_length.alias("length"),
            "doc_tokens",
            _integer_divide(F.col("address") + split_offset, window).alias(
                "sequence_id"
            ),
            ((F.col("address") + split_offset) % window).alias("offset"),
            unpack_udf(
                F.substring(
                    "ids", split_offset * bytes_per_id + 1, split_length * bytes_per_id
                )
            ).alias("ids"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `input_ids`, and `segments` for attention masks.

    Each sequence is padded to the window size, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    padding = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), padding)).alias(
            "input_ids"
        ),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("segments"),
    )
