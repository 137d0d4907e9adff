"""Line-level deduplication: remove lines shared by many documents from all but one of them.

Line hashes are range-partitioned and sorted by hash, document and line number. A single streaming
pass then sees the retained document first for each hash and marks the other documents' lines as
duplicates. Partitioning on the full sort key avoids skew: a line found in a third of the corpus is
spread over a third of the tasks. Texts are not shuffled before their compressed keep bitmaps are applied.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, repeat
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from deedmark.errors import ConfigurationError
from deedmark.llm.arrays import change_mask
from deedmark.llm.columns import apply_edits, versioned_texts
from deedmark.llm.workers import make_arrow_udf, map_text_batches
from deedmark.sources.storage import working_folder
from deedmark.sources.tables import materialize_table

LINE_COLUMNS = ("hash_high", "hash_low", "doc_id", "version", "line")
LINE_SCHEMA = ", ".join(f"{name} bigint" for name in LINE_COLUMNS)


def _hash_lines(rows: pa.RecordBatch, min_chars: int) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(pc.ascii_lower(rows["text"].fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.values)
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    row_indices = pc.list_parent_indices(lines).to_numpy()[eligible]
    key_bytes = (
        keys.take(eligible).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.frombuffer(b"".join(map(xxh3_128_digest, key_bytes)), np.int64).reshape(
        -1, 2
    )
    doc_keys = [rows[name].to_numpy()[row_indices] for name in ("doc_id", "version")]
    return dict(
        zip(
            LINE_COLUMNS,
            [*hashes.T, *doc_keys, eligible - lines.offsets.to_numpy()[row_indices]],
        )
    )


def _find_duplicates_in_range(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate lines of one sorted partition, plus unresolved boundary lines flagged `at_edge`.

    The partition's first and last hash may continue in adjacent partitions. The lines of their first
    `min_documents` documents are enough to resolve them, and are the only state carried between batches.
    """

    def to_batch(lines: np.ndarray, at_edge: bool) -> pa.RecordBatch:
        return pa.record_batch(
            [*lines.T, np.full(len(lines), at_edge)], [*LINE_COLUMNS, "at_edge"]
        )

    carryover = np.empty((0, len(LINE_COLUMNS)), np.int64)
    in_first_hash = True
    for batch in filter(len, batches):
        lines = np.concatenate(
            [
                carryover,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        lines = lines[change_mask(lines)]
        is_new_hash = change_mask(lines[:, :2])
        is_new_doc = change_mask(lines[:, :3])
        hash_group = np.cumsum(is_new_hash) - 1
        doc_group = np.cumsum(is_new_doc)
        rank = doc_group - doc_group[is_new_hash][hash_group]
        is_common = np.bincount(hash_group, is_new_doc)[hash_group] >= min_documents
        is_pending = (rank < min_documents) & (hash_group == hash_group[-1])
        at_start = (
            (rank < min_documents) & (hash_group == 0) & in_first_hash & ~is_pending
        )
        yield to_batch(lines[is_common & (rank > 0) & ~is_pending & ~at_start], False)
        yield to_batch(lines[at_start], True)
        carryover = lines[is_pending]
        in_first_hash = in_first_hash and hash_group[-1] == 0
    yield to_batch(carryover, True)


def _compress_bitmaps(dropped: pa.Array) -> pa.Array:
    def encode_bitmap(line_numbers: np.ndarray) -> bytes:
        keep_mask = np.ones((line_numbers.max() // 8 + 1) * 8, bool)
        keep_mask[line_numbers] = False
        return zlib.compress(np.packbits(keep_mask).tobytes())

    return pa.array(
        [encode_bitmap(lines) for lines in dropped.to_numpy(zero_copy_only=False)],
        pa.binary(),
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keeper: Literal["smallest", "largest"] = "largest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `version` and a `keep` bitmap for each text that has lines to drop.

    A line's dedup key is the line with surrounding whitespace trimmed and A-Z lowercased. A key of at
    least `min_chars` code points found in at least `min_documents` documents is kept only in the one
    with the smallest or largest id, as set by `keeper`; repeats within that document are all kept.
    Keys are compared by 128-bit hash. Rows that share an id count as one document, and rows with a
    null id are ignored.

    Bitmaps are zlib-compressed, with the first line in the most significant bit. Lines past the end
    of a bitmap are kept.
    """
    if min_documents < 2 or keeper not in ("smallest", "largest"):
        raise ConfigurationError(
            "A shared line needs two documents or more, and a smallest or largest keeper."
        )
    spark = documents.sparkSession
    doc_order = F.desc("doc_id") if keeper == "largest" else F.asc("doc_id")
    sort_keys = ["hash_high", "hash_low", doc_order, "version", "line"]
    hash_window = Window.partitionBy("hash_high", "hash_low")
    texts = versioned_texts(documents, id_col, text_col)
    with working_folder(spark) as folder:
        # Materialize the hashes because range partitioning reads them an extra time to sample boundaries.
        lines = materialize_table(
            map_text_batches(
                texts, partial(_hash_lines, min_chars=min_chars), LINE_SCHEMA
            ),
            folder,
        )
        sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        find_duplicates = partial(
            _find_duplicates_in_range, min_documents=min_documents
        )
        flagged = materialize_table(
            sorted_lines.mapInArrow(find_duplicates, f"{LINE_SCHEMA}, at_edge boolean"),
            folder,
        )
        boundary_duplicates = (
            flagged.filter("at_edge")
            .withColumn("rank", F.dense_rank().over(hash_window.orderBy(doc_order)))
            .withColumn("n_documents", F.max("rank").over(hash_window))
            .filter((F.col("rank") > 1) & (F.col("n_documents") >= min_documents))
        )
        dropped = flagged.filter(~F.col("at_edge")).union(
            boundary_duplicates.select(*flagged.columns)
        )
        dropped_per_text = dropped.groupBy("doc_id", "version").agg(
            F.collect_set("line").alias("lines")
        )
        bitmap_udf = make_arrow_udf(spark, _compress_bitmaps, "binary")
        return materialize_table(
            dropped_per_text.select(
                "doc_id", "version", bitmap_udf("lines").alias("keep")
            )
        )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array, text_col: str) -> pa.Array:
    def apply_bitmap(
        text: bytes | None, bitmap: bytes | None
    ) -> tuple[bytes | None, int, int]:
        if bitmap is None:
            return text, (text or b"").count(b"\n") + 1, 0
        lines = text.split(b"\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        kept_lines = list(compress(lines, chain(bits.tolist(), repeat(1))))
        return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    filtered, n_lines, n_dropped = zip(
        *map(
            apply_bitmap, texts.cast(pa.large_binary()).to_pylist(), bitmaps.to_pylist()
        )
    )
    fields = [
        pa.array(filtered, pa.binary()).view(pa.string()),
        pa.array(n_lines),
        pa.array(n_dropped),
    ]
    return pa.StructArray.from_arrays(fields, [text_col, "n_lines", "n_dropped"])


def apply_keep_bitmaps(
    documents: DataFrame,
    bitmaps: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every row with dropped lines removed from its full text, plus the original `n_lines` and `n_dropped`.

    A null or empty text counts as one empty line and is unchanged. A text with all lines dropped becomes empty.
    """
    return_type = f"struct<`{text_col}`: string, n_lines: bigint, n_dropped: bigint>"
    filter_udf = make_arrow_udf(
        documents.sparkSession, partial(_filter_lines, text_col=text_col), return_type
    )
    return apply_edits(
        documents,
        bitmaps.select("doc_id", "version", "keep"),
        filter_udf,
        id_col,
        text_col,
    )
