"""Queries that run the corpus operators with production settings on full tables in the data directory.

Results contain digests instead of texts and token ids, so runs are cheap to compare. Where a query
can be expressed in SQL, the equivalent is in `<job>.sql` next to this module.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.llm.bpe import BytePairCodec, round_trip
from deedmark.llm.columns import sha256, split_words
from deedmark.llm.corpus import read_corpus_table
from deedmark.llm.jaccard_join import jaccard_classes
from deedmark.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from deedmark.llm.packing import pack_documents
from deedmark.llm.quality_classifier import score_quality, train_quality_model
from deedmark.llm.quality_rules import apply_cutoffs, calibrate_cutoffs, with_text_stats
from deedmark.llm.substring_dedup import remove_spans, find_repeated_spans
from deedmark.llm.workers import make_arrow_udf
from deedmark.sources.tables import materialize_table

FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 20% holdout."""
    documents = _read_texts(spark, data_dir)
    scored = score_quality(
        documents, train_quality_model(documents, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping them in the one with the largest id."""
    documents = _read_texts(spark, data_dir)
    deduped = apply_keep_bitmaps(
        documents,
        build_keep_bitmaps(documents, min_chars=20, min_documents=3, keeper="largest"),
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def _checksums(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            zlib.crc32(ids.astype("<u4"))
            for ids in id_lists.to_numpy(zero_copy_only=False)
        ]
    )


def with_ids_checksum(chunks: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of the token ids encoded as little-endian 32-bit integers."""
    return chunks.withColumn(
        "ids_crc32", make_arrow_udf(chunks.sparkSession, _checksums, "bigint")("ids")
    )


def packed_chunks(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each chunk."""
    chunks = pack_documents(
        _read_texts(spark, data_dir),
        BytePairCodec.load(vocabulary),
        window=2048,
        end_id=1,
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return with_ids_checksum(chunks).select(*columns)


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    return round_trip(
        _read_texts(spark, data_dir), BytePairCodec.load(vocabulary)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return jaccard_classes(_read_texts(spark, data_dir), shingle_words=3, threshold=0.9)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word covered by a 35-word window that occurs more than once in the corpus."""
    documents = _read_texts(spark, data_dir)
    deduped = remove_spans(documents, find_repeated_spans(documents, window=35))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha256(F.concat_ws(" ", split_words("text"))).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and per-language cutoffs calibrated on the labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    text_stats = materialize_table(with_text_stats(documents).drop("text"))
    evaluated = apply_cutoffs(
        text_stats,
        calibrate_cutoffs(text_stats, read_corpus_table(spark, data_dir, "labels")),
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", broken_rules)
