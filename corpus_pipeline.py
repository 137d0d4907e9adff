"""Pipeline from raw documents to packed training tokens: quality filtering, deduplication and packing.

Each stage takes the session, the previous stage's output and the data directory. All stages process
the full text, drop extra columns regardless of name, and return empty output for empty input. Nulls in
`lang`, `source` and `n_chars` do not affect processing. Rows with a null id are scored and packed as
usual, and pass through the three deduplication stages unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.llm.bpe import BytePairCodec
from deedmark.llm.columns import WORD
from deedmark.llm.corpus import LAYOUTS, read_corpus_table
from deedmark.llm.jaccard_join import jaccard_classes, deduplicate_by_class
from deedmark.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from deedmark.llm.packing import pack_documents
from deedmark.llm.quality_classifier import score_quality, train_quality_model
from deedmark.llm.queries import MIN_QUALITY_SCORE, read_training_labels
from deedmark.llm.substring_dedup import remove_spans, find_repeated_spans
from deedmark.sources.storage import working_folder
from deedmark.sources.tables import materialize_table

DOCUMENT_COLUMNS = list(LAYOUTS["documents"])


def _finalize_edited_documents(edited_df: DataFrame, edit_count_col: str) -> DataFrame:
    """Recompute `n_chars` for edited documents and drop those that the edits left with no words."""
    was_edited = F.col(edit_count_col) > 0
    return (
        edited_df.filter(~was_edited | F.col("text").rlike(WORD))
        .withColumn(
            "n_chars", F.when(was_edited, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and keep documents scoring at or above the threshold.

    Keeps all documents if there are no labels. Duplicate rows are kept or dropped together, and null
    text is scored as empty text.
    """
    model = train_quality_model(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= MIN_QUALITY_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines, keeping each only in the document with the largest id.

    Null and empty texts are unchanged. Duplicate rows count as one document and receive the same edits.
    """
    return _finalize_edited_documents(
        apply_keep_bitmaps(docs, build_keep_bitmaps(docs)), "n_dropped"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates (Jaccard similarity >= 0.8).

    Texts with no words are never matched as duplicates. Duplicate rows are collapsed to one, since the
    next stage would otherwise remove all of their text.
    """
    classes_df = jaccard_classes(docs, shingle_words=5, threshold=0.8)
    return deduplicate_by_class(docs, classes_df).select(*DOCUMENT_COLUMNS)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of at least 35 words that still occurs more than once.

    Null and empty texts are unchanged. Passages in duplicate rows count as repeated.
    """
    return _finalize_edited_documents(
        remove_spans(docs, find_repeated_spans(docs)), "n_removed"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token ids a position in a 2,048-token sequence.

    Null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return pack_documents(docs, BytePairCodec.load())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_shared_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with working_folder(spark) as work_dir:
        for stage in filter_stages:
            docs = materialize_table(stage(spark, docs, sf_dir), work_dir)
        return materialize_table(final_stage(spark, docs, sf_dir))
