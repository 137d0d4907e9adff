"""Score text quality with an additive model over surface-level text features.

The model has a few thousand parameters and is trained on a bounded sample of labelled texts. Scoring
reads each text once and requires no shuffle. Scores depend only on the text.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmark.llm.additive_model import AdditiveModel, AdditiveSettings
from deedmark.llm.arrays import shingle_hashes, unpack_strings, word_hashes
from deedmark.llm.workers import make_arrow_udf, map_text_batches

# Each byte class's share of a text is a feature. A multi-byte character is counted by its leading byte.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_feed": b"\n",
    "stop": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>",
    "other_punctuation": b"\"'()+-/=@[\\]^_`{}~",
    "wide": bytes(range(0xC0, 0x100)),
}
FEATURES = (
    *(f"{byte_class}_share" for byte_class in BYTE_CLASSES),
    "n_words",
    "chars_per_word",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)

_BYTE_CLASS_LOOKUP = np.full(256, len(BYTE_CLASSES))
for _kind, _members in enumerate(BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _kind


def _distinct_line_share(text: bytes | None) -> float:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(set(lines)) / max(len(lines), 1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` over each full text. A null or empty text yields all zeros."""
    text_bytes = unpack_strings(texts)
    n_bins = len(BYTE_CLASSES) + 1
    bin_indices = text_bytes.owners * n_bins + _BYTE_CLASS_LOOKUP[text_bytes.values]
    class_counts = np.bincount(bin_indices, minlength=len(texts) * n_bins).reshape(
        -1, n_bins
    )[:, :-1]
    n_chars = class_counts.sum(axis=1)
    words = word_hashes(pc.ascii_lower(texts))
    vocabulary, word_counts = words.distinct()
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, vocabulary.owners, word_counts)
    trigrams = shingle_hashes(words, 3)
    return np.column_stack(
        [
            class_counts / np.maximum(n_chars, 1)[:, None],
            words.sizes,
            *(
                count / np.maximum(words.sizes, 1)
                for count in (n_chars, vocabulary.sizes, top_word_counts)
            ),
            trigrams.distinct()[0].sizes / np.maximum(trigrams.sizes, 1),
            [
                _distinct_line_share(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
        ]
    )


def _build_training_examples(rows: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
    return {
        "doc_id": rows["doc_id"],
        "label": rows["label"],
        **dict(zip(FEATURES, extract_text_features(rows["text"]).T)),
    }


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    settings: AdditiveSettings = AdditiveSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AdditiveModel:
    """Train a binary classifier on at most `max_training_rows` labelled documents.

    Documents with the lowest id hashes are sampled, so the model does not depend on partitioning or
    row order. Null ids and labels other than 0 or 1 are ignored. Duplicate ids are aggregated into one
    example with the minimum label and the maximum of each feature. With no examples, every score is 0.5.
    """
    texts = documents.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")
    )
    sampled_labels = (
        labels.select(
            F.col(id_col).cast("bigint").alias("doc_id"),
            F.col(label_col).cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    columns = ("label", *FEATURES)
    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in columns)])
    examples = map_text_batches(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        _build_training_examples,
        schema,
    )
    table = (
        examples.groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in columns))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = np.column_stack([table[name].to_numpy() for name in columns])
    return AdditiveModel.fit(matrix[:, 1:], matrix[:, 0], settings)


def score_quality(
    documents: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability of label 1. Identical texts score the same; null counts as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(extract_text_features(texts)))

    return documents.withColumn(
        "score", make_arrow_udf(documents.sparkSession, score_batch, "double")(text_col)
    )
