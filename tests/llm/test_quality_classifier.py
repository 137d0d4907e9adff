import random

import numpy as np
import pyarrow as pa
import pytest

from deedmark.llm.additive_model import AdditiveModel, AdditiveSettings
from deedmark.llm.quality_classifier import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_features_are_computed_over_full_text():
    empty, null, row = extract_text_features(pa.array(["", None, "a B\na B\n#é 7!"]))
    features = dict(zip(FEATURES, row))
    assert not empty.any() and not null.any()
    assert features["upper_share"] == pytest.approx(2 / 13) and features[
        "wide_share"
    ] == pytest.approx(1 / 13)
    assert (
        features["n_words"],
        features["distinct_word_share"],
        features["top_word_share"],
    ) == (6, 4 / 6, 2 / 6)
    assert (features["distinct_trigram_share"], features["distinct_line_share"]) == (
        1,
        2 / 3,
    )


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).normal(size=(6_000, 4))
    labels = ((features[:, 1] > 0.3) != (features[:, 3] > -0.3)).astype(float)

    def accuracy(model):
        return np.mean((model.predict(features[4_000:]) > 0.5) == labels[4_000:])

    additive, pairwise = (
        AdditiveModel.fit(features[:4_000], labels[:4_000], AdditiveSettings(pairs=n))
        for n in (0, 1)
    )
    assert (1, 3) in pairwise.tables
    assert accuracy(additive) < 0.9 and accuracy(pairwise) > 0.96


def test_scores_edge_case_rows_and_gives_corrupted_text_low_scores(spark):
    rng = random.Random(1)
    # Every third text is deliberately corrupted.
    rows = [
        (n, random_text(rng, 80).replace(" ", " " if n % 3 else "### "))
        for n in range(240)
    ]
    labels = make_labels_df(
        spark,
        [
            *((n, int(n % 3 > 0)) for n in range(180)),
            (1, 1),
            (None, 1),
            (200, None),
            (999, 0),
        ],
    )
    documents = make_documents_df(
        spark,
        [*rows, rows[1], (None, rows[1][1]), *enumerate(EDGE_CASE_TEXTS, start=300)],
    )
    scored = score_quality(documents, train_quality_model(documents, labels)).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == documents.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(180, 240))
    assert scores[None] == scores[1] and scores[300] == scores[301]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = make_documents_df(spark, [(n, "word " * (n + 1)) for n in range(50)])
    labels = make_labels_df(spark, [(n, n % 2) for n in range(500)])
    model_a, model_b = (
        train_quality_model(documents.repartition(n), labels, max_training_rows=10)
        for n in (1, 5)
    )
    assert len(model_a.edges[FEATURES.index("n_words")]) == 9
    assert all(
        np.array_equal(table, model_b.tables[term])
        for term, table in model_a.tables.items()
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    model = train_quality_model(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, "text")]), model).first().score
        == 0.5
    )
