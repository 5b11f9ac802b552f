"""Tests for the additive model and the quality classifier built on it."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloft.llm import queries
from ledgerloft.llm.additive_model import Boosting, fit_additive_model
from ledgerloft.llm.documents import labelled_texts
from ledgerloft.llm.quality import FEATURES, QualityClassifier, text_features
from ledgerloft.sources.datasets import read_dataset
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, values


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:4000], labels[:4000], Boosting(pairs=pairs, pair_rounds=200)
        )
        return model, np.mean(
            (model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )

    assert fit_and_evaluate(pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.9


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            text_features(pa.array(["", "Go go go!\nGo go go!\n#42"]))[1],
            strict=True,
        )
    )
    assert features["mean_word_length"] == pytest.approx(17 / 7)
    assert features["distinct_word_share"] == pytest.approx(4 / 7)
    assert features["repeated_line_share"] == pytest.approx(1 / 3)
    shares = [
        features[f"{char_class}_share"] for char_class in ("capital", "digit", "symbol")
    ]
    assert shares == pytest.approx([2 / 23, 2 / 23, 1 / 23])
    assert not text_features(pa.array([""])).any()


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    rows = scores_df.join(read_dataset(spark, sample_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) > 0.85


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_ids = values(
        queries.training_labels(spark, sample_dir, "quality"), "doc_id"
    )
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in training_ids
    )


def test_scores_edge_case_rows_and_drops_low_quality_documents(spark):
    rng = random.Random(1)
    texts = [
        (" " if n % 2 else "$$$ ").join(random_words(rng, 40)) for n in range(60)
    ] + EDGE_CASE_TEXTS
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(40)] * 2 + [(60, 0), (61, None), (None, 1)],
    )
    documents_df = with_clashing_columns(create_documents_df(spark, texts))
    classifier = QualityClassifier.fit(documents_df.union(documents_df), labels_df)
    scores = values(classifier.score(documents_df.union(documents_df)), "score")
    assert len(scores) == 2 * len(texts) and all(0 <= score <= 1 for score in scores)
    filtered_df = classifier.keep(documents_df.filter(F.col("doc_id") < 60), 0.3)
    assert sorted(values(filtered_df, "doc_id")) == list(range(1, 60, 2))
    assert set(values(filtered_df, "score")) == {"extra"}


def test_empty_training_set_gives_neutral_scores(spark):
    classifier = QualityClassifier.fit(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert values(
        classifier.score(create_documents_df(spark, ["text", None])), "score"
    ) == [0.5, 0.5]
    assert classifier.score(create_documents_df(spark, [])).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, ["text"] * 300)
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(300)])
    first_ids, second_ids = (
        values(labelled_texts(documents_df, labels_df.repartition(n), 25)[0], "doc_id")
        for n in (1, 7)
    )
    assert len(first_ids) == 25 and sorted(first_ids) == sorted(second_ids)
