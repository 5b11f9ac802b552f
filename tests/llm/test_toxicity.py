"""Tests for the toxicity classifier. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerloft.llm import queries
from ledgerloft.llm.ftrl import FtrlSettings
from ledgerloft.llm.toxicity import ToxicityClassifier
from ledgerloft.sources.datasets import read_dataset
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, values


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a classifier averaged over several shards, on texts where only a skip-gram signals toxicity."""
    rng = random.Random(1)
    phrases = ["turnip {} you", "you {} turnip"]
    texts = [
        " ".join([*random_words(rng, 9), phrases[n % 2].format(*random_words(rng, 1))])
        for n in range(600)
    ]
    labels = [(n, n % 2) for n in range(600)] * 2 + [(600, 0), (601, None), (None, 1)]
    documents_df = with_clashing_columns(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS)
    )
    return ToxicityClassifier.fit(
        documents_df.union(documents_df),
        create_df(spark, LABELS_SCHEMA, labels),
        shard_rows=200,
    )


def test_l1_penalty_gives_sparse_weights_dominated_by_predictive_feature():
    rng = np.random.default_rng(1)
    labels = (rng.random(1000) < 0.2).astype(int)
    examples = [
        np.array([*rng.choice(np.arange(1, 3000), 20, replace=False), *[0] * label])
        for label in labels
    ]
    weights, intercept = FtrlSettings().fit(examples, labels, 3000)
    assert weights.argmax() == 0 and weights[0] > -intercept > 0
    assert (
        np.count_nonzero(weights)
        < 30
        < np.count_nonzero(FtrlSettings(l1=0).fit(examples, labels, 3000)[0])
    )


def test_skip_grams_are_order_sensitive_and_case_insensitive(classifier):
    toxic_score, benign_score = classifier.probabilities(
        pa.array(["YOU, utter turnip!", "turnip for you"])
    )
    assert benign_score < 0.5 < toxic_score and len(classifier.weights) < 50


def test_padding_does_not_change_predicted_class(classifier):
    padding = " ".join(random_words(random.Random(2), 100_000))
    toxic_score, benign_score = classifier.probabilities(
        pa.array([f"{padding} you old turnip", padding])
    )
    assert benign_score < 0.5 < toxic_score


def test_edge_case_rows_get_low_scores(spark, classifier):
    scores = values(
        classifier.score(
            with_clashing_columns(create_documents_df(spark, EDGE_CASE_TEXTS * 2))
        ),
        "score",
    )
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert classifier.score(create_documents_df(spark, [])).collect() == []


def test_pruned_model_keeps_intercept_and_largest_weights(spark):
    texts = ["oaf"] * 40 + ["lout"] * 4 + ["pal"] * 200
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(text != "pal")) for n, text in enumerate(texts)]
    )
    unpruned, pruned = (
        ToxicityClassifier.fit(
            create_documents_df(spark, texts), labels_df, max_weights=n
        )
        for n in (9, 1)
    )
    assert len(unpruned.weights) == 2
    assert (pruned.intercept, list(pruned.weights)) == (
        unpruned.intercept,
        [unpruned.weights.max()],
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    documents_df = create_documents_df(spark, ["some words", None])
    assert (
        max(
            values(
                ToxicityClassifier.fit(
                    documents_df, create_df(spark, LABELS_SCHEMA, labels)
                ).score(documents_df),
                "score",
            )
        )
        < 0.11
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    rows = scores_df.join(read_dataset(spark, large_dir, "labels"), "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
