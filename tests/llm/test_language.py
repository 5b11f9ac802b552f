"""Tests for language identification against a reference naive Bayes model and on held-out documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloft.llm import queries
from ledgerloft.llm.language import MATRIX_BITS, CharNgramHasher, LanguageIdentifier
from ledgerloft.sources.datasets import read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, values

EXAMPLES_SCHEMA = "lang string, text string"


def reference_char_ngrams(text):
    normalized = " " + " ".join(
        "".join(c if c.isalpha() else " " for c in text.lower()).split()
    )
    return [
        f"{normalized}  "[start : start + size]
        for start in range(len(normalized))
        for size in (1, 2, 3)
    ]


def test_scores_match_naive_bayes_without_feature_hashing(spark):
    examples = [("x", "Abba, baba!"), ("x", "ab ab"), ("y", "Öbc cab")]
    model = LanguageIdentifier.fit(
        create_df(spark, EXAMPLES_SCHEMA, examples),
        CharNgramHasher(bucket_bits=22),
        1e-6,
    )

    def unnormalized_posterior(language, text):
        language_texts = [example for name, example in examples if name == language]
        counts = Counter(
            ngram
            for example in language_texts
            for ngram in reference_char_ngrams(example)
        )
        total = sum(counts.values()) + 1e-6 * 2**22
        return len(language_texts) * math.prod(
            (counts[ngram] + 1e-6) / total for ngram in reference_char_ngrams(text)
        ) ** (1 / 3)

    for row in model.predict(
        create_documents_df(spark, ["b", "cab 12 AB", "öb"]).coalesce(1)
    ).collect():
        posteriors = {
            language: unnormalized_posterior(language, row.text) for language in "xy"
        }
        assert row.lang_pred == max(posteriors, key=posteriors.get)
        assert row.score == pytest.approx(
            max(posteriors.values()) / sum(posteriors.values()), rel=1e-4
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir)
    rows = predictions_df.join(
        read_dataset(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_unseen_script_gets_prediction_but_is_not_recognised(spark, sample_dir):
    training_df = read_dataset(spark, sample_dir, "documents")
    model = LanguageIdentifier.fit(training_df)
    unseen_script_df = create_documents_df(
        spark,
        [" ".join(random_words(random.Random(1), 80, "абвгдежз")), "漢字かな" * 50],
    )
    assert "und" not in values(model.predict(unseen_script_df), "lang_pred")
    assert model.keep(unseen_script_df, min_score=0).isEmpty()
    assert (
        model.predict(training_df)
        .filter("lang_pred != 'und' AND NOT recognised")
        .isEmpty()
    )


def test_predicts_and_filters_edge_case_rows(spark):
    rng = random.Random(1)
    alphabets = {"el": "αβγδεζ", "la": "abcdef"}
    examples = [
        (name, " ".join(random_words(rng, 50, letters)))
        for name, letters in alphabets.items()
    ]
    examples += [(None, "ignored"), ("la", None), ("el", "")]
    model = LanguageIdentifier.fit(
        with_clashing_columns(create_df(spark, EXAMPLES_SCHEMA, examples * 2))
    )
    documents_df = with_clashing_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS * 2, "abc " + "ΑΒΓ " * 200_000])
    )
    for row in model.predict(documents_df.coalesce(1)).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    filtered_df = model.keep(
        documents_df.filter("doc_id IN (0, 5, 10, 24)"), 0.9, ["el"]
    )
    assert filtered_df.select("doc_id", "score").collect() == [(24, "extra")]


def test_tie_resolves_to_first_language_and_matrix_size_is_bounded(spark):
    model = LanguageIdentifier.fit(
        create_df(spark, EXAMPLES_SCHEMA, [(f"l{n:03}", "same") for n in range(300)])
    )
    assert model.log_probabilities.size <= 2**MATRIX_BITS
    assert values(model.predict(create_documents_df(spark, ["same"])), "lang_pred") == [
        "l000"
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    model = LanguageIdentifier.fit(create_df(spark, EXAMPLES_SCHEMA, []))
    assert model.predict(create_documents_df(spark, ["text"])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]
    assert model.predict(create_documents_df(spark, [])).collect() == []
