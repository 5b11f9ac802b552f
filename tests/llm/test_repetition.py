"""Tests for suffix arrays and repetition rules against brute-force reference implementations."""

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ledgerloft.llm import queries
from ledgerloft.llm.repetition import RepetitionRules, apply_rules
from ledgerloft.llm.suffix_array import suffix_array
from ledgerloft.sources.datasets import read_dataset
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import values

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept covered_chars"
).split()


def find_repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(ngram_size)
    }


def expected_repetition_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    word_chars = sum(map(len, words))
    n_repeat_words = len(find_repeated_ngram_positions(words, 5))
    covered_chars = sum(
        len(words[position]) for position in find_repeated_ngram_positions(words, 8)
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    is_kept = (
        not base_failed
        and 100 * covered_chars <= 20 * word_chars
        and not find_repeated_ngram_positions(words, 101)
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        is_kept,
        covered_chars,
    )


@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_starts] == suffixes
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(suffixes[n : n + 2]))
        for n in range(len(suffix_starts) - 1)
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_dataset(spark, sample_dir, "documents").collect()
    expected = [expected_repetition_metrics(row.doc_id, row.text) for row in rows]
    assert_same_rows(
        queries.repetition_verdicts(spark, sample_dir).select(COLUMNS), expected
    )


def test_edge_case_repetitive_and_long_texts_match_brute_force(spark):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(150)
    ]
    texts.insert(40, " ".join(random_words(rng, 150_000)))
    result_df = apply_rules(
        with_clashing_columns(create_documents_df(spark, texts)).coalesce(1)
    )
    assert_same_rows(
        result_df.select(COLUMNS),
        [expected_repetition_metrics(*row) for row in enumerate(texts)],
    )


def test_long_repeat_rejects_text_that_passes_base_rules(spark):
    rng = random.Random(3)
    texts = []
    for length in (100, 101):
        passage = random_words(rng, length)
        texts.append(" ".join(["first", *passage, *random_words(rng, 2000), *passage]))
    at_limit, over_limit = (
        apply_rules(create_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert (at_limit.longest_repeat, at_limit.kept) == (100, True)
    assert (over_limit.longest_repeat, over_limit.base_failed, over_limit.kept) == (
        101,
        False,
        False,
    )
    assert list(map(tuple, over_limit.repeat_spans)) == [(1, 101), (2102, 101)]


def test_overlapping_spans_are_merged_and_thresholds_are_configurable(spark):
    documents_df = create_documents_df(spark, ["a b c x b c d y a b c d"])
    (row,) = apply_rules(documents_df, RepetitionRules(min_repeat_words=3)).collect()
    assert (
        list(map(tuple, row.repeat_spans)) == [(0, 3), (4, 3), (8, 4)] and not row.kept
    )
    assert values(apply_rules(documents_df), "kept") == [True]


def test_handles_empty_input_and_null_text(spark):
    assert apply_rules(create_documents_df(spark, [])).collect() == []
    assert values(apply_rules(create_documents_df(spark, [None])), "kept") == [False]
