"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest import mock

import pytest

from ledgerloft.llm import queries, shingles
from ledgerloft.llm.jaccard import JaccardJoin, drop_near_duplicates
from ledgerloft.llm.shingles import Similarity
from ledgerloft.operators import matching
from ledgerloft.sources.datasets import read_dataset
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_words,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support import create_df, values


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_similar_pairs(shingle_sets, min_percent):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if x and 100 * min(len(x), len(y)) >= min_percent * max(len(x), len(y))
        if 100 * (overlap := len(x & y)) >= min_percent * (len(x) + len(y) - overlap)
    ]


def expected_components(shingle_sets, min_percent):
    component_ids = reference_connected_components(
        find_similar_pairs(shingle_sets, min_percent)
    )
    return [
        (doc_id, len(doc_shingles), component_ids.get(doc_id, doc_id))
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def generate_near_duplicate_texts(rng):
    """Generate near-duplicate clusters, with and without their original text.

    Also includes chains of cumulative edits, shared boilerplate, small-alphabet texts and edge cases.
    """
    word_lists = []
    for length in (12, 30, 60, 150, 400):
        original = random_words(rng, length)
        word_lists += [original] * rng.randint(0, 2)
        word_lists += [
            apply_random_edits(rng, original, rng.randint(1, 1 + length // 25))
            for _ in range(30)
        ]
        for _ in range(10):
            word_lists.append(apply_random_edits(rng, word_lists[-1], 1 + length // 80))
    boilerplate = random_words(rng, 50)
    word_lists += [
        boilerplate + random_words(rng, rng.randint(1, 14)) for _ in range(40)
    ]
    word_lists += [rng.choices("aAb", k=rng.randint(1, 14)) for _ in range(100)]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [Similarity(3, 90), Similarity(sketch_bits=8), Similarity(1, 50)]
)
def test_links_and_components_match_brute_force(spark, similarity):
    texts = generate_near_duplicate_texts(random.Random(similarity.min_percent))
    shingle_sets = {
        doc_id: shingle_set(text, similarity.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    join = JaccardJoin.of(
        with_clashing_columns(create_documents_df(spark, texts)), similarity
    )
    assert_same_rows(
        join.components(), expected_components(shingle_sets, similarity.min_percent)
    )
    first_id_by_shingles = {
        doc_shingles: doc_id for doc_id, doc_shingles in reversed(shingle_sets.items())
    }
    distinct_sets = {
        doc_id: doc_shingles for doc_shingles, doc_id in first_id_by_shingles.items()
    }
    assert_same_rows(
        join.links(), find_similar_pairs(distinct_sets, similarity.min_percent)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_dataset(spark, sample_dir, "documents").collect()
    expected = expected_components(
        {row.doc_id: shingle_set(row.text, 3) for row in rows}, 90
    )
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(spark):
    rng = random.Random(1)
    original = random_words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 3)))
        for _ in range(3000)
    ]
    with mock.patch.object(
        shingles, "where_linked", wraps=shingles.where_linked
    ) as where_linked_spy:
        components_df = JaccardJoin.of(create_documents_df(spark, texts)).components()
    assert set(values(components_df, "component_id")) == {0}
    assert sum(
        call.args[0].count() for call in where_linked_spy.call_args_list
    ) < 3 * len(texts)


def test_skewed_candidate_pairs_are_verified_on_large_data_path(spark, as_if_large):
    rng = random.Random(3)
    original = random_words(rng, 200)
    word_lists = [
        original,
        *(apply_random_edits(rng, original, 1) for _ in range(600)),
        original[:100],
    ]
    components_df = JaccardJoin.of(
        create_documents_df(spark, map(" ".join, word_lists))
    ).components()
    assert values(components_df.orderBy("doc_id"), "component_id") == [0] * 601 + [601]


def test_keeps_one_row_per_component_without_broadcast(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", 0)
    words = random_words(random.Random(2), 14)
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[:length]) for length in (14, 12, 10)
    )
    expected_rows = [
        (1, ten_shingles),
        (3, six_shingles),
        (4, None),
        (5, None),
        (6, ""),
        (7, "a"),
    ]
    expected_rows.append((None, ten_shingles))
    duplicate_rows = [(1, ten_shingles), (2, eight_shingles), (7, "b"), (8, "B")]
    documents_df = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, duplicate_rows + expected_rows)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError):
        Similarity(min_percent=0)
