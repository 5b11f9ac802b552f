"""Tests for spaced-seed matching against a brute-force comparison of every document, item and offset."""

import random
from unittest import mock

import pytest
import regex

from ledgerloft.llm import decontamination, queries
from ledgerloft.llm.decontamination import (
    Overlap,
    contamination,
    drop_contaminated,
    find_overlaps,
)
from ledgerloft.sources.datasets import read_dataset
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, values

ITEMS_SCHEMA = "item_id long, text string"


def normalize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def overlaps(words, item):
    min_matches = min(11, len(item))
    for offset in range(-len(item), len(words)) if len(item) >= 7 else ():
        positions = range(max(offset, 0), min(offset + len(item), len(words)))
        matches = [
            position
            for position in positions
            if words[position] == item[position - offset]
        ]
        dense_spans = [
            (first, last)
            for first, last in zip(matches, matches[min_matches - 1 :])
            if last - first < 13
        ]
        if dense_spans:
            yield len(matches), dense_spans[0][0], dense_spans[-1][1]


@pytest.mark.parametrize("filter_rows", [1, 1 << 22])
def test_finds_all_overlaps_regardless_of_filter_saturation(
    spark, monkeypatch, filter_rows
):
    monkeypatch.setattr(decontamination, "FILTER_ROWS", filter_rows)
    rng = random.Random(1)
    items = [
        random_words(rng, length) for length in (3, 6, 7, 10, 11, 12, 13, 14, 30, 60)
    ] + [["a"] * 15]
    texts = EDGE_CASE_TEXTS[:-2] + ["a " * 30]
    for _ in range(300):
        excerpt = rng.choice(items)[rng.randint(0, 3) :]
        passage = [word if rng.random() > 0.15 else "other" for word in excerpt]
        texts.append(
            " ".join(
                random_words(rng, rng.randint(0, 9))
                + passage
                + random_words(rng, rng.randint(0, 9))
            )
        )
    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in overlaps(normalize_words(text), item)
    }
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    assert len(expected) > 80
    assert_same_rows(
        find_overlaps(create_documents_df(spark, texts), benchmark), expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        Overlap(masks=("1111111",))


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def read_normalized_texts(table):
        rows = read_dataset(spark, sample_dir, table).collect()
        return {row[0]: f" {' '.join(normalize_words(row.text))} " for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    with mock.patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as materialize_spy:
        actual = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(actual.select("doc_id", "contaminated"), expected)
    assert not any(
        regex.search("Python|Arrow", get_physical_plan(call.args[0]))
        for call in materialize_spy.call_args_list
    )


def test_handles_case_punctuation_ties_nulls_duplicates_and_long_text(
    spark, as_if_large
):
    rng = random.Random(2)
    item = random_words(rng, 20)
    contaminated_text = (
        " ".join(random_words(rng, 100_000)) + " " + ",\n".join(item).upper()
    )
    documents = with_clashing_columns(
        create_documents_df(spark, [contaminated_text, None, "clean text"])
    )
    documents = documents.union(documents)
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(5, " ".join(item)), (4, " ".join(item)), (6, None), (None, "")] * 2,
    )
    expected = [(0, True, 2, 4, 20), (1, False, 0, None, 0), (2, False, 0, None, 0)]
    assert_same_rows(
        contamination(documents, with_clashing_columns(benchmark)), expected * 2
    )
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns and sorted(
        values(decontaminated, "doc_id")
    ) == [1, 1, 2, 2]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        contamination(
            create_documents_df(spark, []),
            create_df(spark, ITEMS_SCHEMA, [(1, "a " * 20)]),
        ).collect()
        == []
    )
    assert values(
        contamination(
            create_documents_df(spark, ["a " * 20]), create_df(spark, ITEMS_SCHEMA, [])
        ),
        "n_items",
    ) == [0]
