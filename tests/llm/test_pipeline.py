"""Tests that every corpus pipeline stage takes effect and that clean documents pass all stages."""

import random

import pytest

import corpus_pipeline
from ledgerloft.sources.datasets import read_dataset
from ledgerloft.sources.folders import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, values

CLEAN_IDS = set(range(40))
LOW_QUALITY_IDS = set(range(100, 120))
DUPLICATE_IDS = {200, 201}
CONTAMINATED_IDS = {300}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic two-language corpus that includes low-quality, duplicate and benchmark-contaminated texts."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    alphabets = ["abcdefgh", "stuvwxyz"]
    words_by_id = {
        doc_id: random_words(rng, 120, alphabets[doc_id % 2])
        for doc_id in CLEAN_IDS | LOW_QUALITY_IDS | CONTAMINATED_IDS
    }
    words_by_id |= {
        doc_id: [f"{word}###" for word in words_by_id[doc_id]]
        for doc_id in LOW_QUALITY_IDS
    }
    words_by_id |= {
        200: words_by_id[0],
        201: apply_random_edits(rng, words_by_id[1], 1),
    }
    rows = [
        (doc_id, " ".join(words), f"l{doc_id % 2}")
        for doc_id, words in words_by_id.items()
    ]
    tables = {
        "documents": with_clashing_columns(
            create_df(spark, f"{DOCUMENTS_SCHEMA}, lang string", rows)
        ),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            [(n, int(n in CLEAN_IDS)) for n in CLEAN_IDS | LOW_QUALITY_IDS],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, " ".join(words_by_id[300][50:80]))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_outputs_token_ids_for_clean_documents_only(spark, corpus_dir, merged):
    texts = dict(
        read_dataset(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    actual = (
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids").collect()
    )
    assert sorted(actual) == [
        (doc_id, merged(texts[doc_id])) for doc_id in sorted(CLEAN_IDS)
    ]


def test_language_filter_drops_texts_without_letters(spark, corpus_dir):
    documents_df = create_documents_df(spark, ["abc def", "123 456", None, "xyz"])
    assert sorted(
        values(
            corpus_pipeline.keep_known_languages(spark, documents_df, corpus_dir),
            "doc_id",
        )
    ) == [0, 3]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, stage
):
    edge_case_df = with_clashing_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*enumerate(EDGE_CASE_TEXTS), (None, "abc")] * 2
        )
    )
    result_df = materialize(stage(spark, edge_case_df, corpus_dir))
    if name == "byte_bpe":
        assert result_df.count() == edge_case_df.count()
    else:
        assert (
            result_df.dtypes == edge_case_df.dtypes
            and result_df.exceptAll(edge_case_df).isEmpty()
        )
    assert materialize(stage(spark, edge_case_df.limit(0), corpus_dir)).isEmpty()
