"""Tests for incremental token counts against a full re-encoding of each edited text."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloft.llm import token_tree
from ledgerloft.llm.token_counts import (
    EDITS_SCHEMA,
    TREE_SCHEMA,
    apply_edits,
    count_tokens,
)
from ledgerloft.llm.token_tree import PieceCounter, TokenTree
from ledgerloft.sources.folders import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, with_clashing_columns
from tests.support import create_df, values

FRAGMENTS = [
    "'",
    "r",
    "e",
    "l",
    "'ll",
    "s",
    " ",
    "  ",
    "\n",
    "the",
    "7",
    "!",
    "é",
    "🙂",
]


@pytest.mark.parametrize("pieces_per_leaf", [1, 2, 16])
def test_counts_match_full_encoding_after_random_edits(
    tokenizer, merged, monkeypatch, pieces_per_leaf
):
    monkeypatch.setattr(token_tree, "PIECES_PER_LEAF", pieces_per_leaf)
    rng = random.Random(pieces_per_leaf)
    counter = PieceCounter(tokenizer)
    for _ in range(150):
        text = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 20, 150])))
        tree = TokenTree.of(text, counter)
        for _ in range(40):
            start = rng.randint(0, len(text))
            n_removed = min(rng.choice([0, 1, 1, 2, 5, 400]), len(text) - start)
            inserted_text = "".join(
                rng.choices(FRAGMENTS, k=rng.choice([0, 0, 1, 1, 3, 90]))
            )
            text = text[:start] + inserted_text + text[start + n_removed :]
            tree.update(text, start, n_removed, len(inserted_text), counter)
            assert (tree.chars[1], tree.n_tokens) == (len(text), len(merged(text)))


def test_small_edit_to_materialized_long_text_reencodes_few_chars(
    spark, tokenizer, merged
):
    text = " ".join(random_words(random.Random(1), 100_000))
    df = create_df(
        spark, f"text string, edits {EDITS_SCHEMA}", [(text, [(250_000, 9, "[name]")])]
    )
    materialized_df = materialize(count_tokens(df, tokenizer))
    (row,) = apply_edits(
        materialize(apply_edits(materialized_df, tokenizer)), tokenizer
    ).collect()
    assert row.text == text[:250_000] + "[name]" + text[250_012:]
    assert row.n_tokens == len(merged(row.text)) and row.reencoded_chars < 500


def test_handles_edge_case_texts_and_malformed_edits(spark, tokenizer, merged):
    edits = [
        None,
        (None, 1, "lost"),
        (-5, None, "<"),
        (10**9, 7, ">"),
        (1, 1, None),
        (0, -3, ""),
    ]
    df = create_df(
        spark,
        f"text string, edits {EDITS_SCHEMA}",
        [(text, edits) for text in EDGE_CASE_TEXTS * 2],
    )
    counts_df = count_tokens(with_clashing_columns(df), tokenizer)
    assert values(counts_df, "n_tokens") == [
        len(merged(text or "")) for text in EDGE_CASE_TEXTS * 2
    ]
    expected = ["<" + f"{text or ''}>"[1:] for text in EDGE_CASE_TEXTS * 2]
    actual = apply_edits(counts_df, tokenizer).select("text", "n_tokens").collect()
    assert actual == [(text, len(merged(text))) for text in expected]


def test_missing_or_stale_tree_is_rebuilt(spark, tokenizer):
    counts_df = count_tokens(
        create_df(
            spark, f"text string, edits {EDITS_SCHEMA}", [("one", [(9, 0, "!")])]
        ),
        tokenizer,
    )
    stale_df = counts_df.withColumn("text", F.lit("one two"))
    invalid_tree_dfs = [
        stale_df.withColumn("token_tree", value)
        for value in (F.lit(None).cast(TREE_SCHEMA), F.lit("extra"))
    ]
    for df in (stale_df, stale_df.drop("token_tree"), *invalid_tree_dfs):
        (row,) = apply_edits(df, tokenizer).collect()
        assert (row.text, row.n_tokens, row.token_change, row.reencoded_chars) == (
            "one two!",
            3,
            1,
            8,
        )


def test_stored_counts_are_reused_for_unedited_leaves(spark, tokenizer):
    df = create_df(
        spark, f"text string, edits {EDITS_SCHEMA}", [("a" + " a" * 31, [(0, 0, "! ")])]
    )
    sentinel_tree = F.struct(F.lit([0, 63, 31, 32]), F.lit([0, 1016, 16, 1000])).cast(
        TREE_SCHEMA
    )
    assert values(
        apply_edits(df.withColumn("token_tree", sentinel_tree), tokenizer), "n_tokens"
    ) == [1017]


def test_empty_input_returns_no_rows(spark, tokenizer):
    df = create_df(spark, f"text string, edits {EDITS_SCHEMA}", [])
    assert apply_edits(count_tokens(df, tokenizer), tokenizer).collect() == []
