"""Tests for the backtracking encoder against reference BPE, and for lossless encode/decode round trips."""

import hashlib
import random
import struct
import unicodedata
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloft.llm import bpe, queries, tokens
from ledgerloft.llm.bpe import SPLIT_PATTERN, Tokenizer
from ledgerloft.sources.datasets import read_dataset
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df, get_physical_plan, values


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, max_examples=400)
@given(text=st.text("aeinst' \n\t0.=-é漢🙂", max_size=80))
def test_token_ids_match_reference_bpe(tokenizer, merged, text):
    assert tokenizer.encode(text) == pack_token_ids(merged(text))


def test_all_assigned_bmp_characters_match_reference_bpe(tokenizer, merged):
    characters = [
        chr(n)
        for n in range(0x10000)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs")
    ]
    text = "".join(
        f"a{character}'s {character}\n\n{character}1" for character in characters
    )
    assert tokenizer.encode(text) == pack_token_ids(merged(text))


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(
        multibyte_tokens, 30
    )
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = Tokenizer(ranks)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randint(1, 25)))
        assert tokenizer.encode(text) == pack_token_ids(reference.encode_ordinary(text))


def test_cache_eviction_does_not_change_token_ids(tokenizer, merged, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_CHARACTERS", 50)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 5)
    text = " ".join(random_words(random.Random(1), 2000))
    assert Tokenizer(tokenizer.ranks).encode(text) == pack_token_ids(merged(text))


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_vocabulary_without_merges_gives_one_id_per_byte():
    assert Tokenizer({bytes([byte]): byte for byte in range(256)}).encode(
        "aé"
    ) == pack_token_ids("aé".encode())


def test_sample_document_digests_match_reference_bpe(spark, sample_dir, merged):
    def build_expected_row(doc_id, text):
        ids = merged(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), text.encode())
            ),
        )

    rows = (
        read_dataset(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.token_round_trips(spark, sample_dir),
        [build_expected_row(*row) for row in rows],
    )


def test_edge_case_texts_round_trip(spark, tokenizer, merged):
    result_df = tokens.round_trip(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_TEXTS * 2)),
        tokenizer,
    )
    expected = [
        (merged(text or ""), (text or "").encode()) for text in EDGE_CASE_TEXTS * 2
    ]
    assert [
        (row.token_ids, row.decoded) for row in result_df.orderBy("doc_id").collect()
    ] == expected
    assert get_physical_plan(result_df).count(
        "in_pieces("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    two_step_df = tokens.decode(
        tokens.encode(create_documents_df(spark, EDGE_CASE_TEXTS * 2), tokenizer),
        tokenizer,
    )
    assert two_step_df.select("token_ids", "decoded").collect() == expected


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64], [], None, [64, None], [-1], [10**12]]
    token_ids_df = create_df(
        spark, "token_ids array<long>", [(ids,) for ids in id_lists]
    ).coalesce(1)
    assert values(tokens.decode(token_ids_df, tokenizer), "decoded") == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokens.round_trip(create_documents_df(spark, []), tokenizer).collect() == []
