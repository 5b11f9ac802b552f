"""Tests for token-budgeted chat windows. All turns are synthetic, including those with control strings."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerloft.llm.chat import MARKER_TOKENS, TokenBudget, training_windows
from ledgerloft.llm.chat_audit import reconstruct_conversations
from ledgerloft.llm.chat_template import ESCAPE, ChatTemplate
from ledgerloft.sources.folders import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import create_df, get_physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    ESCAPE,
    "<|",
    "|>",
    "<",
    "$1",
    "\\",
    "\n",
    "🙂",
    "word ",
    "more words ",
]


def expected_digests(turns):
    def sort_key(row):
        return repr(row[0]), row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id, rows in groupby(sorted(turns, key=sort_key), lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(messages), turns_digest, len(loss_text), loss_digest


def random_turns(rng, conv_id, n_turns):
    roles = ["system"] * rng.randint(0, 1) + rng.choices(
        ["user", "assistant", "system"], [5, 5, 1], k=n_turns
    )
    sizes = rng.choices([0, 1, 2, 4, 12, 40], [2, 5, 5, 5, 2, 1], k=len(roles))
    texts = ["".join(rng.choices(FRAGMENTS, k=size)) for size in sizes]
    return [
        (conv_id, 1000 * turn, *message)
        for turn, message in enumerate(zip(roles, texts, strict=True))
    ]


def test_windows_match_hand_computed_example(spark):
    sizes = {
        "S": 10,
        "q1": 15,
        "a1": 10,
        "q2": 15,
        "a2": 10,
        "q3": 10,
        "a3": 30,
        "q4": 90,
    }
    roles = {"S": "system", "q": "user", "a": "assistant"}
    turns = [
        (1, n, roles[text[0]], text, sizes[text] - MARKER_TOKENS)
        for n, text in enumerate(sizes)
    ]
    windows = training_windows(
        create_df(spark, f"{TURNS_SCHEMA}, n long", turns),
        TokenBudget(50, 10),
        token_column="n",
    )
    text = F.col("text")
    actual = windows.orderBy("first_turn").select(
        F.array_join(TEMPLATE.parse(text)["text"], " "),
        TEMPLATE.under_loss(text, F.col("loss_spans")),
        "n_repeated_turns",
        "n_tokens",
        "over_budget",
    )
    assert list(map(tuple, actual.collect())) == [
        ("S q1 a1", "a1", 0, 35, False),
        ("S a1 q2 a2", "a2", 2, 45, False),
        ("S q3 a3", "a3", 1, 50, False),
        ("S q4", "", 1, 100, True),
    ]


@pytest.mark.parametrize(
    "budget",
    [
        TokenBudget(120, 40),
        TokenBudget(60, 0),
        TokenBudget(50, 500),
        TokenBudget(1, 1),
        TokenBudget(),
    ],
)
def test_turns_round_trip_and_loss_covers_each_assistant_turn_once(spark, budget):
    rng = random.Random(budget.tokens)
    turns = [
        turn
        for conv_id in range(60)
        for turn in random_turns(rng, conv_id, conv_id % 30)
    ]
    turns += [
        (None, n // 2, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    turns += [
        (-1, None, "user", "last"),
        (-1, 0, None, None),
        (-1, 1, "<|message|>\n", "odd role"),
    ]
    turns += [(-2, 0, "system", "alone")]
    rng.shuffle(turns)
    windows = training_windows(
        with_clashing_columns(create_df(spark, TURNS_SCHEMA, turns)), budget
    )
    assert_same_rows(
        reconstruct_conversations(windows).drop("formatted_chars"),
        list(expected_digests(turns)),
    )

    system_prompts = {
        conv_id: text
        for conv_id, turn, role, text in turns
        if (turn, role) == (0, "system")
    }
    for window in windows.withColumn("turns", TEMPLATE.parse(F.col("text"))).collect():
        has_system = window.conv_id in system_prompts
        assert not has_system or tuple(window.turns[0]) == (
            "system",
            system_prompts[window.conv_id],
        )
        assert window.n_tokens <= budget.tokens or len(window.turns) <= 1 + has_system
        assert window.n_repeated_turns < len(window.turns)
        control_counts = [window.text.count(control) for control in TEMPLATE.controls]
        assert control_counts == [len(window.turns)] * 3 + [0] * len(TEMPLATE.reserved)


def test_slicing_skewed_conversation_produces_same_windows(spark, request):
    rng = random.Random(1)
    turns = [
        (0, -1, "system", "rules"),
        *random_turns(rng, 0, 3000),
        *random_turns(rng, 1, 9),
    ]
    turns_df = materialize(create_df(spark, TURNS_SCHEMA, turns))
    unsliced = training_windows(turns_df, TokenBudget(200, 50))
    assert get_physical_plan(unsliced).count("Exchange") == 1
    request.getfixturevalue("as_if_large")
    sliced = training_windows(turns_df, TokenBudget(200, 50))
    assert "Union" in get_physical_plan(sliced) and not re.search(
        "Python|Arrow", get_physical_plan(sliced)
    )
    assert_same_rows(sliced, unsliced)


def test_train_on_end_includes_end_marker_in_loss_span(spark):
    template = ChatTemplate(train_on_end=True)
    window = training_windows(
        create_df(spark, TURNS_SCHEMA, [(1, 0, "assistant", "hi")]), template=template
    ).first()
    ((start, length),) = window.loss_spans
    assert window.text == "<|start|>assistant<|message|>hi<|end|>"
    assert window.text[start : start + length] == "hi<|end|>"


def test_empty_input_returns_no_rows(spark):
    assert (
        reconstruct_conversations(
            training_windows(create_df(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
