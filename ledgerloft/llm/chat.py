"""Split conversations into formatted training windows that fit a token budget.

Prefix sums give each turn's token offsets in its conversation. Turns are packed greedily up to the
budget, and the next window starts with some history. Packing runs per page (a range of offsets), so
no step needs a whole conversation at once. All steps are DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.chat_template import ChatTemplate
from ledgerloft.llm.documents import sanitize_text
from ledgerloft.operators.slicing import slice_groups

SYSTEM, ASSISTANT = "system", "assistant"
# Estimates subword tokens: up to four letters, up to three digits, or any other visible character.
TOKEN_ESTIMATE = r"\p{L}{1,4}|\p{N}{1,3}|\S"
# Per-turn token overhead: three markers and the role.
MARKER_TOKENS = 4
# Page size as a multiple of the token budget. A page's first turn always starts a new window.
PAGE_BUDGETS = 64

_WINDOWS_SCHEMA = "array<struct<first_turn: long, new_from: long, shown_from: long>>"


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a whole window and for the history it repeats from earlier turns."""

    tokens: int = 1024
    history: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.history < 0:
            raise ValueError(
                "a budget needs at least one token, and history cannot be negative"
            )


def training_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    token_column: str | None = None,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into windows of whole turns.

    Every turn is new in exactly one window. A window starts with the conversation's leading system
    turn, if any, and as many earlier turns as the history limit and budget allow. These repeated
    turns are masked from the loss. A prompt moves to the next window with its response if only a new
    window can fit both. Returns:
    - `conv_id` and `first_turn`: the 1-based position of the first new turn, which orders the windows;
    - `n_repeated_turns`: the number of turns in the window before the first new turn;
    - `text`, and `loss_spans` covering the new assistant messages;
    - `n_tokens` and `over_budget`: turns are never truncated, so one that does not fit alongside the
      system turn gets its own window with this flag set.

    `token_column` names a column of exact token counts; if omitted or null, counts are estimated.
    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and
    then text, and duplicate rows are separate turns. Rows with a null `conv_id` form one conversation.
    """
    pages = _paginate_turns(_turns_with_offsets(turns, template, token_column), budget)
    windows = pages.select("conv_id", "system", F.inline(_page_windows(budget)))
    first_turn = F.col("first_turn")
    window_turns = F.col("shown")

    def with_target(turn: Column) -> Column:
        return turn.withField(
            "target", turn["is_answer"] & (turn["place"] >= first_turn)
        )

    system = F.array_compact(
        F.array(F.col("system").withField("reach", F.col("system.end")))
    )
    turns_with_system = F.concat(
        system, F.filter("turns", lambda turn: turn["end"] > 0)
    )
    n_tokens = F.aggregate(
        window_turns, F.lit(0).cast("long"), lambda total, turn: total + turn["tokens"]
    )
    return windows.withColumn(
        "shown", F.transform(turns_with_system, with_target)
    ).select(
        "conv_id",
        first_turn,
        F.size(F.filter(window_turns, lambda turn: turn["place"] < first_turn)).alias(
            "n_repeated_turns"
        ),
        template.text(window_turns).alias("text"),
        template.loss_spans(window_turns).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
    )


def _turns_with_offsets(
    turns: DataFrame, template: ChatTemplate, token_column: str | None
) -> DataFrame:
    """Return `conv_id`, each formatted `turn` with its offsets, and the leading `system` turn or null.

    Offsets exclude the leading system turn, which begins and ends at 0.
    """
    estimate = F.regexp_count(sanitize_text(), F.lit(TOKEN_ESTIMATE))
    n_tokens = (
        F.greatest(F.coalesce(token_column, estimate), F.lit(0))
        if token_column
        else estimate
    )
    df = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
        (n_tokens.cast("long") + MARKER_TOKENS).alias("tokens"),
    )
    sort_columns = ["unnumbered", "turn", "role", "text"]
    slices = slice_groups(df, ["conv_id"], sort_columns)
    df = slices.with_running(
        slices.rows,
        sums={"place": F.lit(1), "reached": F.col("tokens")},
        lowest={"opening": F.struct(*sort_columns, "tokens")},
    )

    def build_turn_struct(turn: Column, position: Column, end: Column) -> Column:
        formatted = template.turn(turn["role"], turn["text"])
        return F.struct(
            position.cast("long").alias("place"),
            F.greatest(end - turn["tokens"], F.lit(0)).alias("begin"),
            end.cast("long").alias("end"),
            turn["tokens"].alias("tokens"),
            (turn["role"] == ASSISTANT).alias("is_answer"),
            formatted["head"].alias("head"),
            formatted["body"].alias("body"),
        )

    leading_turn = F.col("opening")
    has_system = leading_turn["role"] == SYSTEM
    end = F.col("reached") - F.when(has_system, leading_turn["tokens"]).otherwise(0)
    return df.select(
        "conv_id",
        build_turn_struct(
            F.struct("role", "text", "tokens"), F.col("place"), end
        ).alias("turn"),
        F.when(has_system, build_turn_struct(leading_turn, F.lit(1), F.lit(0))).alias(
            "system"
        ),
    )


def _paginate_turns(turns_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per page with the `turns` that begin in it, preceded by their candidate history.

    `room` is the budget remaining after the system turn. A turn's `reach` is its end offset, or the
    end offset of its response if both fit in one window.
    """
    size = PAGE_BUDGETS * budget.tokens
    begin = F.col("turn.begin")
    page_ids = F.sequence(
        F.floor(begin / size),
        F.floor((begin + min(budget.history, budget.tokens)) / size),
    )
    capacity = budget.tokens - F.zeroifnull("system.tokens")

    def with_reach(turn: Column, next_turn: Column) -> Column:
        pair_fits = (
            next_turn["is_answer"]
            & ~turn["is_answer"]
            & (next_turn["end"] - turn["begin"] <= capacity)
        )
        return turn.withField(
            "reach", F.when(pair_fits, next_turn["end"]).otherwise(turn["end"])
        )

    turns = F.zip_with("turns", F.slice("turns", 2, F.size("turns")), with_reach)
    return (
        turns_df.withColumn("page", F.explode(page_ids))
        .groupBy("conv_id", (F.col("page") * size).alias("page_begin"))
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.first("system").alias("system"),
        )
        .withColumns({"turns": turns, "room": capacity})
    )


def _page_windows(budget: TokenBudget) -> Column:
    """Pack a page's turns into windows, returning `first_turn` and `turns` for each."""
    capacity = F.col("room")

    def contains(window: Column, turn: Column) -> Column:
        fits = (turn["begin"] <= window["new_from"]) | (
            turn["reach"] - window["shown_from"] <= capacity
        )
        return fits & (turn["begin"] >= window["shown_from"])

    def assign_turn(windows: Column, turn: Column) -> Column:
        earliest = F.least(
            F.greatest(turn["begin"] - budget.history, turn["reach"] - capacity),
            turn["begin"],
        )
        context_start = F.array_min(
            F.filter("turns.begin", lambda begin: begin >= earliest)
        )
        new_window = F.array(
            F.struct(turn["place"], turn["begin"], context_start)
        ).cast(_WINDOWS_SCHEMA)
        is_assigned = (turn["begin"] < F.col("page_begin")) | contains(
            F.try_element_at(windows, F.lit(-1)), turn
        )
        return F.when(is_assigned, windows).otherwise(F.concat(windows, new_window))

    def populate_window(window: Column) -> Column:
        turns = F.filter("turns", lambda turn: contains(window, turn))
        return F.struct(window["first_turn"].alias("first_turn"), turns.alias("turns"))

    return F.transform(
        F.aggregate("turns", F.array().cast(_WINDOWS_SCHEMA), assign_turn),
        populate_window,
    )
