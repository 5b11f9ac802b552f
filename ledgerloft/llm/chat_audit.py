"""Compute checksums from formatted windows to verify that no content was dropped or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.llm.chat_template import ChatTemplate


def reconstruct_conversations(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per `conv_id` from the texts and loss spans of `chat.training_windows`.

    `n_turns` and `turns_sha256` cover each new turn, serialised as role, newline, text, newline.
    `loss_chars` and `loss_sha256` cover all unescaped text in the loss spans, and
    `formatted_chars` covers all windows. SHA-256 does not support partial aggregation, so unlike
    formatting, this audit requires each conversation to fit in a single row.
    """

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    text = F.col("text")
    new_turns = F.filter(
        template.parse(text), lambda _, index: index >= F.col("n_repeated_turns")
    )
    part = F.struct(
        "first_turn",
        F.transform(new_turns, format_turn).alias("turns"),
        template.under_loss(text, F.col("loss_spans")).alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
