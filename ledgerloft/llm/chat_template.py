"""Chat template column expressions for formatting turns, escaping control strings and parsing."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode SYMBOL FOR ESCAPE. It is rare in ordinary text, so escaping leaves most text unchanged.
ESCAPE = "␛"
SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `start`, the role, `message`, the text and `end`.

    These markers and the `reserved` strings of other templates are escaped in roles and texts by
    inserting `ESCAPE` after their first character; `ESCAPE` itself is doubled. With `train_on_end`,
    the loss also covers the end marker so that the model learns to stop.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters, and none may be the escape symbol"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.start, self.message, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        control_pattern = "|".join(map(re.escape, (ESCAPE, *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={control_pattern}).", f"$0{ESCAPE}")

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing `escape`."""
        return F.regexp_replace(text, f"(?s){ESCAPE}(.)", "$1")

    def turn(self, role: Column, text: Column) -> Column:
        """Format a turn as a struct of `head` (everything before the text) and the escaped `body`."""
        head = F.concat(F.lit(self.start), self.escape(role), F.lit(self.message))
        return F.struct(head.alias("head"), self.escape(text).alias("body"))

    def text(self, turns: Column) -> Column:
        """Render an array of `turn` structs as a single string."""
        formatted = F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit(self.end))
        )
        return F.array_join(formatted, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the span in `text` of each `target` turn's body, using 0-based code point offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["written"] + F.length(turn["head"])
            length = F.length(turn["body"])
            span_length = length + (len(self.end) if self.train_on_end else 0)
            extended = F.concat(
                acc["spans"], F.array(F.struct(start, span_length)).cast(SPANS_SCHEMA)
            )
            spans = F.when(turn["target"], extended).otherwise(acc["spans"])
            return F.struct(
                (start + length + len(self.end)).alias("written"), spans.alias("spans")
            )

        initial = F.struct(
            F.lit(0).alias("written"), F.array().cast(SPANS_SCHEMA).alias("spans")
        )
        return F.aggregate(turns, initial, accumulate_spans)["spans"]

    def parse(self, text: Column) -> Column:
        """Parse formatted text into the original `role` and `text` of each turn."""
        start, message, end = map(re.escape, (self.start, self.message, self.end))
        pattern = F.lit(f"(?s){start}(.*?){message}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(text, pattern, 1),
            F.regexp_extract_all(text, pattern, 2),
            lambda role, body: F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            ),
        )

    def under_loss(self, text: Column, spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by the loss spans."""
        parts = F.transform(
            spans,
            lambda span: self.unescape(text.substr(span["start"] + 1, span["length"])),
        )
        return F.array_join(parts, "")
