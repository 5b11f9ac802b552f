"""Parse dates using explicit formats. Formats are never inferred from other rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloft.errors import LedgerloftError

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Regex for each pattern symbol. A symbol's first letter identifies the timestamp component.
_SYMBOLS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "|".join(MONTHS),
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "[0-9]{2}",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "#": "[0-9]{1,2}",
}
_SYMBOL = re.compile(f"({'|'.join(_SYMBOLS)})")


@dataclass(frozen=True)
class DateFormat:
    """A way of writing dates, such as `dd.MM.yyyy`, `yyyy-MM-ddTHH:mm:ss` or `MMM d - #`.

    `#` is a number that is ignored, and whatever is no symbol stands for itself. A pattern without
    `yyyy` needs a `year`.
    """

    pattern: str
    year: int | None = None

    def __post_init__(self) -> None:
        if not set("Md" if self.year else "yMd") <= {
            symbol[0] for symbol in _SYMBOL.findall(self.pattern)
        }:
            raise LedgerloftError(
                f"the date format {self.pattern!r} lacks a year, month or day"
            )

    def parse(self, text: Column) -> Column:
        """Parse `text`, returning null unless it fully matches the pattern and is a valid timestamp."""
        tokens = _SYMBOL.split(self.pattern)
        regex = "".join(
            f"({_SYMBOLS[token]})" if token in _SYMBOLS else re.escape(token)
            for token in tokens
        )
        anchored_regex = rf"\A{regex}\z"
        parts = dict.fromkeys("Hms", F.lit(0)) | {"y": F.lit(self.year)}
        for group, symbol in enumerate(tokens[1::2], start=1):
            captured = F.regexp_extract(text, anchored_regex, group)
            number = (
                F.find_in_set(captured, F.lit(",".join(MONTHS)))
                if symbol == "MMM"
                else captured
            )
            parts[symbol[0]] = number.try_cast("int")
        return F.when(
            text.rlike(anchored_regex),
            F.try_make_timestamp_ntz(*(parts[key] for key in "yMdHms")),
        )


DEFAULT_DATE_FORMATS = tuple(
    map(DateFormat, ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy"))
)


def parse_time(
    text: Column, formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse a timestamp using the first matching format, or return null if none matches."""
    return F.coalesce(
        *(fmt.parse(text) for fmt in formats), F.lit(None).cast("timestamp_ntz")
    )


def first_matching_format(
    text: Column, formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS
) -> Column:
    """Return the 1-based index of the first matching format, or null if none matches."""
    indices = [
        F.when(fmt.parse(text).isNotNull(), index)
        for index, fmt in enumerate(formats, start=1)
    ]
    return F.coalesce(*indices, F.lit(None).cast("int"))
