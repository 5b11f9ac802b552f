"""Keyword matching for string columns."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def first_keyword(text: Column, keywords: Sequence[str], default: str) -> Column:
    """Return the first of `keywords` that is a case-sensitive substring of `text`, or `default`."""
    return F.coalesce(
        *[F.when(text.contains(keyword), keyword) for keyword in keywords],
        F.lit(default)
    )
