"""Helpers for naming and quoting columns, including names derived from data values."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal in a mapping with its key."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats dots, spaces and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Build a Spark SQL string literal. `$` is also escaped to prevent `${...}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def fingerprint(text: str) -> str:
    """Return a short, deterministic hash used as a suffix to resolve column name collisions."""
    return hashlib.sha256(text.encode()).hexdigest()[:8]
