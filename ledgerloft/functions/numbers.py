"""Numeric helpers for missing values, 0/1 flags and currency amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return finite(value).otherwise(0.0)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value between `low` and `high` inclusive, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_to_cents(dollars: Column) -> Column:
    """Round a dollar amount to two decimal places using half-even (banker's) rounding."""
    return F.bround(dollars, 2)
