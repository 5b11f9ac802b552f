"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Timestamps are treated as wall-clock times and never converted through the session time zone, so
daylight saving time transitions never add or remove an hour.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloft.functions.numbers import flag

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS

# Saturday and Sunday (Monday = 0), and the first and last business hours (both inclusive).
WEEKEND_DAYS = (5, 6)
BUSINESS_HOURS = (9, 17)


def time_literal(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    elapsed = time - time_literal(datetime(1970, 1, 1))
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods, not calendar days, from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' DAY"))


def exceeds_hours(start: Column, end: Column, hours: int) -> Column:
    """Check whether `end` is strictly more than `hours` after `start`."""
    return end - start > F.make_dt_interval(hours=F.lit(hours))


def is_weekend(time: Column) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0 (including for null)."""
    return flag(F.weekday(time).isin(*WEEKEND_DAYS))


def is_business_hour(time: Column) -> Column:
    """Return 1 for times in [09:00, 18:00) on any day, otherwise 0 (including for null)."""
    return flag(F.hour(time).between(*BUSINESS_HOURS))
