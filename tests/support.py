"""Test helpers for building and inspecting DataFrames and simulating job failures."""

from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloft.sources.datasets import create_small_df

ts = datetime.fromisoformat


class Stop(Exception):
    """Raised to simulate a job failure."""


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    return create_small_df(
        spark, rows, schema if isinstance(schema, str) else schema.toDDL()
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a single column into a list."""
    return [value for (value,) in df.select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def stopped_before(owner: object, method: str, call: int = 1):
    """Raise Stop instead of running a method's n-th call, and assert that the block fails with it."""
    original, call_count = getattr(owner, method), 0

    def fail_on_nth_call(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count == call:
            raise Stop
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(Stop):
        yield
    assert call_count == call
