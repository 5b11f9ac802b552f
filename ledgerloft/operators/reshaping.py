"""Helpers to select columns by type, unpivot columns and union DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def stack_columns(
    df: DataFrame, columns: Iterable[str | Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows with the `keep` columns, `place` (index in `columns`) and `value`.

    Aggregating the long format compiles to one small loop, whereas several aggregates on each of
    many columns would be too wide for whole-stage code generation.
    """
    values = F.array(*columns).cast("array<double>")
    return df.select(*keep, F.posexplode(values).alias("place", "value"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
