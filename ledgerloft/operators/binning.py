"""Binning by a codegen-friendly binary search over sorted boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bin(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    num_boundaries: int,
) -> DataFrame:
    """Add the bin index: the number of sorted `boundaries` that are <= `value`, or 0 for null.

    Supports any orderable type. Pass the `boundaries` array as a scalar subquery so it is sent to
    each task once and never copied into a row. Each search step is a separate projection, which
    Spark compiles, whereas a higher-order function's lambda would be interpreted.
    """
    df = df.withColumns({"_binned": value, output_col: F.lit(0)})
    bin_index = F.col(output_col)
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_index = bin_index + (1 << bit)
        at_or_above = F.col("_binned") >= F.try_element_at(boundaries, candidate_index)
        df = df.withColumn(
            output_col, F.when(at_or_above, candidate_index).otherwise(bin_index)
        )
    # Block predicate pushdown with a generator. A downstream filter would otherwise be pushed
    # through all the projections above, tripling in size at each one.
    return df.withColumn(output_col, F.explode(F.array(bin_index))).drop("_binned")
