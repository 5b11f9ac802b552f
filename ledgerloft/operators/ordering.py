"""Per-group last row, top-N and median operators that scale to any group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloft.operators.slicing import slice_groups


def last_per_key(
    rows: DataFrame, key: str, order: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Return the full last row per key by `order`, optionally with the key's row count in `count_col`.

    Uses an aggregation, so each task shuffles only one row per key.
    """
    last_row = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_last")
    count_exprs = [F.count("*").alias(count_col)] if count_col else []
    return (
        rows.groupBy(key)
        .agg(last_row, *count_exprs)
        .select("_last.*", *filter(None, [count_col]))
    )


def top_per_key(
    rows: DataFrame,
    key: str | list[str],
    order: Sequence[Column],
    count: int,
    rank_name: str,
) -> DataFrame:
    """Return the top `count` rows per key by `order`, ranked from 1.

    For counts up to 1000, Spark also applies the limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn(rank_name, rank).filter(F.col(rank_name) <= count)


def exact_median(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median per group from a frequency table with one row per distinct value.

    For an even count, the median is the mean of the two middle values. Spark's built-in `median`
    would buffer all of a group's values in a single task's memory.
    """
    slices = slice_groups(counts_df, keys, [value_col])
    totals_df = counts_df.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    cumulative_df = slices.with_running(
        slices.rows, sums={"_reached": F.col(weight_col)}
    ).join(totals_df, list(keys))
    running_count = F.col("_reached")
    total = F.col("_total")
    is_middle_value = (2 * running_count >= total) & (
        2 * (running_count - F.col(weight_col)) <= total
    )
    return (
        cumulative_df.filter(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
