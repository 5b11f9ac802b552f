"""Hot key detection and skew-aware joins.

A small sample of the rows only determines how the work is partitioned. Every row is processed
regardless of the sample, so results never depend on it.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ledgerloft.session import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Session config: minimum number of rows per split ("share") when splitting a large group.
MIN_SHARE_ROWS_SETTING = "spark.ledgerloft.minShareRows"
MIN_SHARE_ROWS = 50_000
SHARES_PER_PARTITION = 4
SAMPLES_PER_SHARE = 32
SMALL_BYTES_PER_CORE = 4 << 20


def sample_for_skew(
    df: DataFrame,
    samples_per_share: int = SAMPLES_PER_SHARE,
    row_count: int | None = None,
) -> DataFrame | None:
    """Sample about `samples_per_share` rows per share, or return None if `df` is under two shares.

    A share is a quarter of a balanced shuffle partition, so the sample size scales with the number of
    shuffle partitions, not the data size. `row_count` may be approximate. Pass it to avoid a scan
    when a cheaper estimate is available, such as from the file footers of the unfiltered table.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    rows_per_share = max(
        row_count // (SHARES_PER_PARTITION * get_shuffle_partitions(spark)),
        int(spark.conf.get(MIN_SHARE_ROWS_SETTING, str(MIN_SHARE_ROWS))),
        samples_per_share,
    )
    return (
        df.sample(samples_per_share / rows_per_share, seed=0)
        if row_count >= 2 * rows_per_share
        else None
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with about two shares of rows or more, or None if there are none."""
    sample_df = sample_for_skew(df.select(*keys))
    if sample_df is None:
        return None
    return build_key_filter(
        sample_df.groupBy(*keys)
        .count()
        .filter(F.col("count") >= 2 * SAMPLES_PER_SHARE),
        keys,
    )


def build_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a never-null predicate matching the keys of a small DataFrame, or return None if it is empty.

    A single string or integer key is compared by value to allow predicate pushdown.
    """
    key = F.col(keys[0])
    if len(keys) > 1 or not isinstance(
        keys_df.schema[keys[0]].dataType, StringType | IntegralType
    ):
        key = F.xxhash64(*keys)
    values = [value for (value,) in keys_df.select(key).collect()]
    if not values:
        return None
    in_values = key.isin(sorted(set(values) - {None}))
    return key.isNull() | in_values if None in values else key.isNotNull() & in_values


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with at most one row per key.

    Spark broadcasts a small table automatically. For a larger one, only the rows matching hot keys are
    broadcast: one row per hot key, so at most about two per shuffle partition. All other rows use
    a regular join. The join keys must have the same names and types on both sides, and `how` must be
    inner, left, left_semi or left_anti.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        if not match_nulls:
            return left.join(right, list(keys), how)
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        joined_df = left.join(
            right.withColumnsRenamed(key_aliases),
            reduce(operator.and_, conditions),
            how,
        )
        return joined_df.drop(*key_aliases.values())

    is_hot_key = None if fits_broadcast(lookup_df) else hot_key_condition(df, keys)
    if is_hot_key is None:
        return join(df, lookup_df)
    return join(df.filter(~is_hot_key), lookup_df).unionByName(
        join(df.filter(is_hot_key), F.broadcast(lookup_df.filter(is_hot_key)))
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, for small but compute-heavy input that Spark would run in one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_load(
    df: DataFrame, total_load: int, load_per_task: int, *keys: str
) -> DataFrame:
    """Repartition across all cores, adding partitions if the average task would exceed `load_per_task`.

    Spark sizes tasks by shuffle bytes, which underestimates the work when rows fan out downstream.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(total_load / load_per_task)), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Apply `repartition_for_parallelism` only if the input is too small for Spark to split automatically."""
    threshold_bytes = (
        SMALL_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        repartition_for_parallelism(df, *keys)
        if estimate_size_bytes(df) < threshold_bytes
        else df
    )
