"""Exact-size random splits that are deterministic regardless of row order or partitioning.

Keys are hashed with a seed, and those with the lowest hashes are sampled. The cutoff is found by
iteratively refining a histogram of the hashes, so the rows are never sorted or shuffled and the
split itself is a simple row-level predicate.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloft.functions.numbers import flag

SEED = 42
TEST_FRACTION = Fraction(1, 5)

_HISTOGRAM_BITS = 12
_SORTABLE_KEYS = 1_000


def exact_sample_condition(
    keys: DataFrame, key: str, share: Fraction, seed: int = SEED
) -> Column:
    """Build a predicate on `key` that selects exactly ceil(share * n) of n distinct, non-null keys."""
    key_hash = F.xxhash64(F.lit(seed), key)
    sort_key = F.struct(key_hash.alias("lot"), F.col(key).alias("key"))
    remaining = None
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        hash_bucket = F.shiftright(key_hash, shift)
        histogram = sorted(keys.groupBy(hash_bucket).count().collect())
        if remaining is None:
            remaining = math.ceil(
                share * sum(bucket_size for _, bucket_size in histogram)
            )
        if not remaining:
            return F.lit(False)
        for bucket, bucket_size in histogram:
            if remaining <= bucket_size:
                keys = keys.filter(hash_bucket == bucket)
                break
            remaining -= bucket_size
        if bucket_size <= _SORTABLE_KEYS:
            break
    cutoff = (
        keys.select(sort_key.alias("ticket"))
        .orderBy("ticket")
        .take(remaining)[-1]
        .ticket
    )
    return (key_hash < cutoff.lot) | (
        (key_hash == cutoff.lot) & (F.col(key) <= cutoff.key)
    )


def with_split(
    rows: DataFrame,
    key: str,
    keys: DataFrame | None = None,
    share: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column ('test' or 'train'). If `key` is not unique, pass its distinct values as `keys`."""
    is_test = exact_sample_condition(rows if keys is None else keys, key, share, seed)
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_folds(
    rows: DataFrame, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign a `fold` from 1 to `num_folds` based on a unique key. Fold sizes differ by at most one row."""
    above_cutoff = [
        flag(~exact_sample_condition(rows, key, Fraction(fold, num_folds), seed))
        for fold in range(1, num_folds)
    ]
    return rows.withColumn("fold", sum(above_cutoff, F.lit(1)))
