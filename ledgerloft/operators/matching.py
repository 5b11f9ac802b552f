"""Semi and anti joins that avoid shuffling a large table when the key set is small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloft.operators.skew import build_key_filter

MAX_ISIN_KEYS = 200
MAX_BROADCAST_KEYS = 2_000_000


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], keep: bool = True
) -> DataFrame:
    """Return rows with a key match in `keys_df`, or unmatched rows if `keep=False`. Nulls never match.

    `keys_df` is counted, so it should be cheap to evaluate. Small key sets are also pushed down to
    the scan, enabling page skipping in sorted files. Up to `MAX_BROADCAST_KEYS` keys are broadcast;
    larger sets use a shuffle join.
    """
    num_keys = keys_df.count()
    if keep and 0 < num_keys <= MAX_ISIN_KEYS:
        rows = rows.filter(build_key_filter(keys_df, keys))
    keys_df = keys_df.select(*[F.col(key).alias(f"wanted_{key}") for key in keys])
    join_conditions = [rows[key] == keys_df[f"wanted_{key}"] for key in keys]
    if num_keys <= MAX_BROADCAST_KEYS:
        keys_df = F.broadcast(keys_df)
    return rows.join(keys_df, join_conditions, "left_semi" if keep else "left_anti")
