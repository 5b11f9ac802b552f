"""Trailing n-day statistics for every row, computed in time linear in the row count.

Spark recomputes a sliding window frame for each row. That is fastest for a key with few rows, but
quadratic for a large group. A large group's frame is instead merged from five partial aggregates,
each a running aggregate within one minute, within one day, or over whole days:

    (rest of the first minute)(rest of the first day)(whole days)(today's minutes)(this minute]

Each window then spans only the distinct timestamps of one minute, the minutes of one day or the
calendar days, regardless of how many rows the key has.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloft.functions.moments import Summary
from ledgerloft.functions.times import DAY_MICROS, MINUTE_MICROS, epoch_micros
from ledgerloft.operators.reshaping import union_all
from ledgerloft.operators.skew import hot_key_condition, join_lookup
from ledgerloft.sources.folders import materialize

LARGE_GROUP_ROWS = 2_000


def with_trailing_summaries(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    spans: Mapping[str, int],
    busy_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add a packed `Summary` of `value` for each entry in `spans` (output column to window length in days).

    The frame of a row at time t contains the rows with the same key in the interval
    (t - days * 24 hours, t]. Keys and timestamps must not be null.
    """
    timestamped_df = df.withColumn("_at", epoch_micros(F.col(time)))
    small_groups_df, large_groups_df = _split_by_group_size(
        timestamped_df, key, busy_rows
    )
    time_window = Window.partitionBy(key).orderBy("_at")
    summarized_df = small_groups_df.withColumns(
        {
            name: Summary.of(
                F.col(value), time_window.rangeBetween(1 - days * DAY_MICROS, 0)
            ).pack()
            for name, days in spans.items()
        }
    )
    if large_groups_df is not None:
        frames_df = _aggregate_frames_by_timestamp(large_groups_df, key, value, spans)
        summarized_df = summarized_df.unionByName(
            join_lookup(large_groups_df, frames_df, [key, "_at"], "inner")
        )
    return summarized_df.select(*df.columns, *spans)


def _split_by_group_size(
    df: DataFrame, key: str, busy_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and of large groups (None if absent). Hot keys bypass the joins."""
    is_hot_key = hot_key_condition(df, [key])
    remaining_df = df if is_hot_key is None else df.filter(~is_hot_key)
    large_keys_df = materialize(
        remaining_df.groupBy(key).count().filter(F.col("count") > busy_rows).select(key)
    )
    large_group_dfs = [] if is_hot_key is None else [df.filter(is_hot_key)]
    if not large_keys_df.isEmpty():
        large_group_dfs.append(remaining_df.join(large_keys_df, key, "left_semi"))
        remaining_df = remaining_df.join(large_keys_df, key, "left_anti")
    return remaining_df, (
        materialize(union_all(large_group_dfs)) if large_group_dfs else None
    )


def _aggregate_frames_by_timestamp(
    df: DataFrame, key: str, value: str, spans: Mapping[str, int]
) -> DataFrame:
    by_timestamp_df = df.groupBy(key, "_at").agg(
        Summary.of(F.col(value)).pack().alias("_own")
    )
    by_minute_df = _roll_up_to_period(by_timestamp_df, key, MINUTE_MICROS)
    by_day_df = _roll_up_to_period(by_minute_df, key, DAY_MICROS)
    day_summary = Summary.unpack("_own")
    day_window = Window.partitionBy(key).orderBy("_at")
    frames_df = by_day_df.select(
        key,
        "_at",
        *[
            day_summary.merge(day_window.rangeBetween(1 - span * DAY_MICROS, -1))
            .pack()
            .alias(name)
            for name, span in spans.items()
        ],
    )
    frames_df = _add_frame_edges(
        frames_df, by_minute_df, key, DAY_MICROS, spans, include_own=False
    )
    return _add_frame_edges(
        frames_df, by_timestamp_df, key, MINUTE_MICROS, spans, include_own=True
    )


def _roll_up_to_period(
    buckets_df: DataFrame, key: str, period_micros: int
) -> DataFrame:
    by_period = buckets_df.groupBy(
        key, _truncate_to_period(F.col("_at"), period_micros).alias("_at")
    )
    return by_period.agg(Summary.unpack("_own").merge().pack().alias("_own"))


def _add_frame_edges(
    frames_df: DataFrame,
    buckets_df: DataFrame,
    key: str,
    period_micros: int,
    spans: Mapping[str, int],
    include_own: bool,
) -> DataFrame:
    """Extend whole-period frames with finer time buckets at both edges, returning one frame per bucket.

    Each bucket is also duplicated and shifted forward by each span. The start edge of a frame then falls
    in the same period as its end edge: it consists of the shifted copies later in that period.
    """
    shifted_df = (
        buckets_df.withColumn(
            "_ahead", F.explode(F.lit([0, *sorted(set(spans.values()))]))
        )
        .withColumn("_at", F.col("_at") + F.col("_ahead") * DAY_MICROS)
        .withColumn("_period", _truncate_to_period(F.col("_at"), period_micros))
    )
    period_window = Window.partitionBy(key, "_period")
    preceding_window = period_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    following_window = period_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def get_shifted_summary(days: int) -> Summary:
        return Summary.unpack(F.when(F.col("_ahead") == days, F.col("_own")))

    def combine_with_edges(name: str) -> Summary:
        return Summary.unpack(name).combine(
            Summary.unpack(f"_far_{name}"), Summary.unpack("_near")
        )

    start_edges = {
        f"_far_{name}": get_shifted_summary(days).merge(following_window).pack()
        for name, days in spans.items()
    }
    return (
        shifted_df.withColumns(start_edges)
        .filter("_ahead = 0")
        .withColumn("_near", Summary.unpack("_own").merge(preceding_window).pack())
        .join(frames_df.withColumnRenamed("_at", "_period"), [key, "_period"])
        .select(
            key, "_at", *[combine_with_edges(name).pack().alias(name) for name in spans]
        )
    )


def _truncate_to_period(micros: Column, period_micros: int) -> Column:
    return micros - F.pmod(micros, F.lit(period_micros))
